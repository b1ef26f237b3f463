"""Bucketed range joins equal brute-force pair tests on generated windows, points and intervals."""

from __future__ import annotations

from datetime import datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from staychain.operators.window_join import bucket_sizes, events_in_windows, windows_overlapped, with_buckets

BASE = datetime(2024, 1, 1)
hours = st.integers(-30, 150)
# Times on whole hours or half hours, so boundaries coincide often.
times = st.builds(lambda h, half: BASE + timedelta(hours=h, minutes=30 * half), hours, st.integers(0, 1))
# Some lie years apart, so that windows need buckets of several sizes.
times = st.one_of(times, times, st.sampled_from([datetime(1950, 1, 1), datetime(2020, 5, 5), datetime(9999, 12, 31)]))

windows_st = st.lists(st.tuples(st.integers(1, 3), times, times), min_size=1, max_size=12)
points_st = st.lists(st.tuples(st.integers(1, 3), st.one_of(st.none(), times)), max_size=25)
intervals_st = st.lists(st.tuples(st.integers(1, 3), times, times), max_size=15)


def frames(spark, windows, others, other_cols):
    w = spark.createDataFrame([(p, i, s, e) for i, (p, s, e) in enumerate(windows)],
                              "person_id BIGINT, wid INT, w_start TIMESTAMP_NTZ, w_end TIMESTAMP_NTZ")
    o = spark.createDataFrame(others, other_cols)
    return w, o


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(windows=windows_st, points=points_st)
def test_points_in_windows(spark, windows, points):
    w, e = frames(spark, windows, [(p, j, t) for j, (p, t) in enumerate(points)],
                  "person_id BIGINT, eid INT, t TIMESTAMP_NTZ")
    got = sorted((r.wid, r.eid) for r in events_in_windows(w, e, "person_id", "w_start", "w_end", "t").collect())
    want = sorted((i, j) for i, (p, s, en) in enumerate(windows) for j, (q, t) in enumerate(points)
                  if p == q and t is not None and s <= t < en)
    assert got == want


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(windows=windows_st, intervals=intervals_st)
def test_intervals_overlapping_windows(spark, windows, intervals):
    w, i = frames(spark, windows, [(p, s, e) for p, s, e in intervals],
                  "person_id BIGINT, i_start TIMESTAMP_NTZ, i_end TIMESTAMP_NTZ")
    got = sorted(r.wid for r in windows_overlapped(w, i, ["wid"], "person_id", "w_start", "w_end", "i_start", "i_end").collect())
    want = sorted(k for k, (p, s, e) in enumerate(windows)
                  if any(q == p and a < e and b >= s for q, a, b in intervals))
    assert got == want


def test_endless_windows_touch_few_buckets(spark):
    w, _ = frames(spark, [(1, BASE, datetime(9999, 12, 31)), (1, BASE, BASE + timedelta(days=300)), (2, BASE, BASE)], [], "a int")
    assert with_buckets(w, w.w_start, w.w_end).count() < 100
    assert len(bucket_sizes(w, "w_start", "w_end")) == 3
    assert bucket_sizes(w.limit(0), "w_start", "w_end") == []


def test_windows_are_never_sent_whole_to_every_task(spark):
    w, e = frames(spark, [(1, BASE, BASE + timedelta(days=2))], [(1, 0, BASE)], "person_id BIGINT, eid INT, t TIMESTAMP_NTZ")
    plan = events_in_windows(w, e, "person_id", "w_start", "w_end", "t")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
