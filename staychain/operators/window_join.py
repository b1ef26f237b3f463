"""Range joins between time windows and events of the same entity.

Spark has no native range join; an equi-join on the entity alone makes the
work per entity grow with (windows x events), which explodes for an entity
with many stays and many events. Both sides are therefore cut into buckets of
time: a window is listed once per bucket its span touches, an event once in
the bucket it falls into. The join is an equi-join on (entity, bucket) with the
exact time condition as a residual filter, so work stays proportional to the
matches, and a hot entity spreads over as many join keys as it has days.

Buckets last a day, or longer for windows that would touch more than
``MOST_BUCKETS`` of them; so a window without a real end costs no more than any
other. Only sizes that some window needs are used, which is a single one
unless there are such windows. Events are listed once for each size in use.

For point events each (window, event) pair meets in exactly one bucket, so
counts need no de-duplication. Both sides are shuffled: Spark takes windows that are
listed by bucket for a hundredth of their size, and would otherwise send them whole
to its driver and every executor. For interval overlaps a pair may meet in
several buckets; semi-join results are de-duplicated on the window key.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_BUCKETS = 64
# Days that a bucket lasts. The longest cover all times that a timestamp can have.
SIZES = tuple(MOST_BUCKETS**level for level in range(5))


def day_number(ts: Column) -> Column:
    """Days since 1970-01-01 of a timestamp (UTC)."""
    return F.unix_date(F.to_date(ts))


def _bucket(day: Column, size: Column) -> Column:
    return F.floor(day / size).cast("int")


def _size(start: Column, end: Column) -> Column:
    """The shortest bucket of which the hull of [start, end] touches at most ``MOST_BUCKETS`` + 1."""
    days = F.abs(day_number(end) - day_number(start))
    return reduce(lambda longer, size: F.when(days < size * MOST_BUCKETS, size).otherwise(longer), reversed(SIZES[:-1]), F.lit(SIZES[-1]))


def bucket_sizes(windows: DataFrame, window_start: str, window_end: str) -> list[int]:
    """The bucket sizes that ``windows`` need. Work it out once where several joins use the same windows."""
    size = _size(F.col(window_start), F.col(window_end))
    row = windows.agg(*[F.max(size == s) for s in SIZES]).first()
    return [s for s, used in zip(SIZES, row) if used]


def with_buckets(df: DataFrame, start: Column, end: Column) -> DataFrame:
    """One row per bucket touched by the hull of [start, end] (either order), with its ``_size`` in days and ``_bucket``."""
    df = df.withColumn("_size", _size(start, end))
    lo, hi = day_number(F.least(start, end)), day_number(F.greatest(start, end))
    return df.withColumn("_bucket", F.explode(F.sequence(_bucket(lo, F.col("_size")), _bucket(hi, F.col("_size")))))


def events_in_windows(
    windows: DataFrame,
    events: DataFrame,
    entity: str,
    window_start: str,
    window_end: str,
    event_time: str,
    sizes: Sequence[int] | None = None,
) -> DataFrame:
    """All (window, event) pairs of one entity with ``window_start <= t < window_end``.

    ``windows`` and ``events`` must not share column names other than
    ``entity``. Windows whose end is not after their start match nothing.
    Rows with a null event time never match. ``sizes`` are the ``bucket_sizes`` of the windows.
    """
    sizes = bucket_sizes(windows, window_start, window_end) if sizes is None else sizes
    w = with_buckets(
        windows.where(F.col(window_end) > F.col(window_start)), F.col(window_start), F.col(window_end)
    )
    e = (
        events.where(F.col(event_time).isNotNull())
        .withColumnRenamed(entity, "_e_entity")
        .withColumn("_e_size", F.lit(sizes[0]) if len(sizes) == 1 else F.explode(F.array(*map(F.lit, sizes)).cast("array<int>")))
        .withColumn("_e_bucket", _bucket(day_number(F.col(event_time)), F.col("_e_size")))
    )
    # Columns are resolved by their (unique) names: both sides may share lineage.
    cond = (
        (F.col(entity) == F.col("_e_entity"))
        & (F.col("_size") == F.col("_e_size"))
        & (F.col("_bucket") == F.col("_e_bucket"))
        & (F.col(event_time) >= F.col(window_start))
        & (F.col(event_time) < F.col(window_end))
    )
    return w.hint("merge").join(e, cond, "inner").drop("_e_entity", "_size", "_bucket", "_e_size", "_e_bucket")


def _overlaps(windows: DataFrame, intervals: DataFrame, carried: list[str], entity: str, window_start: str, window_end: str,
              interval_start: str, interval_end: str, how: str) -> DataFrame:
    """Windows joined with the intervals of their entity that have ``i_start < w_end AND i_end >= w_start``.

    Any such pair has intersecting hulls, so it meets in at least one shared
    bucket; zero-length and inverted intervals included.
    """
    w = with_buckets(windows.select(*carried, window_start, window_end), F.col(window_start), F.col(window_end))
    # Clip each interval to the overall span of its entity's windows of each bucket size:
    # an overlapping pair meets inside that span, and a bogus far-off end then
    # costs no extra buckets. Intervals of entities without windows drop out.
    spans = windows.groupBy(F.col(entity).alias("_entity"), _size(F.col(window_start), F.col(window_end)).alias("_i_size")).agg(
        F.min(F.least(window_start, window_end)).alias("_span_lo"),
        F.max(F.greatest(window_start, window_end)).alias("_span_hi"),
    )
    i = intervals.select(
        F.col(entity).alias("_entity"), F.col(interval_start).alias("_i_start"), F.col(interval_end).alias("_i_end")
    ).where(F.col("_i_start").isNotNull() & F.col("_i_end").isNotNull()).join(spans, "_entity")
    lo = _bucket(day_number(F.greatest(F.least("_i_start", "_i_end"), F.col("_span_lo"))), F.col("_i_size"))
    hi = _bucket(day_number(F.least(F.greatest("_i_start", "_i_end"), F.col("_span_hi"))), F.col("_i_size"))
    i = i.withColumn(
        "_i_bucket", F.explode(F.when(lo <= hi, F.sequence(lo, hi)).otherwise(F.array().cast("array<int>")))
    ).drop("_span_lo", "_span_hi")
    cond = (
        (F.col(entity) == F.col("_entity"))
        & (F.col("_size") == F.col("_i_size"))
        & (F.col("_bucket") == F.col("_i_bucket"))
        & (F.col("_i_start") < F.col(window_end))
        & (F.col("_i_end") >= F.col(window_start))
    )
    return w.hint("merge").join(i, cond, how)


def windows_overlapped(
    windows: DataFrame,
    intervals: DataFrame,
    key: Sequence[str],
    entity: str,
    window_start: str,
    window_end: str,
    interval_start: str,
    interval_end: str,
) -> DataFrame:
    """Distinct window keys overlapped by an interval: ``i_start < w_end AND i_end >= w_start``."""
    carried = list(dict.fromkeys([entity, *key]))
    met = _overlaps(windows, intervals, carried, entity, window_start, window_end, interval_start, interval_end, "left_semi")
    return met.select(*key).distinct()


def intervals_in_windows(
    windows: DataFrame,
    intervals: DataFrame,
    key: Sequence[str],
    entity: str,
    window_start: str,
    window_end: str,
    interval_start: str,
    interval_end: str,
) -> DataFrame:
    """Distinct (window key, interval start, interval end) with ``i_start < w_end AND i_end >= w_start``.

    The pair form of ``windows_overlapped``: windows keep their key and
    bounds, intervals are identified by their bounds (copies coincide).
    """
    carried = list(dict.fromkeys([entity, *key]))
    met = _overlaps(windows, intervals, carried, entity, window_start, window_end, interval_start, interval_end, "inner")
    return met.select(*key, window_start, window_end, "_i_start", "_i_end").distinct()
