"""Site diagnostics: quantiles, rounding, histogram bins and their scalable operators."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from staychain.operators import ordered_scan, quantiles
from staychain.operators.quantiles import exact_quantiles
from staychain.plans.diagnostics import approx_site_thresholds, site_rate_histogram, site_summary, site_thresholds
from tests import compare


def rates(spark, values, site=1):
    return spark.createDataFrame([(site, float(v)) for v in values], "src_name INT, combined_min_events_per_hour DOUBLE")


def test_interpolated_quantiles(spark):
    row = site_thresholds(rates(spark, [10, 0, 2, 1])).first()
    assert (row.p50_comb, row.p75_comb, row.n) == (1.5, 4.0, 4)
    assert row.p90_comb == pytest.approx(7.6)


def test_exact_quantiles_match_numpy_on_skewed_groups(spark):
    rng = np.random.default_rng(5)
    big = rng.exponential(3.0, 5000)
    small = rng.normal(0, 1, 7)
    df = spark.createDataFrame([(1, float(x)) for x in big] + [(2, float(x)) for x in small], "g INT, x DOUBLE")
    got = {r.g: r for r in exact_quantiles(df, "g", "x", {"q10": 0.1, "q50": 0.5, "q99": 0.99}, "n").collect()}
    for g, values in ((1, big), (2, small)):
        for name, p in (("q10", 0.1), ("q50", 0.5), ("q99", 0.99)):
            assert got[g][name] == pytest.approx(float(np.quantile(values, p)), rel=1e-12, abs=1e-12)
        assert got[g].n == len(values)


def test_quantiles_of_large_groups_sort_few_values(spark, monkeypatch):
    values = F.when(F.col("id") % 7 == 0, 1).otherwise(0).alias("g"), F.round(F.randn(3) * 100, 1).alias("x")
    df = spark.range(400_000).select(*values).union(spark.createDataFrame([(2, 5.0), (3, 1.0), (3, 2.0), (4, None)], "g int, x double")).checkpoint()
    probs = {"least": 0.0, "q50": 0.5, "q75": 0.753, "most": 1.0}
    whole = sorted(exact_quantiles(df, "g", "x", probs).collect())
    monkeypatch.setattr(ordered_scan, "MAX_GROUP_ROWS", 0)
    assert compare.differences(exact_quantiles(df, "g", "x", probs).collect(), whole) == []
    near, _ = quantiles._between(df.where("g = 0"), "g", "x", probs)
    assert near.count() < 10_000


def test_percentages_round_exact_halves_to_even(spark):
    flags = [(1, i == 0, False, i == 0, False) for i in range(16)]
    df = spark.createDataFrame(flags, "src_name INT, has_procedure BOOLEAN, has_drugs BOOLEAN, "
                                      "icu_level_care BOOLEAN, icu_by_monitoring BOOLEAN")
    row = site_summary(df).first()
    assert (row.chains, row.n_icu, row.pct_icu, row.pct_proc, row.pct_drug) == (16, 1, 6.2, 6.2, 0.0)


def test_histogram_bins(spark):
    got = sorted((r.bin, r.chains) for r in site_rate_histogram(rates(spark, [0, 0.5, 0.6, 59])).collect())
    assert got == [(0, 2), (1, 1), (59, 1)]
    same = site_rate_histogram(rates(spark, [3, 3])).collect()
    assert [(r.bin, r.bin_lo, r.bin_hi, r.chains) for r in same] == [(0, 3.0, 3.0, 2)]


def test_approx_quantiles_within_one_percent_rank(spark):
    rng = np.random.default_rng(2)
    values = np.sort(rng.gamma(2.0, 1.0, 3000))
    row = approx_site_thresholds(rates(spark, values)).first()
    n = len(values)
    for name, p in (("p50_comb", 0.5), ("p75_comb", 0.75), ("p90_comb", 0.9)):
        lo = values[max(1, int(np.floor((p - 0.01) * n))) - 1]
        hi = values[min(n, int(np.ceil((p + 0.01) * n))) - 1]
        assert lo <= row[name] <= hi
    assert row.n == n
