"""Ordered scans: the distributed path equals the window path, also with one dominant group."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from staychain.operators.ordered_scan import previous_value, running_max, running_total_by_key
from tests.compare import differences


@pytest.fixture
def skewed(spark):
    rng = np.random.default_rng(11)
    n = 4000
    pdf = pd.DataFrame({
        "g": np.where(rng.random(n) < 0.7, 0, rng.integers(1, 50, n)),
        "k": rng.integers(0, 300, n),
        "id": np.arange(n),
        "v": rng.normal(0, 10, n),
    })
    return spark.createDataFrame(pdf)


def rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_previous_value_paths_agree(spark, skewed):
    order = ["k", "id"]
    a = previous_value(skewed, ["g"], order, "v", "p", small_groups=True)
    b = previous_value(skewed, ["g"], order, "v", "p", small_groups=False, partitions=7)
    assert rows(a, ["id", "p"]) == rows(b, ["id", "p"])
    rev = [F.col("k").desc(), F.col("id").desc()]
    c = previous_value(skewed, ["g"], rev, "v", "p", small_groups=True)
    d = previous_value(skewed, ["g"], rev, "v", "p", small_groups=False, partitions=5)
    assert rows(c, ["id", "p"]) == rows(d, ["id", "p"])


def test_running_max_and_keyed_totals_paths_agree(spark, skewed):
    a = running_max(skewed, ["g"], ["k", "id"], "v", "m", small_groups=True)
    b = running_max(skewed, ["g"], ["k", "id"], "v", "m", small_groups=False, partitions=6)
    assert rows(a, ["id", "m"]) == rows(b, ["id", "m"])
    c = running_total_by_key(skewed, ["g"], "k", "v", "t", small_groups=True)
    d = running_total_by_key(skewed, ["g"], "k", "v", "t", small_groups=False, partitions=6)
    assert [(i, round(t, 9)) for i, t in rows(c, ["id", "t"])] == [(i, round(t, 9)) for i, t in rows(d, ["id", "t"])]
