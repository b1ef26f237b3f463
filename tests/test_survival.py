"""Survival models against brute-force versions, and the prefix scan they rely on."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from staychain.operators.prefix_scan import running_sums


def test_running_sums_match_pandas_with_a_dominant_group(spark):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame({"g": np.r_[np.zeros(3000, int), np.ones(20, int)], "t": np.arange(3020),
                        "v": rng.integers(0, 5, 3020).astype(float)})
    df = spark.createDataFrame(pdf)
    got = running_sums(df, ["g"], "t", ["v"], descending=True).toPandas().sort_values("t")
    want = pdf.iloc[::-1].groupby("g")["v"].cumsum().iloc[::-1]
    assert np.allclose(got["cum_v"].to_numpy(), want.sort_index().to_numpy())


def breslow_newton(x, t, d, iters=50):
    beta = np.zeros(x.shape[1])
    for _ in range(iters):
        w = np.exp(x @ beta)
        grad = np.zeros_like(beta)
        info = np.zeros((len(beta), len(beta)))
        for time in np.unique(t[d == 1]):
            risk = t >= time
            dead = (t == time) & (d == 1)
            s0 = w[risk].sum()
            s1 = (w[risk, None] * x[risk]).sum(0)
            s2 = (w[risk, None, None] * x[risk, :, None] * x[risk, None, :]).sum(0)
            k = dead.sum()
            grad += x[dead].sum(0) - k * s1 / s0
            info += k * (s2 / s0 - np.outer(s1, s1) / s0**2)
        step = np.linalg.solve(info, grad)
        beta = beta + step
        if np.abs(step).max() < 1e-12:
            break
    return beta, np.sqrt(np.diag(np.linalg.inv(info)))
