"""Weights that make cohort chains with and without first-day insulin comparable."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staychain.plans.episodes import KEY
from staychain.plans.survival import cohort_table
from staychain.session import work_folder
from staychain.sources.files import export_csv

COVARIATES = ("age", "male", "comorbidity_score")


def fitted_probabilities(x: np.ndarray, exposed: np.ndarray, total: np.ndarray, max_iter: int = 200) -> np.ndarray | None:
    """The chance of exposure at each row of ``x`` in a logistic regression at its greatest likelihood.

    Row i stands for ``total[i]`` subjects, of whom ``exposed[i]`` are exposed. Columns may be constant or
    depend on each other. None where no finite coefficients reach the maximum: then some
    direction raises the fit of one subject or more for ever and lowers that of none.
    """
    if not 0 < exposed.sum() < total.sum():
        return None
    centred = x - x.mean(0)
    spread = np.abs(centred).max(0)
    design = np.column_stack([np.ones(len(x)), centred / np.where(spread > 0, spread, 1)])
    # Independent directions only.
    _, size, rows = np.linalg.svd(design, full_matrices=False)
    design = design @ rows[size > 1e-10 * size[0]].T
    likelihood = lambda eta: float(exposed @ eta - total @ np.logaddexp(0, eta))
    eta = np.zeros(len(x))
    for _ in range(max_iter):
        p = 1 / (1 + np.exp(-eta))
        step = design @ np.linalg.lstsq(design.T @ (design * (total * p * (1 - p))[:, None]), design.T @ (exposed - total * p), rcond=None)[0]
        largest = np.abs(step).max()
        if largest < 1e-11:
            return p
        if largest > 0.1 and (step[exposed > 0] > -1e-6 * largest).all() and (step[exposed < total] < 1e-6 * largest).all():
            return None
        while likelihood(eta + step) < likelihood(eta) - 1e-9 * abs(likelihood(eta)):
            step = step / 2
        eta = eta + step
    return p


def _differences(x: np.ndarray, exposed: np.ndarray, others: np.ndarray, spread: np.ndarray) -> list[float | None]:
    """Difference of the groups' means in pooled standard deviations; None without any spread."""
    means = (exposed @ x) / exposed.sum() - (others @ x) / others.sum()
    return [float(m / s) if s > 0 else None for m, s in zip(means, spread)]


def propensity_weights(cohort: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(weights, balance) for the chains of ``cohort`` with known sex, each once.

    ``weights`` has the chain key, exposed, propensity and weight, the inverse of the chance
    of the exposure that a chain had; both are null where the model has no finite fit. ``balance`` has
    each covariate's standardised mean difference before and after weighting.
    """
    subjects = cohort.where("sex IS NOT NULL").select(
        *KEY, (F.col("insulin_bin") == "1").alias("exposed"), "age", (F.col("sex") == "Male").cast("int").alias("male"), "comorbidity_score").distinct()
    # One row for each age, sex and score that occurs, however many chains there are.
    patterns = subjects.groupBy(*COVARIATES).agg(F.count_if("exposed").alias("exposed"), F.count(F.lit(1)).alias("total")).orderBy(*COVARIATES).toPandas()
    x = patterns[list(COVARIATES)].to_numpy(float)
    exposed, total = patterns["exposed"].to_numpy(float), patterns["total"].to_numpy(float)
    p = fitted_probabilities(x, exposed, total) if len(x) else None

    before = after = [None] * len(COVARIATES)
    if 0 < exposed.sum() < total.sum():
        variance = lambda n: (n @ x**2) / n.sum() - ((n @ x) / n.sum()) ** 2
        spread = np.sqrt(np.maximum((variance(exposed) + variance(total - exposed)) / 2, 0))
        before = _differences(x, exposed, total - exposed, spread)
        if p is not None:
            after = _differences(x, exposed / p, (total - exposed) / (1 - p), spread)
    spark = cohort.sparkSession
    balance = spark.createDataFrame(list(zip(COVARIATES, before, after)), "covariate string, before double, after double")

    fitted = [(*map(int, row), None if p is None else float(p[i])) for i, row in enumerate(x)]
    fitted = F.broadcast(spark.createDataFrame(fitted, "age int, male int, comorbidity_score int, propensity double"))
    chance = F.when(F.col("exposed"), F.col("propensity")).otherwise(1 - F.col("propensity"))
    return subjects.join(fitted, list(COVARIATES)).select(*KEY, "exposed", "propensity", (1 / chance).alias("weight")), balance


def insulin_propensity_job(spark: SparkSession, source: str, output: str | None = None) -> dict[str, DataFrame]:
    """Weights of the cohort over ``source``; the balance report is written as text below ``output``."""
    weights, balance = propensity_weights(cohort_table(spark, source))
    export_csv(balance, f"{output or work_folder(spark, 'propensity')}/balance")
    return {"weights": weights, "balance": balance}


def run_insulin_propensity_weights(spark: SparkSession, source: str) -> DataFrame:
    """Propensity of first-day insulin and inverse-probability weight of each cohort chain."""
    return insulin_propensity_job(spark, source)["weights"]
