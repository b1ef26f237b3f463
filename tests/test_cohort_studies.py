"""Jobs on the finished cohort: hourly panel, propensity weights, validation across sites and release."""

from __future__ import annotations

import glob
import math

import numpy as np
import pytest

from staychain.plans.panel import hourly_panel
from staychain.plans.propensity import fitted_probabilities, propensity_weights
from staychain.plans.release import release_cohort
from staychain.session import work_folder
from staychain.sources.files import csv_folder
from tests.conftest import at, table

INSULIN = 4000001


def test_hourly_panel_carries_glucose_and_adds_up_insulin(spark):
    chain = (1, 3, 1, at(0.5), at(5))
    chains = spark.createDataFrame([chain, chain, (2, 3, 1, at(0), at(0)), (2, 3, 2, at(9), at(10))],
                                   "person_id long, src_name int, chain_id int, chain_start timestamp_ntz, chain_end timestamp_ntz")
    readings = [(1, at(0.4), 1.0), (1, at(1.5), 100.0), (1, at(1.6), 200.0), (1, at(3.6), 80.0), (1, at(5), 1.0), (1, None, 1.0), (3, at(1), 1.0)]
    glucose = spark.createDataFrame(readings, "person_id long, measurement_datetime timestamp_ntz, value_mgdl double")
    dose = lambda i, t, concept=INSULIN: {"drug_exposure_id": i, "person_id": 1, "drug_concept_id": concept, "drug_exposure_start_datetime": t}
    drugs = table(spark, "drug_exposure", [dose(1, at(0.5)), dose(1, at(0.5)), dose(2, at(4.5)), dose(3, at(4.9)), dose(4, at(2), 7), dose(5, None)])
    rows = hourly_panel(chains, glucose, drugs, [INSULIN]).orderBy("person_id", "chain_id", "hour_index").collect()
    assert [tuple(r) for r in rows] == [
        (1, 3, 1, 0, at(0.5), None, None, 1, 1), (1, 3, 1, 1, at(1.5), 150.0, 150.0, 0, 1), (1, 3, 1, 2, at(2.5), None, 150.0, 0, 1),
        (1, 3, 1, 3, at(3.5), 80.0, 80.0, 0, 1), (1, 3, 1, 4, at(4.5), None, 80.0, 2, 3), (2, 3, 2, 0, at(9), None, None, 0, 0)]


def test_fitted_probabilities_solve_the_likelihood_equations():
    rng = np.random.default_rng(2)
    x = np.column_stack([rng.integers(18, 95, 200), rng.integers(0, 2, 200), rng.integers(0, 6, 200)]).astype(float)
    total = rng.integers(1, 9, 200).astype(float)
    exposed = rng.binomial(total.astype(int), 1 / (1 + np.exp(3 - 0.04 * x[:, 0] - 0.3 * x[:, 2]))).astype(float)
    p = fitted_probabilities(x, exposed, total)
    # At the maximum, observed and expected sums of every covariate agree.
    assert np.allclose(np.column_stack([np.ones(200), x]).T @ (exposed - total * p), 0, atol=1e-6)
    dependent = np.column_stack([x, x[:, 0] + 2 * x[:, 2], np.full(200, 4.0)])
    assert np.allclose(fitted_probabilities(dependent, exposed, total), p)


@pytest.mark.parametrize("x, exposed, total", [
    ([[1], [2], [3], [4]], [0, 0, 1, 1], [1, 1, 1, 1]),          # apart
    ([[1], [2], [3], [4]], [0, 1, 2, 2], [1, 2, 2, 2]),          # apart but for one value
    ([[0, 5], [1, 5], [0, 6], [1, 6]], [0, 3, 0, 4], [4, 6, 5, 9]),  # no exposure without the first covariate
    ([[1], [2]], [0, 0], [3, 3]), ([[1], [2]], [3, 3], [3, 3]),
])
def test_separated_groups_have_no_finite_fit(x, exposed, total):
    assert fitted_probabilities(np.array(x, float), np.array(exposed, float), np.array(total, float)) is None


COHORT = "person_id long, src_name int, chain_id int, insulin_bin string, age int, sex string, comorbidity_score int, death_row int"


def test_weights_balance_the_groups(spark):
    rng = np.random.default_rng(4)
    rows = [(i, 1, 1, str(int(rng.random() < age / 120)), age, str(rng.choice(["Male", "Female"])), int(rng.integers(0, 4)), 0)
            for i, age in enumerate(rng.integers(20, 100, 400).tolist())]
    cohort = spark.createDataFrame([*rows, (*rows[0][:-1], 1), (999, 1, 1, "1", 50, None, 1, 0)], COHORT)
    weights, balance = propensity_weights(cohort)
    got = weights.toPandas()
    assert len(got) == 400 and math.isclose(got.propensity.sum(), got.exposed.sum(), rel_tol=1e-9)
    assert np.allclose(got.weight, 1 / np.where(got.exposed, got.propensity, 1 - got.propensity))
    report = {r.covariate: r for r in balance.collect()}
    assert abs(report["age"].before) > 0.3 and abs(report["age"].after) < 0.1
    nobody, report = propensity_weights(cohort.where("insulin_bin = '0'"))
    assert {(r.propensity, r.weight) for r in nobody.collect()} == {(None, None)} and report.where("before IS NOT NULL").count() == 0
    assert propensity_weights(cohort.limit(0))[0].count() == 0


def test_release_hides_persons_dates_and_ages(spark):
    columns = ("person_id long, src_name int, global_chain_id string, chain_start timestamp_ntz, chain_end timestamp_ntz, "
               "first_measurement timestamp_ntz, age int, sex string")
    rows = [(p, 1, f"{p}-1-{c}", at(c * 50), at(c * 50 + 5.25), at(c * 50 + 1) if c else None, 60 + p, None) for p in range(40) for c in range(2)]
    path = work_folder(spark, "release-test")
    release = release_cohort(spark.createDataFrame(rows, columns), path, b"made up for this test")
    got = release.toPandas()
    assert list(got.columns) == ["person_key", "src_name", "chain_start", "chain_end", "first_measurement", "age", "sex"]
    assert got.age.max() == 90 and got.person_key.nunique() == 40 and (got.groupby("person_key").size() == 2).all()
    shifts = set()
    for _, person in got.sort_values("chain_start").groupby("person_key"):
        days = {(start - at(50 * c)).total_seconds() / 86400 for c, start in enumerate(person.chain_start)}
        assert len(days) == 1 and days != {0.0} and days.pop() % 1 == 0
        assert ((person.chain_end - person.chain_start).dt.total_seconds() == 5.25 * 3600).all()
        shifts.add(person.chain_start.iloc[0])
    assert len(shifts) > 30
    text = "".join(open(p).read() for p in glob.glob(f"{csv_folder(spark, path).removeprefix('file:')}/*.csv"))
    assert "made up for this test" not in text and "secret" not in release._jdf.queryExecution().toString()
    again = release_cohort(spark.createDataFrame(rows, columns), work_folder(spark, "release-test"))
    assert not set(got.person_key) & {r.person_key for r in again.collect()}
