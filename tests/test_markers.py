"""Care markers: procedure and drug bounds, measurement counts, rates and the ICU rules."""

from __future__ import annotations

from datetime import date
from staychain.plans.reports import approx_distinct_minute_counts
from tests.conftest import at, cdm_of, table


def drug(concept, route, start, end=None):
    return {"person_id": 1, "drug_concept_id": concept, "route_concept_id": route,
            "drug_exposure_start_datetime": start, "drug_exposure_start_date": start.date(),
            "drug_exposure_end_datetime": end, "drug_exposure_end_date": end.date() if end else None}


def measurements(times_concepts):
    return [{"measurement_id": i, "person_id": 1, "measurement_concept_id": c, "measurement_datetime": t,
             "value_as_number": 1.0} for i, (t, c) in enumerate(times_concepts)]


def test_estimated_minutes_take_little_room_for_each_chain(spark):
    cdm = cdm_of(spark, measurement=[{"person_id": 1, "measurement_datetime": at(i / 60)} for i in range(90)] * 2)
    chains = spark.createDataFrame([(1, 1, 1, at(0), at(1)), (2, 1, 1, at(0), at(1))],
                                   "person_id long, src_name int, chain_id int, chain_start timestamp_ntz, chain_end timestamp_ntz")
    estimates = approx_distinct_minute_counts(cdm, chains)
    assert {(r.person_id, r.est_measurement_minutes, r.est_observation_minutes) for r in estimates.collect()} == {(1, 60, 0), (2, 0, 0)}
    # Only these aggregations keep few groups in memory at a time.
    assert "ObjectHashAggregate" in estimates._jdf.queryExecution().executedPlan().toString()
