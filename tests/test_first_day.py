"""Care by day, first-day evidence, selection steps and glucose units, on worked cases."""

from __future__ import annotations

import pytest

from staychain import presets
from staychain.plans.glucose import harmonised_glucose
from tests.conftest import at, day, table

EARLY = {"measurement": [{"measurement_id": 1, "person_id": 1, "measurement_concept_id": 9, "measurement_datetime": at(13)}]}
LATER = {
    "measurement": [*EARLY["measurement"], {"measurement_id": 2, "person_id": 1, "measurement_concept_id": 8, "measurement_datetime": at(40)}],
    "procedure_occurrence": [{"procedure_occurrence_id": 1, "person_id": 1, "procedure_concept_id": 102, "procedure_datetime": at(50)}],
    "condition_occurrence": [{"condition_occurrence_id": 1, "person_id": 1, "condition_concept_id": 77, "condition_start_date": day(1, 3)}],
}


def test_glucose_comes_in_one_unit_without_copies(spark):
    cases = [(1, "mg/dL", 90.0), (1, "mg/dL", 90.0), (2, " mmol/L ", 5.0), (3, " ", 90.0), (4, "g/L", 1.0), (5, "mg/dl", float("nan")), (6, None, 5.0)]
    rows = [{"measurement_id": i, "person_id": 1, "measurement_concept_id": presets.GLUCOSE_CONCEPT_IDS[0], "unit_source_value": unit,
             "value_as_number": value, "unit_concept_id": 50 if i == 6 else 0} for i, unit, value in cases]
    units = table(spark, "concept", [{"concept_id": 50, "concept_name": "mmol/L"}])
    got = {r.measurement_id: (r.value_mgdl, r.reason) for r in harmonised_glucose(table(spark, "measurement", rows), units).collect()}
    assert got == {1: (90.0, None), 2: (pytest.approx(90.078), None), 3: (None, "no unit"), 4: (None, "other unit"), 5: (None, "no value"),
                   6: (pytest.approx(90.078), None)}
