"""Reports over a small extract whose results are worked out by hand.

All rows are made up for these tests. Person 1 (born 1950) has one stay of 48 hours at
site 1, made of two visits three hours apart, with a ventilation procedure, two insulin
doses on the first day, one glucose reading of 100 held to the day's end, diabetes, and
dies ten days after the first day began. Person 2 (born 2012) and person 3 (born 1990)
have one plain stay each at site 2; person 3 comes back after 100 hours.
"""

from __future__ import annotations

import pytest

from staychain import presets
from staychain.plans import diagnostics, reports
from tests.compare import differences, duckdb_rows
from tests.conftest import at, day, table, visit, vocabulary_tables
from staychain.sources.schemas import CDM_TABLES


@pytest.fixture(scope="module")
def extract(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("extract"))
    diabetes = presets.COMORBIDITY_ANCESTORS["diabetes"][0]
    vocabulary = vocabulary_tables()
    vocabulary["concept_ancestor"] = vocabulary["concept_ancestor"] + [{"ancestor_concept_id": diabetes, "descendant_concept_id": 900}]
    rows = vocabulary | {
        "person": [{"person_id": p, "year_of_birth": y, "gender_concept_id": g} for p, y, g in ((1, 1950, 8507), (2, 2012, 8532), (3, 1990, 8532))],
        "visit_occurrence": [visit(1, at(0), at(20)), visit(2, at(23), at(48)), visit(3, at(5), at(15), person=2, site="2"),
                             visit(4, at(10), at(20), person=3, site="2"), visit(5, at(120), at(130), person=3, site="2")],
        "procedure_occurrence": [{"procedure_occurrence_id": 1, "person_id": 1, "procedure_concept_id": 101, "procedure_date": day(1, 1), "procedure_datetime": at(1)}],
        "drug_exposure": [{"drug_exposure_id": i, "person_id": 1, "drug_concept_id": presets.INSULIN_CONCEPT_IDS[0],
                           "drug_exposure_start_date": day(1, 1), "drug_exposure_start_datetime": at(i)} for i in (2, 3)],
        "measurement": [{"measurement_id": 1, "person_id": 1, "measurement_concept_id": presets.GLUCOSE_CONCEPT_IDS[0],
                         "measurement_date": day(1, 1), "measurement_datetime": at(4), "value_as_number": 100.0}],
        "condition_occurrence": [{"condition_occurrence_id": 1, "person_id": 1, "condition_concept_id": 900, "condition_start_date": day(1, 1)}],
        "death": [{"person_id": 1, "death_date": day(1, 12)}],
    }
    for name in CDM_TABLES:
        table(spark, name, rows.get(name, [])).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_site_reports(spark, extract):
    assert [r.global_chain_id for r in diagnostics.run_earliest_icu_chains(spark, extract).collect()] == ["1-1-1"]
    sites = {r.src_name: r.chains for r in diagnostics.run_site_summary(spark, extract).collect()}
    assert sites == {1: 1, 2: 3}


def test_gaps_between_chains(spark, extract):
    by_gap = {r.gap_hours: r.chains for r in reports.run_gap_sensitivity(spark, extract).collect()}
    assert by_gap[6] == 4
    assert max(by_gap.values()) <= 5 and min(by_gap.values()) >= 3


@pytest.mark.parametrize("run,sql", [(reports.run_visit_quality_by_site, reports.VISIT_QUALITY_BY_SITE_SQL),
                                     (reports.run_event_duplicate_audit, reports.EVENT_DUPLICATE_AUDIT_SQL)])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_audits_match_their_sql(spark, data_dir, run, sql, folder):
    columns, expected = duckdb_rows(sql, f"{data_dir}/{folder}")
    df = run(spark, f"{data_dir}/{folder}")
    assert df.columns == columns and differences(df.collect(), expected) == []
