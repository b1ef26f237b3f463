"""The whole study reads catalog tables, writes its cohort as text and rewrites nothing without need."""

from __future__ import annotations

import tempfile

from staychain.plans.study import study_run
from staychain.session import work_folder
from staychain.sources.cdm import CDM_TABLES
from tests.conftest import at, cdm_of, visit, vocabulary_tables


def test_study_of_catalog_tables_runs_once(spark):
    location = tempfile.mkdtemp(prefix="staychain-study-")
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS study_source LOCATION '{location}/source.db'")
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS study_out LOCATION '{location}/out.db'")
    cdm = cdm_of(spark, **vocabulary_tables(), visit_occurrence=[visit(1, at(0), at(10))], person=[{"person_id": 1, "year_of_birth": 1960}])
    for name in CDM_TABLES:
        cdm.table(name).write.mode("overwrite").saveAsTable(f"study_source.{name}")
    root = work_folder(spark, "study-catalog")
    run = lambda: {r.output: r.rows for r in study_run(spark, "catalog:study_source", root, persist_schema="study_out").collect()}
    assert run() == {"chains": 1, "site_summary": 1, "site_thresholds": 1, "site_rate_histogram": 1, "cohort": 0}
    files = spark.table("study_out.icu_visits_with_chains").inputFiles()
    assert run()["chains"] == 1 and spark.table("study_out.icu_visits_with_chains").inputFiles() == files
