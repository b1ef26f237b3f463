"""Shared fixtures: a local Spark session, the test-data folder and literal-row table builders."""

from __future__ import annotations

import os
import tempfile
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import SparkSession

from staychain.session import prepare
from staychain.sources.cdm import CdmFrames
from staychain.sources.schemas import CDM_SCHEMAS, CDM_TABLES

BASE = datetime(2024, 1, 1)


def at(hours: float) -> datetime:
    """The time ``hours`` after 2024-01-01 00:00."""
    return BASE + timedelta(hours=hours)


def day(month: int, d: int) -> date:
    return date(2024, month, d)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("staychain-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="staychain-test-ckpt-"))
    prepare(session)
    yield session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd; taken from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def table(spark, name: str, rows: list[dict]):
    """A source table of literal rows; columns not given are null."""
    schema = CDM_SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def cdm_of(spark, **tables) -> CdmFrames:
    """A table bundle of literal rows; tables not given are empty."""
    return CdmFrames(spark, {name: table(spark, name, tables.get(name, [])) for name in CDM_TABLES})


def visit(vid: int, start, end, person: int = 1, site: str = "1", concept: int = 9201) -> dict:
    return {
        "visit_occurrence_id": vid, "person_id": person, "visit_concept_id": concept,
        "visit_start_datetime": start, "visit_end_datetime": end, "src_name": site,
    }


# Invented vocabulary for the concept-set cases (made up for the tests).
VOCABULARY = [
    (101, "Mechanical Ventilation", "Procedure", "SNOMED", "Procedure", "S", None),
    (102, "Pressure support", "Procedure", "SNOMED", "Procedure", "S", None),
    (103, "Arterial catheter placement", "Procedure", "CPT4", "Procedure", None, None),
    (104, "Radial line", "Procedure", "SNOMED", "Procedure", "S", None),
    (105, "Retired support mode", "Procedure", "SNOMED", "Procedure", "S", "D"),
    (106, "Appendectomy", "Procedure", "SNOMED", "Procedure", "S", None),
    (107, "Central line insertion", "Procedure", "ICD10PCS", "Procedure", "S", None),
    (201, "Norepinephrine", "Drug", "RxNorm", "Ingredient", "S", None),
    (202, "Norepinephrine 1 MG/ML", "Drug", "RxNorm", "Clinical Drug", "S", None),
    (203, "Norepinephrine solution", "Drug", "RxNorm", "Clinical Drug Form", "S", None),
    (204, "Aspirin", "Drug", "RxNorm", "Ingredient", "S", None),
    (301, "Intravenous", "Route", "SNOMED", "Qualifier Value", "S", None),
    (302, "Oral", "Route", "SNOMED", "Qualifier Value", "S", None),
]
ANCESTRY = [(101, 102), (103, 104), (101, 105), (201, 202), (201, 203)]


def vocabulary_tables() -> dict:
    cols = ("concept_id", "concept_name", "domain_id", "vocabulary_id", "concept_class_id",
            "standard_concept", "invalid_reason")
    concept = [dict(zip(cols, row)) for row in VOCABULARY]
    ancestor = [{"ancestor_concept_id": a, "descendant_concept_id": d} for a, d in ANCESTRY]
    return {"concept": concept, "concept_ancestor": ancestor}
