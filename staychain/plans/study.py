"""The whole study from one entry point, resumable after a stop.

Stages run in order - concept sets, chain table, site diagnostics, site
thresholds, optional catalog table, cohort - and each reads the outputs of
the stages before it. A stage's output folder is named by a fingerprint of
its inputs (the source files' names, sizes and times, the upstream
fingerprints) and parameters, and is marked committed only when complete.
A rerun skips every committed stage, finishes missing ones, and with nothing
changed rewrites nothing.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staychain import presets
from staychain.plans.cohort import merged_adult_chains, write_cohort
from staychain.plans.concepts import build_concept_sets
from staychain.plans.diagnostics import site_diagnostics, site_threshold_reports
from staychain.plans.markers import chain_markers, write_chain_table
from staychain.plans.storage import write_concept_sets
from staychain.session import checkpoint_root, materialize
from staychain.sources.cdm import CDM_TABLES, load_cdm, table_files
from staychain.sources.files import CHAIN_TABLE_NAME, csv_folder, persist_chains
from staychain.sources.versioned import MARKER, VersionedTable, exists, write_text

STAGES = ("concept_sets", "chains", "site_diagnostics", "site_thresholds", "persist", "cohort")
# Version of the stage output layout; part of every fingerprint, so outputs in an
# older layout are never taken for finished stages.
LAYOUT = 3


def source_fingerprint(spark: SparkSession, source: str, tables=CDM_TABLES) -> str:
    """Names, sizes and modification times of every source file."""
    entries = [[table, name, *state] for table in tables for name, state in table_files(spark, source, table).items()]
    return hashlib.sha256(json.dumps(sorted(entries)).encode()).hexdigest()[:20]


def _fingerprint(*parts) -> str:
    return hashlib.sha256(json.dumps([LAYOUT, *parts], sort_keys=True, default=str).encode()).hexdigest()[:20]


class Stage:
    def __init__(self, spark: SparkSession, root: str, name: str, fingerprint: str):
        self.spark = spark
        self.name = name
        self.fingerprint = fingerprint
        self.folder = f"{root}/{name}/{fingerprint}"

    @property
    def done(self) -> bool:
        return exists(self.spark, f"{self.folder}/{MARKER}")

    def commit(self) -> None:
        write_text(self.spark, f"{self.folder}/{MARKER}", json.dumps({"stage": self.name}))


def study_run(
    spark: SparkSession,
    source: str,
    root: str,
    gap_hours: float = presets.GAP_HOURS,
    rate_min_threshold: float = presets.RATE_MIN_THRESHOLD,
    rate_raw_threshold: float = presets.RATE_RAW_THRESHOLD,
    min_types_threshold: int = presets.MIN_TYPES_THRESHOLD,
    persist_schema: str | None = None,
    stop_after: str | None = None,
) -> DataFrame | None:
    """Run or resume every stage; return (output, rows) for each output written.

    ``stop_after`` ends the run after the named stage (returning None), as an
    interrupted run would; a later call finishes the remaining stages.
    """
    cdm = load_cdm(spark, source)
    src = source_fingerprint(spark, source)
    params = [gap_hours, rate_min_threshold, rate_raw_threshold, min_types_threshold]

    sets = Stage(spark, root, "concept_sets", _fingerprint("concept_sets", src))
    if not sets.done:
        write_concept_sets(cdm, f"{sets.folder}/data")
        sets.commit()
    if stop_after == "concept_sets":
        return None

    chains = Stage(spark, root, "chains", _fingerprint("chains", src, sets.fingerprint, params))
    if not chains.done:
        concept_sets = build_concept_sets(cdm, table=VersionedTable(spark, f"{sets.folder}/data").read("data"))
        table = chain_markers(cdm, gap_hours, rate_min_threshold, rate_raw_threshold, min_types_threshold,
                              sets=concept_sets, keep_key=True)
        write_chain_table(table, f"{chains.folder}/data")
        chains.commit()
    if stop_after == "chains":
        return None
    chain_table = VersionedTable(spark, f"{chains.folder}/data").read("data")

    diag = Stage(spark, root, "site_diagnostics", _fingerprint("site_diagnostics", chains.fingerprint))
    if not diag.done:
        site_diagnostics(chain_table, diag.folder)
        diag.commit()
    if stop_after == "site_diagnostics":
        return None

    thresholds = Stage(spark, root, "site_thresholds", _fingerprint("site_thresholds", chains.fingerprint))
    if not thresholds.done:
        site_threshold_reports(chain_table, thresholds.folder)
        thresholds.commit()
    if stop_after == "site_thresholds":
        return None

    if persist_schema is not None:
        persist = Stage(spark, root, "persist", _fingerprint("persist", chains.fingerprint, persist_schema))
        if not (persist.done and spark.catalog.tableExists(f"{persist_schema}.{CHAIN_TABLE_NAME}")):
            persist_chains(chain_table, persist_schema)
            if not persist.done:
                persist.commit()
    if stop_after == "persist":
        return None

    cohort = Stage(spark, root, "cohort", _fingerprint("cohort", src, chains.fingerprint))
    if not cohort.done:
        write_cohort(materialize(merged_adult_chains(cdm, chain_table)), cohort.folder)
        cohort.commit()

    def text(path: str) -> DataFrame:
        return spark.read.option("header", True).csv(csv_folder(spark, path))

    outputs = [
        ("chains", chain_table),
        ("site_summary", text(f"{diag.folder}/site_summary")),
        ("site_thresholds", text(f"{thresholds.folder}/site_thresholds")),
        ("site_rate_histogram", text(f"{thresholds.folder}/site_rate_histogram")),
        ("cohort", text(f"{cohort.folder}/cohort")),
    ]
    out = None
    for name, df in outputs:
        part = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("output"), "rows")
        out = part if out is None else out.unionByName(part)
    return out


def run_study_run(spark: SparkSession, source: str) -> DataFrame:
    """The study over ``source`` with its outputs below the session's checkpoint folder.

    The folder is stable for a given source, so a later call resumes.
    """
    root = f"{checkpoint_root(spark).rstrip('/')}/staychain/study/{_fingerprint(source)}"
    return study_run(spark, source, root)
