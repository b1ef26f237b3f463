"""Keep a stored study current as source files arrive.

Every row of the chain table and of the cohort depends on one person's rows, the
vocabulary and the study's settings. A refresh compares the list of source files with
the one stored beside the results. Where files were only added, the persons in them are worked
out anew and replaced in their buckets; all other buckets keep their files. Reports
over all persons are then drawn up from the stored tables. A changed or missing file,
another vocabulary or other settings lead to a full run. Without new files nothing is written.

Tables and reports of a refresh become visible together.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staychain import presets
from staychain.plans.cohort import cohort_sizes, insulin_distribution, merged_adult_chains, survival_cohort_of
from staychain.plans.diagnostics import site_rate_histogram, site_summary, site_thresholds
from staychain.plans.markers import chain_markers
from staychain.session import materialize
from staychain.sources.buckets import PersonBuckets
from staychain.sources.cdm import CdmFrames, bundle, load_cdm, table_files
from staychain.sources.files import CSV_OPTIONS
from staychain.sources.versioned import Attempt

CHAIN_TABLES = ("visit_occurrence", "procedure_occurrence", "drug_exposure", "measurement", "observation")
COHORT_TABLES = (*CHAIN_TABLES, "person", "death", "condition_occurrence")
VOCABULARY = ("concept", "concept_ancestor")


@dataclass(frozen=True)
class Settings:
    """What a study may choose: the visit gap of a chain and the thresholds of intensive monitoring."""

    gap_hours: float = presets.GAP_HOURS
    rate_min_threshold: float = presets.RATE_MIN_THRESHOLD
    rate_raw_threshold: float = presets.RATE_RAW_THRESHOLD
    min_types_threshold: int = presets.MIN_TYPES_THRESHOLD


def restrict(cdm, persons: DataFrame, tables: Sequence[str]) -> CdmFrames:
    """The bundle with the person-keyed ``tables`` limited to ``persons`` (distinct ids); the vocabulary untouched."""
    frames = dict(cdm._frames) if isinstance(cdm, CdmFrames) else bundle(cdm)._frames
    return CdmFrames(cdm.spark, frames | {name: frames[name].join(persons, "person_id", "left_semi") for name in tables})


def persons_in_new_files(spark: SparkSession, tables: Sequence[str], before: dict, now: dict) -> DataFrame | None:
    """Distinct ids of the persons in files that are in ``now`` but not in ``before``.

    None where a file of ``before`` has changed or is gone: then anybody's rows may differ.
    """
    if any(now[t].get(name) != state for t in tables for name, state in before[t].items()):
        return None
    added = [[name for name in now[t] if name not in before[t]] for t in tables]
    ids = [spark.read.parquet(*names).select(F.col("person_id").cast("long").alias("person_id")) for names in added if names]
    none = spark.createDataFrame([], "person_id long")
    return materialize(reduce(DataFrame.unionByName, ids, none).where("person_id IS NOT NULL").distinct())


def refresh(
    spark: SparkSession,
    source: str,
    path: str,
    tables: Sequence[str],
    build: Callable[[object, Settings], dict[str, DataFrame]],
    settings: Settings = Settings(),
    buckets: int | None = None,
    write_reports: Callable[[Attempt, dict[str, DataFrame]], None] | None = None,
) -> PersonBuckets:
    """Bring what is stored at ``path`` up to date with the files of ``source``.

    ``build`` works out the stored tables from a bundle of source tables, of which
    ``tables`` are keyed by person. ``source`` is a folder or ``catalog:<database>``.
    """
    cdm, results = load_cdm(spark, source), PersonBuckets(spark, path)
    before, files = results.metadata(), {t: table_files(spark, source, t) for t in (*tables, *VOCABULARY)}
    if before and before["settings"] == asdict(settings) and before["files"] == files:
        return results
    persons = None
    if before and before["settings"] == asdict(settings) and all(before["files"][t] == files[t] for t in VOCABULARY):
        persons = persons_in_new_files(spark, tables, before["files"], files)
    fresh = build(cdm if persons is None else restrict(cdm, persons, tables), settings)
    results.update(results.begin(), fresh, persons, {"settings": asdict(settings), "files": files}, buckets, write_reports)
    return results


def _chains(cdm, settings: Settings) -> dict[str, DataFrame]:
    return {"chains": chain_markers(cdm, **asdict(settings))}


def _adults(cdm, settings: Settings) -> dict[str, DataFrame]:
    return {"adults": merged_adult_chains(cdm, materialize(chain_markers(cdm, **asdict(settings), keep_key=True)))}


def _study(cdm, settings: Settings) -> dict[str, DataFrame]:
    chains = materialize(chain_markers(cdm, **asdict(settings)))
    return {"chains": chains, "adults": merged_adult_chains(cdm, chains)}


def _write_reports(attempt: Attempt, tables: dict[str, DataFrame]) -> None:
    chains, adults = tables["chains"], tables["adults"]
    cohort = survival_cohort_of(adults)
    reports = {
        "site_summary": site_summary(chains), "site_thresholds": site_thresholds(chains), "site_rate_histogram": site_rate_histogram(chains),
        "cohort": cohort, "cohort_sizes": cohort_sizes(adults), "insulin_distribution": insulin_distribution(cohort),
    }
    for name, report in reports.items():
        attempt.write(name, report, "csv", CSV_OPTIONS)


def refresh_chain_table(spark: SparkSession, source: str, path: str, settings: Settings = Settings(), buckets: int | None = None) -> DataFrame:
    """Keep the chain table at ``path`` equal to the chain job over all current rows."""
    return refresh(spark, source, path, CHAIN_TABLES, _chains, settings, buckets).table("chains")


def refresh_cohort(spark: SparkSession, source: str, path: str, settings: Settings = Settings(), buckets: int | None = None) -> DataFrame:
    """Keep the cohort at ``path`` equal to the cohort job over all current rows."""
    return survival_cohort_of(refresh(spark, source, path, COHORT_TABLES, _adults, settings, buckets).table("adults"))


def refresh_study(spark: SparkSession, source: str, path: str, settings: Settings = Settings(), buckets: int | None = None) -> PersonBuckets:
    """Keep the chain table, the site reports and the cohort at ``path`` current, together.

    The tables ``chains`` and ``adults`` are read with ``table(name)``. The folders
    ``part_path(name)`` hold text with a header: ``site_summary``, ``site_thresholds``,
    ``site_rate_histogram``, ``cohort``, ``cohort_sizes`` and ``insulin_distribution``.
    """
    return refresh(spark, source, path, COHORT_TABLES, _study, settings, buckets, _write_reports)


def study_overview(study: PersonBuckets) -> DataFrame:
    """Per site of a stored study: chains, intensive ones, the 75th percentile of monitoring, cohort rows and deaths."""
    chains = study.table("chains").groupBy("src_name").agg(
        F.count(F.lit(1)).alias("chains"), F.count_if("icu_level_care").alias("icu_chains"))
    thresholds = study.spark.read.options(**CSV_OPTIONS).csv(study.part_path("site_thresholds")).select(
        F.col("src_name").cast("int").alias("src_name"), F.col("p75_comb").cast("double").alias("p75_comb"))
    cohort = survival_cohort_of(study.table("adults")).groupBy("src_name").agg(
        F.count(F.lit(1)).alias("cohort_rows"), F.count_if(F.col("status") == 1).alias("deaths"))
    return chains.join(thresholds, "src_name", "left").join(cohort, "src_name", "left").fillna(0, ["cohort_rows", "deaths"]).select(
        "src_name", "chains", "icu_chains", "p75_comb", "cohort_rows", "deaths")
