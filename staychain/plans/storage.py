"""Storage jobs: load checks, reusable concept-set tables, text export, reload and catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staychain.plans.concepts import concept_set_table
from staychain.plans.markers import chain_markers
from staychain.session import work_folder
from staychain.sources.versioned import VersionedTable
from staychain.sources.cdm import Cdm, load_cdm, table_row_counts
from staychain.sources.files import export_csv, persist_chains, read_chain_table_csv, read_csv, read_persisted_chains
from staychain.sources.schemas import CHAIN_COLUMNS, CHAIN_TABLE_SCHEMA


def write_concept_sets(cdm: Cdm, path: str) -> DataFrame:
    """Build the three concept sets from the current vocabulary and store them as one table.

    Each set is a partition (``concept_set=<name>``) of the Parquet table at
    ``path``, written as a new version on every run; later jobs of the run
    read it back.
    """
    table = concept_set_table(cdm.concept, cdm.concept_ancestor)
    store = VersionedTable(cdm.spark, path)
    version = store.commit({"data": table}, partition_by={"data": ["concept_set"]})
    return store.read("data", version).select("concept_set", F.col("concept_id").cast("long"))


def export_chain_table(chains: DataFrame, path: str) -> DataFrame:
    """Write the chain table as comma-separated text with a header and read it back with its types."""
    export_csv(chains.select(*CHAIN_COLUMNS), path)
    return read_csv(chains.sparkSession, path, CHAIN_TABLE_SCHEMA)


def run_load_cdm_tables(spark: SparkSession, source: str) -> DataFrame:
    """Load the ten source tables with declared schemas and count their rows."""
    return table_row_counts(spark, source)


def run_build_concept_sets(spark: SparkSession, source: str) -> DataFrame:
    """Build the three concept sets and store them as one table."""
    cdm = load_cdm(spark, source)
    return write_concept_sets(cdm, f"{work_folder(spark, 'concept_sets')}/concept_sets")


def run_export_chain_csv(spark: SparkSession, source: str) -> DataFrame:
    """Write the chain table as header CSV and read it back with its types."""
    chains = chain_markers(load_cdm(spark, source))
    return export_chain_table(chains, f"{work_folder(spark, 'export')}/chains_csv")


def run_reload_chain_table(spark: SparkSession, source: str) -> DataFrame:
    """Write the chain table as text, then reload it with full types and the chain number."""
    path = f"{work_folder(spark, 'reload')}/chains_csv"
    export_csv(chain_markers(load_cdm(spark, source)), path)
    return read_chain_table_csv(spark, path)


def persist_chain_table_job(
    spark: SparkSession, source: str, schema: str | None = "scratch", table: str = "icu_visits_with_chains"
) -> DataFrame:
    """Store the chain table as a catalog table and read it back; nothing when ``schema`` is None."""
    if schema is None:
        return spark.createDataFrame([], CHAIN_TABLE_SCHEMA)
    folder = work_folder(spark, "catalog")
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}` LOCATION '{folder}/{schema}.db'")
    name = persist_chains(chain_markers(load_cdm(spark, source)), schema, table, location=f"{folder}/{table}")
    return read_persisted_chains(spark, name)


def run_persist_chain_table(spark: SparkSession, source: str) -> DataFrame:
    """Store the chain table as a catalog table laid out for lookups and read it back."""
    return persist_chain_table_job(spark, source)
