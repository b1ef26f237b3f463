"""Sinks and reloads: delimited text files and catalog tables.

Text files carry a header row, write nulls as ``NA`` and times as ISO text with
microseconds, and are read back with a declared schema (never inferred), so
64-bit ids and sub-second times survive the round trip.

Writing to a location replaces what readers see there without deleting
anything: each write is a new committed version of the location
(``staychain.sources.versioned``), and readers take the latest one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staychain.sources.schemas import CHAIN_COLUMNS, CHAIN_TABLE_SCHEMA
from staychain.sources.versioned import VersionedTable

TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
CSV_OPTIONS = {
    "header": "true",
    "nullValue": "NA",
    "timestampFormat": TIME_FORMAT,
    "timestampNTZFormat": TIME_FORMAT,
    "dateFormat": "yyyy-MM-dd",
}


def export_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as comma-separated text with a header as the new current output at ``path``.

    Returns the folder holding the text files.
    """
    store = VersionedTable(df.sparkSession, path)
    version = store.commit({"csv": df}, fmt="csv", options=CSV_OPTIONS)
    return store.part_path("csv", version)


def csv_folder(spark: SparkSession, path: str) -> str:
    """The folder of the current text output at ``path`` (or ``path`` itself for plain folders)."""
    return VersionedTable(spark, path).part_path("csv") or path


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read text written by ``export_csv`` (or any header CSV folder) with a declared schema."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).option("mode", "FAILFAST").csv(csv_folder(spark, path))


def read_chain_table_csv(spark: SparkSession, path: str) -> DataFrame:
    """Reload a chain table written as text, with full types and the chain number recovered."""
    df = read_csv(spark, path, CHAIN_TABLE_SCHEMA)
    return df.withColumn("chain_id", F.regexp_extract(F.col("global_chain_id"), r"-(\d+)$", 1).cast("int"))


CHAIN_TABLE_NAME = "icu_visits_with_chains"
FLAG_COLUMNS = ("icu_level_care", "has_procedure", "has_drugs")


def persist_chains(
    chains: DataFrame,
    schema: str | None = "scratch",
    table: str = CHAIN_TABLE_NAME,
    buckets: int | None = None,
    location: str | None = None,
) -> str | None:
    """Store the chain table as a catalog table laid out for lookups.

    Files are partitioned by site, bucketed by person and sorted by the three
    flags inside each bucket, so selections by site prune folders, lookups by
    person read one bucket, and flag filters skip row groups by their
    statistics. The schema is created when missing. The table is external:
    its files go to a new version under ``location`` (default: below the
    schema's location). It takes the place of an earlier table of that name once
    it is complete. No files are deleted: an external table only leaves the
    catalog, and a managed one is kept as ``<table>_replaced_<id>``. With
    ``schema=None`` nothing is written and ``None`` is returned.
    """
    if schema is None:
        return None
    spark = chains.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}`")
    name, run = f"`{schema}`.`{table}`", uuid.uuid4().hex[:12]
    if location is None:
        db_location = spark.sql(f"DESCRIBE SCHEMA `{schema}`").where("info_name = 'Location'").first()["info_value"]
        location = f"{db_location.rstrip('/')}/{table}_files"
    store = VersionedTable(spark, location)
    numbers = store._numbers()
    version = (numbers[-1] if numbers else 0) + 1
    folder = f"{store.folder(version)}/attempt-{run}"
    new = f"`{schema}`.`{table}_new_{run}`"
    (
        chains.select(*CHAIN_COLUMNS)
        .repartition(n, "person_id")
        .write.mode("errorifexists")
        .format("parquet")
        .option("path", folder)
        .partitionBy("src_name")
        .bucketBy(n, "person_id")
        .sortBy(*FLAG_COLUMNS)
        .saveAsTable(new)
    )
    if spark.catalog.tableExists(f"{schema}.{table}"):
        external = spark.catalog.getTable(f"{schema}.{table}").tableType == "EXTERNAL"
        spark.sql(f"DROP TABLE {name}" if external else f"ALTER TABLE {name} RENAME TO `{schema}`.`{table}_replaced_{run}`")
    spark.sql(f"ALTER TABLE {new} RENAME TO {name}")
    return name


def read_persisted_chains(spark: SparkSession, name: str) -> DataFrame:
    """Read a persisted chain table back in the chain table's column order and types."""
    return spark.table(name).select(*[F.col(f.name).cast(f.dataType) for f in CHAIN_TABLE_SCHEMA.fields])
