"""Reading the clinical source tables with declared, checked schemas.

A *source* is either a folder holding one Parquet dataset per table
(``<folder>/<table>.parquet`` or ``<folder>/<table>``) or a catalog database
written as ``catalog:<database>``. Reads are lazy: only the declared columns
are scanned, so Spark prunes every other column at the Parquet reader and
pushes filters of later steps into the scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staychain.session import prepare
from staychain.sources.schemas import CDM_SCHEMAS, CDM_TABLES, accepts


class SchemaMismatch(ValueError):
    """A source table lacks a required column or holds it with a wrong type."""


def _raw_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    if source.startswith("catalog:"):
        return spark.table(f"{source[len('catalog:'):]}.{table}")
    base = source.rstrip("/")
    try:
        return spark.read.parquet(f"{base}/{table}.parquet")
    except AnalysisException:
        return spark.read.parquet(f"{base}/{table}")


def table_files(spark: SparkSession, source: str, table: str) -> dict[str, list[int]]:
    """Size and modification time of each file that the table is read from."""
    names = set(_raw_table(spark, source, table).inputFiles())
    out = {}
    for folder in {name.rsplit("/", 1)[0] for name in names}:
        path = spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(folder))
        for status in path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path):
            if status.getPath().toUri().toString() in names or status.getPath().toString() in names:
                out[status.getPath().toString()] = [status.getLen(), status.getModificationTime()]
    return out


def check_columns(df: DataFrame, schema: T.StructType, table: str) -> None:
    """Raise ``SchemaMismatch`` unless every declared column is present with an accepted type."""
    found = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif not accepts(field.dataType, found[field.name]):
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))


def conform(df: DataFrame, schema: T.StructType, table: str) -> DataFrame:
    """Check ``df`` against ``schema`` and select the declared columns with their declared types."""
    check_columns(df, schema, table)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_cdm_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """One source table with its declared schema, checked and column-pruned."""
    if table not in CDM_SCHEMAS:
        raise KeyError(f"unknown table {table}")
    return conform(_raw_table(spark, source, table), CDM_SCHEMAS[table], table)


class Cdm:
    """The bundle of source tables of one location, each read on first use."""

    def __init__(self, spark: SparkSession, source: str):
        self.spark = prepare(spark)
        self.source = source

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    @cached_property
    def person(self) -> DataFrame:
        return read_cdm_table(self.spark, self.source, "person")

    @cached_property
    def visit_occurrence(self) -> DataFrame:
        return read_cdm_table(self.spark, self.source, "visit_occurrence")

    @cached_property
    def measurement(self) -> DataFrame:
        # NaN readings are treated as missing values.
        df = read_cdm_table(self.spark, self.source, "measurement")
        return df.withColumn(
            "value_as_number",
            F.when(F.isnan("value_as_number"), F.lit(None).cast("double")).otherwise(F.col("value_as_number")),
        )

    @cached_property
    def observation(self) -> DataFrame:
        return read_cdm_table(self.spark, self.source, "observation")

    @cached_property
    def drug_exposure(self) -> DataFrame:
        return read_cdm_table(self.spark, self.source, "drug_exposure")

    @cached_property
    def procedure_occurrence(self) -> DataFrame:
        return read_cdm_table(self.spark, self.source, "procedure_occurrence")

    @cached_property
    def condition_occurrence(self) -> DataFrame:
        return read_cdm_table(self.spark, self.source, "condition_occurrence")

    @cached_property
    def death(self) -> DataFrame:
        return read_cdm_table(self.spark, self.source, "death")

    @cached_property
    def concept(self) -> DataFrame:
        return read_cdm_table(self.spark, self.source, "concept")

    @cached_property
    def concept_ancestor(self) -> DataFrame:
        return read_cdm_table(self.spark, self.source, "concept_ancestor")


def load_cdm(spark: SparkSession, source: str) -> Cdm:
    """The table bundle of ``source``; tables are read lazily on first use."""
    return Cdm(spark, source)


def table_row_counts(spark: SparkSession, source: str) -> DataFrame:
    """Load all ten tables with their declared schemas and count the rows read.

    Each table is checked on load. Counting a Parquet scan with no columns
    reads only file footers.
    """
    cdm = load_cdm(spark, source)
    parts = [
        cdm.table(name).groupBy().agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), F.col("rows")
        )
        for name in CDM_TABLES
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


class CdmFrames:
    """A table bundle made of given DataFrames (for example, one person subset or streamed logs)."""

    def __init__(self, spark: SparkSession, frames: dict[str, DataFrame]):
        self.spark = spark
        self._frames = dict(frames)

    def __getattr__(self, name: str) -> DataFrame:
        frames = self.__dict__.get("_frames", {})
        if name in frames:
            return frames[name]
        raise AttributeError(name)

    def table(self, name: str) -> DataFrame:
        return self._frames[name]


def bundle(cdm) -> CdmFrames:
    """All ten tables of ``cdm`` as a ``CdmFrames``."""
    return CdmFrames(cdm.spark, {name: cdm.table(name) for name in CDM_TABLES})
