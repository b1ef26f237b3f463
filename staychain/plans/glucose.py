"""All glucose readings in one unit, without copies, as a table for later jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staychain import presets
from staychain.session import materialize, work_folder
from staychain.sources.cdm import load_cdm
from staychain.sources.versioned import VersionedTable

# Milligrams per decilitre in one millimole of glucose per litre.
MGDL_PER_MMOLL = 18.0156


def harmonised_glucose(measurements: DataFrame, concept: DataFrame, ids=presets.GLUCOSE_CONCEPT_IDS) -> DataFrame:
    """One row per listed reading with its value in mg/dL, or the reason why it has none.

    The unit is the text entered, or else the name of the unit concept. Rows with the same
    ``measurement_id`` are copies. ``reason`` is null for usable readings.
    """
    listed = measurements.where(F.col("measurement_concept_id").isin(list(ids))).dropDuplicates(["measurement_id"])
    names = concept.select(F.col("concept_id").alias("unit_concept_id"), F.col("concept_name").alias("_name"))
    plain = lambda text: F.nullif(F.lower(F.regexp_replace(text, r"^\s+|\s+$", "")), F.lit(""))
    unit, value = F.coalesce(plain("unit_source_value"), plain("_name")), F.col("value_as_number")
    reason = (F.when(unit.isNull(), "no unit").when(~unit.isin("mg/dl", "mmol/l"), "other unit")
              .when(value.isNull() | F.isnan(value), "no value"))
    return listed.join(names, "unit_concept_id", "left").select(
        "measurement_id", "person_id", "measurement_concept_id", "measurement_datetime",
        F.when(reason.isNull(), F.when(unit == "mmol/l", value * MGDL_PER_MMOLL).otherwise(value)).alias("value_mgdl"),
        F.coalesce(unit == "mmol/l", F.lit(False)).alias("converted"), reason.alias("reason"))


def write_glucose_table(measurements: DataFrame, concept: DataFrame, path: str) -> DataFrame:
    """Write usable readings and those set aside (with the reason) below ``path``; return the usable ones."""
    readings = materialize(harmonised_glucose(measurements, concept))
    store = VersionedTable(measurements.sparkSession, path)
    store.commit({"readings": readings.where("reason IS NULL").drop("reason"), "set_aside": readings.where("reason IS NOT NULL")})
    return store.read("readings")


def run_harmonised_glucose_table(spark: SparkSession, source: str) -> DataFrame:
    """All usable glucose readings in mg/dL, written as a table."""
    cdm = load_cdm(spark, source)
    return write_glucose_table(cdm.measurement, cdm.concept, work_folder(spark, "glucose"))
