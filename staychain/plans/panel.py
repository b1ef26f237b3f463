"""Glucose and insulin of each cohort chain by hour of stay, for exposures that change over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from staychain import presets
from staychain.operators.window_join import events_in_windows
from staychain.plans.episodes import KEY
from staychain.plans.glucose import harmonised_glucose
from staychain.plans.survival import cohort_table
from staychain.session import materialize
from staychain.sources.cdm import load_cdm

MICROS_PER_HOUR = 3_600_000_000


def _by_hour(windows: DataFrame, events: DataFrame, time: str, value) -> DataFrame:
    """``value`` aggregated over the events of each chain and hour of its stay."""
    pairs = events_in_windows(windows, events, "person_id", "chain_start", "chain_end", time)
    micros = F.timestamp_diff("MICROSECOND", F.col("chain_start"), F.col(time))
    hour = F.floor((micros - F.pmod(micros, F.lit(MICROS_PER_HOUR))) / MICROS_PER_HOUR).cast("int")
    return pairs.groupBy(*KEY, hour.alias("hour_index")).agg(value)


def hourly_panel(chains: DataFrame, glucose: DataFrame, drugs: DataFrame, insulin_ids=presets.INSULIN_CONCEPT_IDS) -> DataFrame:
    """One row per chain and started hour of its stay, with glucose and insulin of that hour and so far.

    ``chains`` has the chain key, chain_start and chain_end; repeated rows count once.
    ``glucose`` has measurement_datetime and value_mgdl, one row per reading. The last known
    glucose is carried forward; insulin doses are distinct drug_exposure_id and add up.
    Only hours with events are ordered within a chain. The hours between them are filled in afterwards.
    """
    windows = chains.select(*KEY, "chain_start", "chain_end").where("chain_end > chain_start").distinct()
    readings = glucose.select("person_id", "measurement_datetime", "value_mgdl")
    doses = drugs.where(F.col("drug_concept_id").isin(list(insulin_ids))).select("person_id", "drug_exposure_start_datetime", "drug_exposure_id")
    values = _by_hour(windows, readings, "measurement_datetime", F.avg("value_mgdl").alias("glucose_mgdl"))
    counts = _by_hour(windows, doses, "drug_exposure_start_datetime", F.count_distinct("drug_exposure_id").alias("insulin_doses"))
    first = windows.select(*KEY, F.lit(0).alias("hour_index"))
    hours = first.unionByName(values, True).unionByName(counts, True).groupBy(*KEY, "hour_index").agg(
        F.max("glucose_mgdl").alias("glucose_mgdl"), F.coalesce(F.max("insulin_doses"), F.lit(0)).alias("insulin_doses"))

    length = F.timestamp_diff("MICROSECOND", F.col("chain_start"), F.col("chain_end"))
    n_hours = F.ceil((length + F.pmod(-length, F.lit(MICROS_PER_HOUR))) / MICROS_PER_HOUR).cast("int")
    along = Window.partitionBy(*KEY).orderBy("hour_index")
    so_far = along.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spans = hours.join(windows.withColumn("n_hours", n_hours), list(KEY)).select(
        "*", F.last("glucose_mgdl", ignorenulls=True).over(so_far).alias("glucose_carried"), F.sum("insulin_doses").over(so_far).alias("insulin_total"),
        F.coalesce(F.lead("hour_index").over(along), F.col("n_hours")).alias("next_hour"))
    filled = spans.withColumn("hour", F.explode(F.sequence("hour_index", F.col("next_hour") - 1)))
    has_events = F.col("hour") == F.col("hour_index")
    return filled.select(
        *KEY, F.col("hour").alias("hour_index"), F.timestamp_add("HOUR", F.col("hour"), F.col("chain_start")).alias("hour_start"),
        F.when(has_events, F.col("glucose_mgdl")).alias("glucose_mgdl"), "glucose_carried",
        F.when(has_events, F.col("insulin_doses")).otherwise(0).alias("insulin_doses"), "insulin_total")


def run_hourly_glucose_insulin_panel(spark: SparkSession, source: str) -> DataFrame:
    """Glucose and insulin so far for each hour of each cohort chain."""
    cdm = load_cdm(spark, source)
    glucose = materialize(harmonised_glucose(cdm.measurement, cdm.concept).where("reason IS NULL"))
    return hourly_panel(cohort_table(spark, source), glucose, cdm.drug_exposure)
