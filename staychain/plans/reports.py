"""Reports built on the chain table and the cohort: sensitivity, quality, trends and profiles.

Each report answers one question a study team asks of the chains: how the
results move with the gap and thresholds, how usable each site's visits are,
how long stays last, how often persons come back, and how the cohort looks.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staychain import presets
from staychain.functions.columns import hours_between, site_number
from staychain.operators.ordered_scan import fits_one_task, previous_value, running_max, running_total_by_key
from staychain.operators.quantiles import exact_quantiles
from staychain.plans.cohort import glucose_hold_durations, glucose_readings, merged_adult_chains, survival_cohort_of, twa_glucose
from staychain.plans.concepts import build_concept_sets
from staychain.plans.diagnostics import site_thresholds
from staychain.plans.episodes import KEY, chain_windows, chain_windows_by_gap
from staychain.plans.glucose import harmonised_glucose
from staychain.plans.markers import (
    chain_evidence,
    chain_markers,
    raw_rate_rule,
    with_icu_flags,
)
from staychain.session import materialize
from staychain.sources.cdm import _raw_table, load_cdm

GAP_GRID = (0, 2, 4, 6, 8, 12, 24, 48)
RATE_MIN_GRID = (0.5, 1.0, 1.5, 2.0)
MIN_TYPES_GRID = (4, 6, 8)


def gap_sensitivity(cdm, gaps=GAP_GRID) -> DataFrame:
    """Per gap: chains, multi-visit chains and intensive chains under default thresholds.

    All gaps are chained and marked in one plan: the event tables are joined
    once against the chains of every gap.
    """
    key = ("gap_hours", *KEY)
    chains = materialize(chain_windows_by_gap(cdm.visit_occurrence, gaps))
    flagged = with_icu_flags(chain_evidence(cdm, chains, key=key))
    return flagged.groupBy("gap_hours").agg(
        F.count(F.lit(1)).alias("chains"),
        F.count_if(F.col("n_visits") > 1).cast("long").alias("multi_visit_chains"),
        F.count_if(F.col("icu_level_care")).cast("long").alias("icu_chains"),
    ).select(F.col("gap_hours").cast("int"), "chains", "multi_visit_chains", "icu_chains").orderBy("gap_hours")


def threshold_sensitivity(evidence: DataFrame, rate_mins=RATE_MIN_GRID, min_types=MIN_TYPES_GRID,
                          rate_raw: float = presets.RATE_RAW_THRESHOLD) -> DataFrame:
    """Monitoring and intensive chain counts for every pair of thresholds, in one pass."""
    grid = F.array(*[
        F.struct(F.lit(float(r)).alias("rate_min_threshold"), F.lit(int(t)).alias("min_types_threshold"))
        for r in rate_mins for t in min_types
    ])
    rows = evidence.select(
        "has_procedure", "has_drugs", "combined_min_events_per_hour", "num_measurement_types", "meas_per_hour",
        F.explode(grid).alias("g"),
    ).select("*", "g.rate_min_threshold", "g.min_types_threshold")
    monitoring = (F.col("combined_min_events_per_hour") >= F.col("rate_min_threshold")) & (
        F.col("num_measurement_types") >= F.col("min_types_threshold")
    )
    raw = (F.col("meas_per_hour") >= F.lit(float(rate_raw))) & (
        F.col("num_measurement_types") >= F.col("min_types_threshold")
    )
    return rows.groupBy("rate_min_threshold", "min_types_threshold").agg(
        F.count_if(monitoring).cast("long").alias("monitoring_chains"),
        F.count_if(F.col("has_procedure") | F.col("has_drugs") | monitoring | raw).cast("long").alias("icu_chains"),
    ).orderBy("rate_min_threshold", "min_types_threshold")


def site_adjusted_icu_flags(chains: DataFrame, min_types: int = presets.MIN_TYPES_THRESHOLD,
                            rate_raw: float = presets.RATE_RAW_THRESHOLD) -> DataFrame:
    """Intensive care judged against each site's own 75th-percentile combined rate.

    The per-site thresholds hold one row per site, so joining them back is a
    join with a table bounded by the number of sites.
    """
    p75 = site_thresholds(chains, {"site_p75": 0.75}).select("src_name", "site_p75")
    monitoring = (F.col("combined_min_events_per_hour") >= F.col("site_p75")) & (
        F.col("num_measurement_types") >= F.lit(min_types)
    )
    return chains.join(p75, "src_name", "left").select(
        "global_chain_id", "src_name", "combined_min_events_per_hour", "site_p75",
        monitoring.alias("icu_by_site_monitoring"),
        (F.col("has_procedure") | F.col("has_drugs") | monitoring
         | raw_rate_rule(rate_raw, min_types)).alias("icu_level_care_site"),
    )


def visit_quality_by_site(visits: DataFrame, sites=presets.SITE_RANGE) -> DataFrame:
    """Per site value (null and out-of-range included): visit counts and why visits are unusable."""
    lo, hi = sites
    start, end = F.col("visit_start_datetime"), F.col("visit_end_datetime")
    inpatient = F.col("visit_concept_id") == presets.INPATIENT_VISIT_CONCEPT
    both = start.isNotNull() & end.isNotNull()
    return visits.select("*", site_number("src_name").alias("site")).groupBy("site").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_if(inpatient).cast("long").alias("inpatient"),
        F.count_if(start.isNull() | end.isNull()).cast("long").alias("missing_time"),
        F.count_if(both & (end < start)).cast("long").alias("end_before_start"),
        F.count_if(both & (end == start)).cast("long").alias("zero_length"),
        F.count_if(inpatient & both & F.col("site").between(lo, hi)).cast("long").alias("eligible"),
    )


def site_los_quantiles(chains: DataFrame) -> DataFrame:
    """Per site: chains, mean, median, 90th percentile and maximum length of stay (hours)."""
    q = exact_quantiles(chains, "src_name", "hospital_los_hours",
                        {"p50_los_hours": 0.5, "p90_los_hours": 0.9}, count_name=None)
    stats = chains.groupBy("src_name").agg(
        F.count(F.lit(1)).alias("chains"),
        F.avg("hospital_los_hours").alias("mean_los_hours"),
        F.max("hospital_los_hours").alias("max_los_hours"),
    )
    return stats.join(q, "src_name", "left").select(
        "src_name", "chains", "mean_los_hours", "p50_los_hours", "p90_los_hours", "max_los_hours"
    ).orderBy("src_name")


def chain_readmission_gaps(chains: DataFrame, days: int = 30) -> DataFrame:
    """Per chain: the same person's next chain start (any site), hours to it and readmission.

    The next chain is the one with the smallest start strictly later than this
    chain's start: the next of the person's distinct chain starts.
    """
    starts = chains.select("person_id", "chain_start").distinct()
    following = previous_value(starts, ["person_id"], [F.col("chain_start").desc()], "chain_start", "next_chain_start")
    nxt = chains.join(following, ["person_id", "chain_start"], "left")
    hours = hours_between("chain_end", "next_chain_start")
    return nxt.select(
        *KEY, "chain_end", "next_chain_start", hours.alias("hours_to_next"),
        F.coalesce(hours <= F.lit(24.0 * days), F.lit(False)).alias("readmit_30d"),
    )


def site_month_icu_trend(chains: DataFrame) -> DataFrame:
    """Per site and calendar month of chain start: chains, intensive chains and their share."""
    month = F.trunc(F.to_date("chain_start"), "month")
    return chains.groupBy("src_name", month.alias("month")).agg(
        F.count(F.lit(1)).alias("chains"),
        F.count_if(F.col("icu_level_care")).cast("long").alias("icu_chains"),
    ).select("src_name", "month", "chains", "icu_chains",
             (F.lit(100.0) * F.col("icu_chains") / F.col("chains")).alias("pct_icu"))


def person_icu_history(chains: DataFrame) -> DataFrame:
    """Per person with a chain: chains, intensive chains, sites, first starts and total stay hours."""
    return chains.groupBy("person_id").agg(
        F.count(F.lit(1)).alias("chains"),
        F.count_if(F.col("icu_level_care")).cast("long").alias("icu_chains"),
        F.count_distinct("src_name").alias("sites"),
        F.min("chain_start").alias("first_chain_start"),
        F.min(F.when(F.col("icu_level_care"), F.col("chain_start"))).alias("first_icu_start"),
        F.sum("hospital_los_hours").alias("total_los_hours"),
    )


def glucose_category_by_site(chains: DataFrame, twa: DataFrame) -> DataFrame:
    """Per site and glucose category (null for chains without glucose): chains."""
    return chains.select(*KEY).join(twa.select(*KEY, "glucose_category_twa"), list(KEY), "left").groupBy(
        "src_name", "glucose_category_twa"
    ).agg(F.count(F.lit(1)).alias("chains"))


def cohort_baseline_by_insulin(cohort: DataFrame) -> DataFrame:
    """Baseline characteristics of the cohort rows by first-day insulin exposure."""
    return cohort.groupBy("insulin_bin").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("person_id").alias("persons"),
        F.avg("age").alias("mean_age"),
        F.count_if(F.col("sex") == "Male").cast("long").alias("male_rows"),
        F.count_if(F.col("status") == 1).cast("long").alias("deaths"),
        F.avg("twa_glucose").alias("mean_twa_glucose"),
        F.avg("survival_time").alias("mean_survival_time"),
        F.avg("comorbidity_score").alias("mean_comorbidity_score"),
    ).orderBy("insulin_bin")


def cohort_comorbidity_prevalence(cohort: DataFrame, flags=presets.COMORBIDITY_FLAGS) -> DataFrame:
    """One row per comorbidity flag: cohort rows with it and their percentage (null for an empty cohort)."""
    totals = cohort.agg(F.count(F.lit(1)).alias("_n"), *[F.count_if(F.col(f) == 1).alias(f) for f in flags])
    stacked = ", ".join(f"'{f}', `{f}`" for f in flags)
    long = totals.selectExpr("_n", f"stack({len(flags)}, {stacked}) AS (comorbidity, rows_with)")
    return long.select(
        "comorbidity",
        F.col("rows_with").cast("long").alias("rows_with"),
        F.try_divide(F.lit(100.0) * F.col("rows_with"), F.col("_n")).alias("pct"),
    )


# Event tables audited for repeated loads, each with its identifying first column.
AUDITED_TABLES = (
    "measurement", "observation", "drug_exposure", "procedure_occurrence", "condition_occurrence", "death",
)


def event_duplicate_audit(spark: SparkSession, source: str, tables=AUDITED_TABLES) -> DataFrame:
    """Per event table: rows, rows distinct over all columns, and ids found on more than one row.

    Every column of the table is read, since a repeated load is a repeat of
    the whole row. Distinct rows treat nulls as equal and NaN as equal.
    """
    parts = []
    for name in tables:
        raw = _raw_table(spark, source, name)
        first = raw.columns[0]
        # Distinct rows with their multiplicity, then per id: total rows and distinct rows.
        copies = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_copies"))
        per_id = copies.groupBy(first).agg(
            F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_distinct")
        )
        parts.append(
            per_id.agg(
                F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("rows"),
                F.coalesce(F.sum("_distinct"), F.lit(0)).cast("long").alias("distinct_rows"),
                F.count_if(F.col(first).isNotNull() & (F.col("_rows") > 1)).cast("long").alias("repeated_ids"),
            ).select(F.lit(name).alias("table_name"), "rows", "distinct_rows", "repeated_ids")
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def approx_distinct_minute_counts(cdm, chains: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per chain: estimated distinct measurement and observation minutes (HyperLogLog sketches).

    Sketches are merged map-side, so no (chain, minute) pair is shuffled. They only grow
    to their full size with the minutes they hold, and a task keeps few of them in memory
    at a time. ``rsd`` is the relative standard deviation allowed. Chains without events get 0.
    """
    from staychain.functions.columns import minute_number
    from staychain.operators.window_join import events_in_windows

    w = chains.select(*KEY, "chain_start", "chain_end")
    m = events_in_windows(w, cdm.measurement.select("person_id", F.col("measurement_datetime").alias("t")),
                          "person_id", "chain_start", "chain_end", "t")
    o = events_in_windows(w, cdm.observation.select("person_id", F.col("observation_datetime").alias("t")),
                          "person_id", "chain_start", "chain_end", "t")
    # The deviation of a sketch with 2**bits registers is below 1.106 / sqrt(2**bits).
    bits = min(21, max(4, math.ceil(2 * math.log2(1.106 / rsd))))
    minutes = F.hll_sketch_estimate(F.hll_sketch_agg(minute_number("t").cast("long"), F.lit(bits)))
    m_est = m.groupBy(*KEY).agg(minutes.alias("_m"))
    o_est = o.groupBy(*KEY).agg(minutes.alias("_o"))
    return chains.select(*KEY).join(m_est, list(KEY), "left").join(o_est, list(KEY), "left").select(
        *KEY,
        F.coalesce("_m", F.lit(0)).cast("long").alias("est_measurement_minutes"),
        F.coalesce("_o", F.lit(0)).cast("long").alias("est_observation_minutes"),
    )


def first_day_glucose_variability(readings: DataFrame) -> DataFrame:
    """Per chain with a first-day glucose value: count, minimum, maximum, mean, sample SD and CV.

    Variability complements the time-weighted average: two chains with the
    same average can differ widely in swings. Null and NaN readings are left out.
    All values must be in one unit.
    """
    v = F.col("value_as_number")
    present = readings.where(v.isNotNull())
    return present.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("readings"),
        F.min(v).alias("min_glucose"),
        F.max(v).alias("max_glucose"),
        F.avg(v).alias("mean_glucose"),
        F.stddev_samp(v).alias("sd_glucose"),
    ).withColumn("cv_glucose", F.try_divide(F.col("sd_glucose"), F.col("mean_glucose")))


def readmission_by_icu_status(chains: DataFrame, gaps: DataFrame) -> DataFrame:
    """Per site and intensive-care status: chains, 30-day readmissions and their percentage."""
    joined = chains.select(*KEY, "icu_level_care").join(gaps.select(*KEY, "readmit_30d"), list(KEY))
    return joined.groupBy("src_name", "icu_level_care").agg(
        F.count(F.lit(1)).alias("chains"),
        F.count_if(F.col("readmit_30d")).cast("long").alias("readmissions"),
    ).withColumn("pct_readmitted", F.lit(100.0) * F.col("readmissions") / F.col("chains"))


def run_first_day_glucose_variability(spark: SparkSession, source: str) -> DataFrame:
    """Per chain: spread of first-day glucose readings."""
    cdm = load_cdm(spark, source)
    chains = materialize(chain_windows(cdm.visit_occurrence))
    usable = harmonised_glucose(cdm.measurement, cdm.concept).where("reason IS NULL")
    return first_day_glucose_variability(glucose_readings(chains, usable.withColumnRenamed("value_mgdl", "value_as_number")))


def run_readmission_by_icu_status(spark: SparkSession, source: str) -> DataFrame:
    """Per site and intensive-care status: 30-day readmission rate."""
    cdm, chains = _chain_table(spark, source)
    return readmission_by_icu_status(chains, chain_readmission_gaps(chains))


def vasopressor_exposure_hours(chains: DataFrame, drugs: DataFrame, drug_ids, route_ids) -> DataFrame:
    """Per chain: hours of IV vasopressor exposure inside the chain window, overlaps counted once.

    Each overlapping exposure is clipped to [chain_start, chain_end); the
    clipped intervals are merged where they overlap or touch (a running
    maximum of ends along starts), and the merged lengths are summed. Chains
    without exposure get 0. Exposures without an end time have no known length:
    ``exposures_without_end`` counts those that start inside the chain.
    """
    from staychain.operators.window_join import events_in_windows, intervals_in_windows
    from staychain.plans.markers import drug_intervals

    windows, ended = chains.select(*KEY, "chain_start", "chain_end"), F.col("drug_exposure_end_datetime").isNotNull()
    open_ended = drug_intervals(drugs.where(~ended), drug_ids, route_ids).select("person_id", "drug_start").distinct()
    unknown = events_in_windows(windows, open_ended, "person_id", "chain_start", "chain_end", "drug_start").groupBy(*KEY).agg(
        F.count("drug_start").alias("_open"))
    pairs = intervals_in_windows(
        windows, drug_intervals(drugs.where(ended), drug_ids, route_ids),
        KEY, "person_id", "chain_start", "chain_end", "drug_start", "drug_end",
    )
    # Stored once and measured once: each of the three scans below would do both again.
    clipped = materialize(pairs.select(
        *KEY,
        F.greatest("_i_start", "chain_start").alias("s"),
        F.least("_i_end", "chain_end").alias("e"),
    ).where(F.col("e") > F.col("s")))
    small = fits_one_task(clipped, KEY)
    order = ["s", "e"]
    ends = running_max(clipped, list(KEY), order, "e", "_max_e", small)
    prior = previous_value(ends, list(KEY), order, "_max_e", "_prev_max", small)
    starts = prior.withColumn(
        "_new", F.when(F.col("_prev_max").isNull() | (F.col("s") > F.col("_prev_max")), 1).otherwise(0)
    ).withColumn("_seq", F.struct(*order))
    segments = running_total_by_key(starts, list(KEY), "_seq", "_new", "_segment", small)
    merged = segments.groupBy(*KEY, "_segment").agg(F.min("s").alias("s"), F.max("e").alias("e"))
    hours = merged.groupBy(*KEY).agg(F.sum(hours_between("s", "e")).alias("_h"))
    return chains.select(*KEY).join(hours, list(KEY), "left").join(unknown, list(KEY), "left").select(
        *KEY, F.coalesce("_h", F.lit(0.0)).alias("vasopressor_hours"),
        F.coalesce("_open", F.lit(0)).cast("long").alias("exposures_without_end"),
    )


def run_vasopressor_exposure_hours(spark: SparkSession, source: str) -> DataFrame:
    """Per chain: hours of IV vasopressor exposure inside the chain window."""
    cdm = load_cdm(spark, source)
    chains = materialize(chain_windows(cdm.visit_occurrence))
    sets = build_concept_sets(cdm)
    return vasopressor_exposure_hours(chains, cdm.drug_exposure, sets.vasopressor, sets.iv_route)


def cohort_glucose_by_insulin(cohort: DataFrame) -> DataFrame:
    """Cohort rows by first-day insulin category and glucose category, in category order.

    The cross-table behind the exposure model: how first-day glucose control
    is distributed within each insulin exposure level.
    """
    from staychain.functions.columns import level_position

    counts = cohort.groupBy("insulin_adm_cat_24h", "glucose_category_twa").agg(F.count(F.lit(1)).alias("rows"))
    totals = counts.groupBy("insulin_adm_cat_24h").agg(F.sum("rows").alias("_total"))
    return counts.join(totals, "insulin_adm_cat_24h").select(
        "insulin_adm_cat_24h", "glucose_category_twa", "rows",
        (F.lit(100.0) * F.col("rows") / F.col("_total")).alias("pct_of_insulin_category"),
    ).orderBy(
        level_position("insulin_adm_cat_24h", presets.INSULIN_LEVELS),
        level_position("glucose_category_twa", presets.GLUCOSE_LEVELS),
    )


def run_cohort_glucose_by_insulin(spark: SparkSession, source: str) -> DataFrame:
    """Cohort rows by first-day insulin category and glucose category."""
    return cohort_glucose_by_insulin(_cohort(spark, source))


def site_monitoring_mix(chains: DataFrame) -> DataFrame:
    """Per site: which source drives each chain's combined monitoring rate.

    The combined rate is the larger of the measurement-minute and the
    charted-observation-minute rates; a chain is measurement-driven when the
    measurement rate is at least the observation rate and positive,
    observation-driven when the observation rate is larger, and unmonitored
    when both are 0.
    """
    m, o = F.col("meas_min_events_per_hour"), F.col("obs_min_events_per_hour")
    return chains.groupBy("src_name").agg(
        F.count(F.lit(1)).alias("chains"),
        F.count_if((m >= o) & (m > 0)).cast("long").alias("measurement_driven"),
        F.count_if(o > m).cast("long").alias("observation_driven"),
        F.count_if((m == 0) & (o == 0)).cast("long").alias("unmonitored"),
    ).withColumn("pct_measurement_driven", F.lit(100.0) * F.col("measurement_driven") / F.col("chains"))


def run_site_monitoring_mix(spark: SparkSession, source: str) -> DataFrame:
    """Per site: chains whose combined monitoring rate comes from measurements or from charting."""
    return site_monitoring_mix(_chain_table(spark, source, shared=False)[1])


def _chain_table(spark: SparkSession, source: str, shared: bool = True):
    """The chain table with its key; stored once when several branches of the report read it."""
    cdm = load_cdm(spark, source)
    table = chain_markers(cdm, keep_key=True)
    return cdm, (materialize(table) if shared else table)


def run_gap_sensitivity(spark: SparkSession, source: str) -> DataFrame:
    """Chain, multi-visit and intensive counts for eight visit gaps."""
    return gap_sensitivity(load_cdm(spark, source))


def run_threshold_sensitivity(spark: SparkSession, source: str) -> DataFrame:
    """Monitoring and intensive chain counts over a grid of thresholds."""
    cdm = load_cdm(spark, source)
    chains = materialize(chain_windows(cdm.visit_occurrence))
    return threshold_sensitivity(chain_evidence(cdm, chains, build_concept_sets(cdm)))


def run_site_adjusted_icu_flags(spark: SparkSession, source: str) -> DataFrame:
    """Intensive care judged against each site's own 75th-percentile rate."""
    return site_adjusted_icu_flags(_chain_table(spark, source)[1])


def run_visit_quality_by_site(spark: SparkSession, source: str) -> DataFrame:
    """Per site value: visit counts and why visits are unusable for chaining."""
    return visit_quality_by_site(load_cdm(spark, source).visit_occurrence)


def run_site_los_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Per site: distribution of chain length of stay."""
    cdm = load_cdm(spark, source)
    return site_los_quantiles(materialize(chain_windows(cdm.visit_occurrence)))


def run_chain_readmission_gaps(spark: SparkSession, source: str) -> DataFrame:
    """Per chain: time to the person's next chain and 30-day readmission."""
    return chain_readmission_gaps(chain_windows(load_cdm(spark, source).visit_occurrence))


def run_site_month_icu_trend(spark: SparkSession, source: str) -> DataFrame:
    """Monthly intensive-care chain counts per site."""
    return site_month_icu_trend(_chain_table(spark, source, shared=False)[1])


def run_person_icu_history(spark: SparkSession, source: str) -> DataFrame:
    """Per person: chains, intensive chains, sites and total time in hospital."""
    return person_icu_history(_chain_table(spark, source, shared=False)[1])


def run_glucose_category_by_site(spark: SparkSession, source: str) -> DataFrame:
    """Per site: chains by glucose category, chains without glucose included."""
    cdm = load_cdm(spark, source)
    chains = materialize(chain_windows(cdm.visit_occurrence))
    return glucose_category_by_site(chains, twa_glucose(glucose_hold_durations(glucose_readings(chains, cdm.measurement))))


def _cohort(spark: SparkSession, source: str) -> DataFrame:
    cdm, chains = _chain_table(spark, source)
    return survival_cohort_of(merged_adult_chains(cdm, chains))


def run_cohort_baseline_by_insulin(spark: SparkSession, source: str) -> DataFrame:
    """Baseline characteristics of the cohort by first-day insulin exposure."""
    return cohort_baseline_by_insulin(_cohort(spark, source))


def run_cohort_comorbidity_prevalence(spark: SparkSession, source: str) -> DataFrame:
    """How common each comorbidity is in the cohort."""
    return cohort_comorbidity_prevalence(_cohort(spark, source))


def run_event_duplicate_audit(spark: SparkSession, source: str) -> DataFrame:
    """Per event table: rows, distinct rows and ids found on more than one row."""
    load_cdm(spark, source)
    return event_duplicate_audit(spark, source)


def run_approx_distinct_minute_counts(spark: SparkSession, source: str) -> DataFrame:
    """Per chain: estimated distinct measurement and observation minutes."""
    cdm = load_cdm(spark, source)
    return approx_distinct_minute_counts(cdm, materialize(chain_windows(cdm.visit_occurrence)))


# What these two reports return, as DuckDB SQL over the source tables.
VISIT_QUALITY_BY_SITE_SQL = """
SELECT CAST(trim(src_name) AS INTEGER) AS site,
       CAST(count(*) AS BIGINT) AS visits,
       CAST(count(*) FILTER (WHERE visit_concept_id = 9201) AS BIGINT) AS inpatient,
       CAST(count(*) FILTER (WHERE visit_start_datetime IS NULL OR visit_end_datetime IS NULL) AS BIGINT)
         AS missing_time,
       CAST(count(*) FILTER (WHERE visit_end_datetime < visit_start_datetime) AS BIGINT) AS end_before_start,
       CAST(count(*) FILTER (WHERE visit_end_datetime = visit_start_datetime) AS BIGINT) AS zero_length,
       CAST(count(*) FILTER (WHERE visit_concept_id = 9201 AND visit_start_datetime IS NOT NULL
                              AND visit_end_datetime IS NOT NULL
                              AND CAST(trim(src_name) AS INTEGER) BETWEEN 1 AND 13) AS BIGINT) AS eligible
FROM visit_occurrence GROUP BY 1"""

EVENT_DUPLICATE_AUDIT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, (SELECT CAST(count(*) AS BIGINT) FROM {t}) AS rows,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT {k} FROM {t} WHERE {k} IS NOT NULL
                                           GROUP BY {k} HAVING count(*) > 1)) AS repeated_ids"""
    for t, k in (("measurement", "measurement_id"), ("observation", "observation_id"),
                 ("drug_exposure", "drug_exposure_id"), ("procedure_occurrence", "procedure_occurrence_id"),
                 ("condition_occurrence", "condition_occurrence_id"), ("death", "person_id"))
)
