"""Site diagnostics over the chain table: peeks, reason totals, site profiles and thresholds.

All reports read the 21-column chain table (one row per chain), either as a
plan built in the same run or as the table a chain job wrote earlier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staychain.functions.columns import round_exact
from staychain.operators.quantiles import exact_quantiles
from staychain.plans.markers import chain_markers, chain_markers_job
from staychain.session import materialize, work_folder
from staychain.sources.cdm import load_cdm
from staychain.sources.files import export_csv, read_csv

THRESHOLD_PROBS = {"p50_comb": 0.5, "p75_comb": 0.75, "p90_comb": 0.9}
RATE = "combined_min_events_per_hour"

# The 18 columns of the intensive-care peek, in chain-table order.
PEEK_COLUMNS = (
    "person_id", "src_name", "global_chain_id", "chain_start", "chain_end", "hospital_los_hours",
    "has_procedure", "has_drugs", "num_measurements", "num_measurement_types", "meas_per_hour",
    "meas_min_events_per_hour", "obs_min_events_per_hour", "combined_min_events_per_hour",
    "icu_by_procedure", "icu_by_drug", "icu_by_monitoring", "icu_level_care",
)


def earliest_icu_chains(chains: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` intensive chains that started first (ties by text key), 18 columns."""
    return (
        chains.where(F.col("icu_level_care"))
        .orderBy(F.col("chain_start").asc(), F.col("global_chain_id").asc())
        .limit(n)
        .select(*PEEK_COLUMNS)
    )


def reason_totals(chains: DataFrame) -> DataFrame:
    """One row of marginal totals per intensive-care reason; zeros on empty input."""
    return chains.agg(
        F.count_if(F.col("icu_by_procedure")).cast("long").alias("by_proc"),
        F.count_if(F.col("icu_by_drug")).cast("long").alias("by_drug"),
        F.count_if(F.col("icu_by_monitoring")).cast("long").alias("by_monitor"),
        F.count_if(F.col("icu_level_care")).cast("long").alias("any_icu"),
    )


def site_summary(chains: DataFrame) -> DataFrame:
    """Per site: chains, flag counts and percentages to one decimal, ordered by site."""
    counts = chains.groupBy("src_name").agg(
        F.count(F.lit(1)).alias("chains"),
        F.count_if(F.col("has_procedure")).cast("long").alias("n_proc"),
        F.count_if(F.col("has_drugs")).cast("long").alias("n_drug"),
        F.count_if(F.col("icu_level_care")).cast("long").alias("n_icu"),
        F.count_if(F.col("icu_by_monitoring")).cast("long").alias("n_monitor"),
    )
    pct = {name: round_exact(F.lit(100.0) * F.col(f"n_{name}") / F.col("chains"), 1) for name in
           ("proc", "drug", "icu", "monitor")}
    return counts.select(
        "src_name", "chains", "n_proc", "n_drug", "n_icu", "n_monitor",
        *[pct[name].alias(f"pct_{name}") for name in ("proc", "drug", "icu", "monitor")],
    ).orderBy("src_name")


def site_thresholds(chains: DataFrame, probs: dict[str, float] | None = None) -> DataFrame:
    """Per site: exact interpolated quantiles of the combined minute rate over all chains, and n."""
    return exact_quantiles(chains, "src_name", RATE, probs or THRESHOLD_PROBS, "n").orderBy("src_name")


def approx_site_thresholds(chains: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per site: approximate quantiles of the combined minute rate, exact n.

    Uses a mergeable quantile sketch whose size is bounded by ``accuracy``
    (rank error about n / accuracy), for inputs too large to sort.
    """
    probs = list(THRESHOLD_PROBS.values())
    q = F.percentile_approx(RATE, probs, accuracy)
    return (
        chains.groupBy("src_name")
        .agg(q.alias("_q"), F.count(F.lit(1)).alias("n"))
        .select(
            "src_name",
            *[F.col("_q")[i].cast("double").alias(name) for i, name in enumerate(THRESHOLD_PROBS)],
            "n",
        )
        .orderBy("src_name")
    )


def site_rate_histogram(chains: DataFrame, bins: int = 60, value: str = RATE) -> DataFrame:
    """Per site, chain counts in ``bins`` bins of the combined rate shared by all sites.

    With lo and hi the overall minimum and maximum and ``w = (hi - lo) / (bins - 1)``,
    a value's bin is ``ceil((x - lo) / w - 0.5)``: bin b covers
    (lo + (b - 0.5) w, lo + (b + 0.5) w] and bin 0 includes lo. All values are
    in bin 0 when w is 0. Only bins holding chains are listed.
    """
    bounds = chains.agg(F.min(value).alias("lo"), F.max(value).alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        schema = "src_name INT, bin INT, bin_lo DOUBLE, bin_hi DOUBLE, chains BIGINT"
        return chains.sparkSession.createDataFrame([], schema)
    lo, hi = float(bounds["lo"]), float(bounds["hi"])
    w = (hi - lo) / (bins - 1)
    if w > 0:
        raw = F.ceil((F.col(value) - F.lit(lo)) / F.lit(w) - F.lit(0.5))
        b = F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1)).cast("int")
    else:
        b = F.lit(0)
    counted = chains.where(F.col(value).isNotNull()).groupBy("src_name", b.alias("bin")).agg(
        F.count(F.lit(1)).alias("chains")
    )
    return counted.select(
        "src_name",
        "bin",
        (F.lit(lo) + (F.col("bin") - F.lit(0.5)) * F.lit(w)).alias("bin_lo"),
        (F.lit(lo) + (F.col("bin") + F.lit(0.5)) * F.lit(w)).alias("bin_hi"),
        "chains",
    )


def site_diagnostics(chains: DataFrame, output: str) -> dict[str, DataFrame]:
    """Write the site summary and its two side reports (peek, reason totals) as header CSV."""
    reports = {
        "site_summary": site_summary(chains),
        "earliest_icu_chains": earliest_icu_chains(chains),
        "reason_totals": reason_totals(chains),
    }
    for name, df in reports.items():
        export_csv(df, f"{output}/{name}")
    return reports


def site_threshold_reports(chains: DataFrame, output: str) -> dict[str, DataFrame]:
    """Write per-site thresholds and the shared-bin rate histogram; return both."""
    thresholds = site_thresholds(chains)
    histogram = site_rate_histogram(chains)
    export_csv(thresholds, f"{output}/site_thresholds")
    export_csv(histogram, f"{output}/site_rate_histogram")
    return {"site_thresholds": thresholds, "site_rate_histogram": histogram}


def _chain_table(spark: SparkSession, source: str) -> DataFrame:
    return chain_markers(load_cdm(spark, source))


def _site_rates(spark: SparkSession, source: str) -> DataFrame:
    """Site and combined rate per chain; joins that only serve other columns fall away."""
    return materialize(_chain_table(spark, source).select("src_name", RATE))


def run_earliest_icu_chains(spark: SparkSession, source: str) -> DataFrame:
    """The ten intensive chains that started first, for a quick look."""
    return earliest_icu_chains(_chain_table(spark, source))


def run_reason_totals(spark: SparkSession, source: str) -> DataFrame:
    """Totals of chains flagged by each intensive-care reason and overall."""
    return reason_totals(_chain_table(spark, source))


def run_site_summary(spark: SparkSession, source: str) -> DataFrame:
    """Per site: chains, flag counts and intensive-care percentages."""
    return site_summary(_chain_table(spark, source))


def run_site_thresholds(spark: SparkSession, source: str) -> DataFrame:
    """Per site: exact 50th, 75th and 90th percentiles of the combined monitoring rate."""
    return site_thresholds(_site_rates(spark, source))


def run_approx_site_thresholds(spark: SparkSession, source: str) -> DataFrame:
    """Per site: sketch-based percentiles of the combined monitoring rate for very large inputs."""
    return approx_site_thresholds(_chain_table(spark, source))


def run_site_rate_histogram(spark: SparkSession, source: str) -> DataFrame:
    """Per site: chain counts in 60 combined-rate bins shared by all sites."""
    return site_rate_histogram(_site_rates(spark, source))


def run_site_diagnostics_run(spark: SparkSession, source: str) -> DataFrame:
    """Build and write the chain table, then read it back for the site reports."""
    folder = work_folder(spark, "site_diagnostics")
    chains = chain_markers_job(spark, source, output=f"{folder}/chains")
    reports = site_diagnostics(chains, folder)
    return read_csv(spark, f"{folder}/site_summary", reports["site_summary"].schema).orderBy("src_name")


def run_site_thresholds_run(spark: SparkSession, source: str) -> DataFrame:
    """Build and write the chain table, then write thresholds and the histogram from it."""
    folder = work_folder(spark, "site_thresholds")
    chains = chain_markers_job(spark, source, output=f"{folder}/chains")
    reports = site_threshold_reports(chains, folder)
    return read_csv(spark, f"{folder}/site_thresholds", reports["site_thresholds"].schema).orderBy("src_name")
