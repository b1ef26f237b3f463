"""Exact per-group quantiles without holding a group in one task.

Spark's ``percentile`` aggregate buffers every value of a group in one task;
a group holding a third of all rows would not fit. For such groups

1. a mergeable sketch gives two values between which each quantile must lie;
2. a second pass counts the values below, and keeps those between the two,
   about one in a thousand;
3. a distributed sort ranks the values kept. The ranks that an interpolated
   quantile needs (two per probability and group) are picked from them.

The sort range-partitions (group, value); a row's rank is its place in the
partition plus the rows of earlier partitions. The sorted frame is
checkpointed to the session's checkpoint folder so both passes see the same
partitioning, and a lost executor does not redo the sort.

Interpolation is linear between order statistics: with n sorted values and
``h = (n - 1) p``, the quantile is ``(1 - f) x[j] + f x[j + 1]`` for
``j = floor(h) + 1`` and ``f = h - floor(h)``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staychain.session import checkpoint_root

# The sketch's ranks are off by at most one part in this many.
SKETCH_ACCURACY = 10_000
_POS_BITS = 33
_POS_MASK = (1 << _POS_BITS) - 1


def ranked(df: DataFrame, group: str, value: str, partitions: int | None = None) -> DataFrame:
    """Rows of (group, value) with ``rank``: 1-based position of value within its group."""
    spark = df.sparkSession
    checkpoint_root(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    data = df.select(F.col(group).alias("_g"), F.col(value).alias("_x")).where(F.col("_x").isNotNull())
    ordered = (
        data.repartitionByRange(n_parts, "_g", "_x")
        .sortWithinPartitions("_g", "_x")
        .withColumn("_id", F.monotonically_increasing_id())
        .select(
            "_g",
            "_x",
            F.shiftright("_id", _POS_BITS).alias("_part"),
            F.col("_id").bitwiseAND(F.lit(_POS_MASK)).alias("_pos"),
        )
        .checkpoint(eager=True)
    )
    per_part = ordered.groupBy("_part", "_g").agg(F.count(F.lit(1)).alias("_c"), F.min("_pos").alias("_first"))
    before = Window.partitionBy("_g").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.withColumn("_offset", F.coalesce(F.sum("_c").over(before), F.lit(0)))
    return ordered.join(offsets.select("_part", "_g", "_offset", "_first"), ["_part", "_g"]).select(
        F.col("_g").alias(group),
        F.col("_x").alias(value),
        (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).alias("rank"),
    )


def _between(df: DataFrame, group: str, value: str, probs: Mapping[str, float]) -> tuple[DataFrame, DataFrame]:
    """Values near each quantile as (group, _q, value), and per group and _q how many values lie ``_below`` those."""
    margin = 4 / SKETCH_ACCURACY
    edges = [(max(p - margin, 0.0), min(p + margin, 1.0)) for p in probs.values()]
    sketch = F.percentile_approx(value, [edge for pair in edges for edge in pair], SKETCH_ACCURACY)
    rows = df.select(group, value).join(df.groupBy(group).agg(
        sketch.alias("_edges"), (F.count(F.lit(1)) > 10 * SKETCH_ACCURACY).alias("_large")), group)
    # All values of smaller groups are kept, and nothing lies outside the lowest and the highest quantile.
    x, large = F.col(value), F.col("_large")
    below = [F.lit(False) if low == 0 else large & (x < F.col("_edges")[2 * i]) for i, (low, _) in enumerate(edges)]
    above = [F.lit(False) if high == 1 else large & (x > F.col("_edges")[2 * i + 1]) for i, (_, high) in enumerate(edges)]
    counts = rows.groupBy(group).agg(*[F.count_if(b).alias(f"_below_{i}") for i, b in enumerate(below)])
    counts = counts.select(group, F.explode(F.array(*[
        F.struct(F.lit(name).alias("_q"), F.col(f"_below_{i}").alias("_below")) for i, name in enumerate(probs)])).alias("_c")).select(group, "_c.*")
    near = F.array_compact(F.array(*[F.when(~b & ~a, F.lit(name)) for name, b, a in zip(probs, below, above)]))
    return rows.where(F.size(near) > 0).select(group, F.explode(near).alias("_q"), value), counts


def exact_quantiles(
    df: DataFrame,
    group: str,
    value: str,
    probs: Mapping[str, float],
    count_name: str | None = "n",
) -> DataFrame:
    """One row per group with a column per probability (linear interpolation) and the count.

    Null values are ignored. ``probs`` maps output column names to
    probabilities in [0, 1]. When every group is proven to fit one task, the
    exact ``percentile`` aggregate is used; otherwise only values near the
    quantiles are sorted.
    """
    from staychain.operators.ordered_scan import fits_one_task

    present = df.where(F.col(value).isNotNull())
    if fits_one_task(present, [group]):
        q = F.percentile(F.col(value), [float(p) for p in probs.values()])
        agg = present.groupBy(group).agg(q.alias("_q"), F.count(F.lit(1)).alias("_n"))
        out = agg.select(
            group, *[F.col("_q")[i].cast("double").alias(name) for i, name in enumerate(probs)],
            F.col("_n").alias(count_name or "_n"),
        )
        return out if count_name else out.drop("_n")
    counts = present.groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
    targets = None
    for name, p in probs.items():
        h = (F.col("_n") - 1).cast("double") * F.lit(float(p))
        lo = F.floor(h).cast("long") + 1
        t = counts.select(
            group,
            "_n",
            F.lit(name).alias("_q"),
            lo.alias("_lo"),
            F.least(lo + 1, F.col("_n")).alias("_hi"),
            (h - F.floor(h)).alias("_f"),
        )
        targets = t if targets is None else targets.unionByName(t)
    near, below = _between(present, group, value, probs)
    targets = targets.join(below, [group, "_q"])
    keyed = F.struct(group, "_q").alias("_key")
    needed = targets.select(keyed, F.explode(F.array(F.col("_lo") - F.col("_below"), F.col("_hi") - F.col("_below"))).alias("rank")).distinct()
    picked = ranked(near.select(keyed, value), "_key", value).join(needed, ["_key", "rank"], "left_semi")
    at_rank = lambda rank, x: picked.select(F.col(f"_key.{group}").alias(group), F.col("_key._q").alias("_q"), F.col("rank").alias(rank), F.col(value).alias(x))
    targets = targets.withColumn("_at_lo", F.col("_lo") - F.col("_below")).withColumn("_at_hi", F.col("_hi") - F.col("_below"))
    interp = (
        targets.join(at_rank("_at_lo", "_xlo"), [group, "_q", "_at_lo"]).join(at_rank("_at_hi", "_xhi"), [group, "_q", "_at_hi"])
        .withColumn(
            "_q_value",
            F.when((F.col("_f") > 0) & (F.col("_xhi") != F.col("_xlo")),
                   (1 - F.col("_f")) * F.col("_xlo") + F.col("_f") * F.col("_xhi"))
            .otherwise(F.col("_xlo")),
        )
    )
    wide = interp.groupBy(group).pivot("_q", list(probs)).agg(F.first("_q_value"))
    out = counts.join(wide, group, "left").select(
        group, *[F.col(name).cast("double").alias(name) for name in probs], F.col("_n").alias(count_name or "_n")
    )
    return out if count_name else out.drop("_n")
