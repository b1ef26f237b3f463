"""Ordered scans within groups that stay distributed however large a group is.

A window ``partitionBy(group).orderBy(...)`` runs each group in one task. That
is the fastest plan when every group is small, and hopeless when one person,
site or cohort holds a large share of the rows. Each scan here therefore
measures the largest group first (one aggregation) and

* runs a plain window when the largest group has at most ``max_group_rows``
  rows (a proven bound on what one task holds);
* otherwise range-partitions the rows on (group, order), so a large group is
  cut into ordered slices held by many tasks, runs the window inside each
  slice, and carries values across slice boundaries from a small table of
  per-slice summaries (at most partitions + groups rows).

The range-partitioned rows are checkpointed, so every pass sees the same
slices and a lost executor does not redo the sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staychain.session import materialize

MAX_GROUP_ROWS = 1_000_000


def largest_group(df: DataFrame, group: Sequence[str]) -> int:
    """Row count of the largest group (0 for empty input); partial counts are combined map-side."""
    if not group:
        return df.count()
    row = df.groupBy(*group).agg(F.count(F.lit(1)).alias("_n")).agg(F.max("_n").alias("m")).first()
    return int(row["m"] or 0)


def fits_one_task(df: DataFrame, group: Sequence[str], max_group_rows: int | None = None) -> bool:
    """Whether every group has at most ``max_group_rows`` rows (default ``MAX_GROUP_ROWS``)."""
    limit = MAX_GROUP_ROWS if max_group_rows is None else max_group_rows
    return largest_group(df, group) <= limit


def _orders(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def _sliced(df: DataFrame, group: Sequence[str], order: Sequence[Column], partitions: int | None) -> DataFrame:
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g) for g in group] + list(order)
    return materialize(df.repartitionByRange(n, *keys).withColumn("_part", F.spark_partition_id()))


def previous_value(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    value: str,
    out: str,
    small_groups: bool | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: ``value`` of the row just before each row within its group in ``order``.

    For the next row instead, pass the order reversed.
    """
    order_c = _orders(order)
    if small_groups is None:
        small_groups = fits_one_task(df, group)
    if small_groups:
        return df.withColumn(out, F.lag(value).over(Window.partitionBy(*group).orderBy(*order_c)))
    sliced = _sliced(df, group, order_c, partitions)
    in_slice = Window.partitionBy("_part", *group).orderBy(*order_c)
    local = sliced.select("*", F.lag(value).over(in_slice).alias("_lag"), F.row_number().over(in_slice).alias("_rn"))
    last = local.groupBy("_part", *group).agg(F.max_by(value, "_rn").alias("_last"))
    carry = last.select(
        "_part", *group, F.lag("_last").over(Window.partitionBy(*group).orderBy("_part")).alias("_carry")
    )
    joined = local.join(carry, ["_part", *group], "left")
    return joined.select(
        *df.columns, F.when(F.col("_rn") == 1, F.col("_carry")).otherwise(F.col("_lag")).alias(out)
    )


def running_max(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    value: str,
    out: str,
    small_groups: bool | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: the largest ``value`` of this and all earlier rows of the group in ``order``."""
    order_c = _orders(order)
    if small_groups is None:
        small_groups = fits_one_task(df, group)
    upto = Window.unboundedPreceding, Window.currentRow
    if small_groups:
        return df.withColumn(out, F.max(value).over(Window.partitionBy(*group).orderBy(*order_c).rowsBetween(*upto)))
    sliced = _sliced(df, group, order_c, partitions)
    in_slice = Window.partitionBy("_part", *group).orderBy(*order_c).rowsBetween(*upto)
    local = sliced.withColumn("_local", F.max(value).over(in_slice))
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carry = sliced.groupBy("_part", *group).agg(F.max(value).alias("_m")).select(
        "_part", *group, F.max("_m").over(earlier).alias("_carry")
    )
    joined = local.join(carry, ["_part", *group], "left")
    return joined.select(*df.columns, F.greatest("_local", "_carry").alias(out))


def running_total_by_key(
    df: DataFrame,
    group: Sequence[str],
    key: str,
    value: str,
    out: str,
    small_groups: bool | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over rows of the group whose ``key`` is at or before this row's.

    Rows sharing a key share the total (a RANGE frame on ``key``).
    """
    if small_groups is None:
        small_groups = fits_one_task(df, group)
    if small_groups:
        frame = Window.partitionBy(*group).orderBy(key).rangeBetween(Window.unboundedPreceding, Window.currentRow)
        return df.withColumn(out, F.sum(value).over(frame))
    from staychain.operators.prefix_scan import running_sums

    per_key = df.groupBy(*group, key).agg(F.sum(value).alias("_v"))
    totals = running_sums(per_key, group, key, ["_v"], prefix="_cum", partitions=partitions, small_groups=False)
    return df.join(totals.select(*group, key, F.col("_cum_v").alias(out)), [*group, key], "left")
