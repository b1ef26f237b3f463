"""Running sums over an ordered column without putting a group in one task.

A window ``partitionBy(group).orderBy(t)`` sends a whole group to one task;
for a survival curve the group is the whole cohort. Here the rows are
range-partitioned on (group, t), so a large group is cut into many ranges:

1. range-partition and tag each row with its partition number; the tagged
   frame is checkpointed so every later pass sees the same partitions;
2. total each value per (partition, group) - at most partitions + groups rows;
3. turn the totals into each partition's offset within its group;
4. add a running sum inside each (partition, group) slice, bounded by the
   partition size, to the offset.

The order column must not repeat within a group (aggregate ties first).
When a size check proves every group small enough for one task, a plain
window is used instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staychain.session import materialize


def running_sums(
    df: DataFrame,
    group: Sequence[str],
    order: str,
    values: Sequence[str],
    descending: bool = False,
    prefix: str = "cum_",
    partitions: int | None = None,
    small_groups: bool | None = None,
) -> DataFrame:
    """Add ``prefix + v``: the inclusive running sum of each ``v`` within ``group`` along ``order``.

    With ``descending`` the sum runs from the largest ``order`` down, which
    gives "at or after t" totals such as a risk set.
    """
    from staychain.operators.ordered_scan import fits_one_task

    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    group = list(group)
    sort_col = F.col(order).desc() if descending else F.col(order).asc()
    if small_groups is None:
        small_groups = fits_one_task(df, group)
    if small_groups:
        # Every group is proven small enough for one task: a plain window suffices.
        base = Window.partitionBy(*group) if group else Window
        upto = base.orderBy(sort_col).rowsBetween(Window.unboundedPreceding, 0)
        return df.select(*df.columns, *[F.sum(v).over(upto).alias(f"{prefix}{v}") for v in values])
    tagged = materialize(
        df.repartitionByRange(n_parts, *[F.col(g) for g in group], sort_col).withColumn(
            "_part", F.spark_partition_id()
        )
    )
    totals = tagged.groupBy("_part", *group).agg(*[F.sum(v).alias(f"_t_{v}") for v in values])
    # Range partitions follow the sort direction, so earlier rows sit in lower partitions.
    base = Window.partitionBy(*group) if group else Window
    earlier = base.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_part", *group, *[F.coalesce(F.sum(f"_t_{v}").over(earlier), F.lit(0)).alias(f"_o_{v}") for v in values]
    )
    local = Window.partitionBy("_part", *group).orderBy(sort_col).rowsBetween(Window.unboundedPreceding, 0)
    joined = tagged.join(offsets, ["_part", *group], "left")
    return joined.select(
        *df.columns,
        *[(F.col(f"_o_{v}") + F.sum(v).over(local)).alias(f"{prefix}{v}") for v in values],
    )
