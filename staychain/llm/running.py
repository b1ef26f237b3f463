"""Running totals within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def with_running_total(df: DataFrame, group: str, bucket: Column, order: list[Column], value: Column, name: str) -> DataFrame:
    """``df`` with ``name``: the total of ``value`` over the rows before each row of its group.

    Rows stand in order of ``bucket``, then ``order``. Only a bucket's rows meet in
    one task; the totals of whole buckets are added from a table with a row for each.
    """
    df = df.withColumn("_bucket", bucket)
    totals = df.groupBy(F.col(group).alias("_g"), F.col("_bucket").alias("_b")).agg(F.sum(value).alias("_total"))
    before = Window.partitionBy("_g").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("_g", "_b", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(group, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (df.withColumn(name, F.coalesce(F.sum(value).over(within), F.lit(0)))
            .join(totals, (F.col(group) == F.col("_g")) & (F.col("_bucket") == F.col("_b")))
            .withColumn(name, F.col(name) + F.col("_offset")).drop("_bucket", "_g", "_b", "_offset"))
