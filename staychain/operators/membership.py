"""Filtering a large table to the ids of a small set, with a checked size.

When the set holds at most ``max_literals`` ids they are collected once and
applied as an ``IN`` filter: Spark evaluates it as a hash-set lookup inside
generated code and pushes it to the Parquet scan, so row groups without a
member are skipped and the large side is never shuffled. A larger set falls
back to a left-semi join that Spark plans from measured sizes (adaptive
execution turns it into a broadcast only when the set proves small).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_LITERAL_IDS = 50_000


def bounded_ids(members: DataFrame, column: str, max_literals: int = MAX_LITERAL_IDS) -> list | None:
    """The distinct values of ``column``, or ``None`` when there are more than ``max_literals``.

    At most ``max_literals + 1`` values ever reach the Spark driver.
    """
    rows = members.select(column).where(F.col(column).isNotNull()).distinct().limit(max_literals + 1).collect()
    if len(rows) > max_literals:
        return None
    return sorted(r[0] for r in rows)


def keep_members(
    df: DataFrame,
    column: str,
    members: DataFrame | list | tuple,
    member_column: str = "concept_id",
    max_literals: int = MAX_LITERAL_IDS,
) -> DataFrame:
    """Rows of ``df`` whose ``column`` is in ``members`` (a DataFrame or a literal list)."""
    if isinstance(members, (list, tuple)):
        return df.where(F.col(column).isin(list(members)))
    ids = bounded_ids(members, member_column, max_literals)
    if ids is not None:
        return df.where(F.col(column).isin(ids)) if ids else df.where(F.lit(False))
    keys = members.select(F.col(member_column).alias("_member")).distinct()
    return df.join(keys, df[column] == keys["_member"], "left_semi")


def at_most(df: DataFrame, n: int) -> bool:
    """Whether ``df`` holds at most ``n`` rows; stops counting after ``n + 1``."""
    return df.limit(n + 1).count() <= n
