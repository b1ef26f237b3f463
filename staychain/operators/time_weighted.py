"""Time-weighted averages of irregular readings, each held until the next one.

Within a series (one key), readings are ordered by time, then value with
nulls first, then value. A reading's hold is the time to the next reading in
that order, or to the series' window end for the last one. Only then are
readings with a null value or a non-positive hold dropped: a null reading
ends the previous hold and carries no weight itself, and of readings sharing
a time only the last in the order keeps weight. Time before the first
reading does not count.

The next reading comes from an ordered scan per series, which runs as a
window when every series is proven small and as a distributed scan otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staychain.functions.columns import hours_between
from staychain.operators.ordered_scan import previous_value
from staychain.session import materialize


def hold_durations(
    readings: DataFrame, key: Sequence[str], time: str, value: str, window_end: str, out: str = "dt_hours"
) -> DataFrame:
    """Surviving readings with ``out``: hours each is held."""
    # The next reading is the previous one in the reversed order.
    reverse = [F.col(time).desc(), F.col(value).desc_nulls_last()]
    # Stored first, as the scan reads the rows once for their group sizes and once for the order.
    with_next = previous_value(materialize(readings), key, reverse, time, "_next_time")
    held = with_next.withColumn(
        out, hours_between(F.col(time), F.coalesce(F.col("_next_time"), F.col(window_end)))
    ).drop("_next_time")
    return held.where(F.col(value).isNotNull() & (F.col(out) > 0))


def time_weighted_average(
    held: DataFrame, key: Sequence[str], time: str, value: str, dt: str = "dt_hours",
    out: str = "twa", first: str = "first_time",
) -> DataFrame:
    """Per key: ``sum(value * dt) / sum(dt)`` and the earliest surviving reading time."""
    return held.groupBy(*key).agg(
        F.try_divide(F.sum(F.col(value) * F.col(dt)), F.sum(dt)).alias(out),
        F.min(time).alias(first),
    )
