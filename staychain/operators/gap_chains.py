"""Gap chaining: merge an entity's intervals into chains separated by gaps.

Within each group (for visits: person and site) intervals are ordered by
start, end and a tie-breaking id. Two break rules are offered:

``previous``     compare a start with the end of the interval just before it
                 (not the latest end so far); a short interval nested in a long
                 one can therefore split the long one.
``running_max``  compare a start with the latest end of all earlier intervals,
                 so chains of one group never overlap.

A break is 1 for the first interval and for a gap strictly longer than the
allowed gap; chain numbers are running sums of breaks from 1. The ordered
steps (previous end, running maximum, running sums) come from
``staychain.operators.ordered_scan``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from staychain.functions.columns import MICROS_PER_HOUR


def gap_break(start: str, prev_end: str, gap_hours):
    """1 when there is no earlier end or the start is more than ``gap_hours`` after it, else 0.

    ``gap_hours`` is a number or a column (one gap per row).
    """
    gap_micros = F.timestamp_diff("MICROSECOND", F.col(prev_end), F.col(start))
    limit = gap_hours.cast("double") if isinstance(gap_hours, Column) else F.lit(float(gap_hours))
    return (
        F.when(F.col(prev_end).isNull(), F.lit(1))
        .when(F.col(start) <= F.col(prev_end), F.lit(0))
        .when(gap_micros <= limit * F.lit(MICROS_PER_HOUR), F.lit(0))
        .otherwise(F.lit(1))
    )
