"""Censored time-to-event outcomes from an index time and event dates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staychain.functions.columns import MICROS_PER_DAY, at_midnight, days_between


def censored_outcome(
    indexed: DataFrame,
    events: DataFrame,
    entity: str,
    index_time: str,
    event_date: str,
    horizon_days: float,
    early: str = "censor",
) -> DataFrame:
    """Each indexed row with ``survival_time`` (days) and ``status`` over a horizon.

    ``events`` holds (entity, event_date); every event row of the entity gives
    an output row, and an entity without events gives one row with a null
    date. The event time is the date at midnight. ``status`` is 1 when the
    event falls on or before index + horizon. ``survival_time`` runs from the
    index to the earlier of event and horizon; without an event it is the
    horizon. A negative time (event before the index) becomes the horizon
    with ``early='censor'``, or 0 with ``early='zero'``; status stays 1.
    """
    if early not in ("censor", "zero"):
        raise ValueError(f"unknown early-event rule {early!r}")
    joined = indexed.join(events.select(entity, event_date), entity, "left")
    event_time = at_midnight(event_date)
    horizon = F.timestamp_add("MICROSECOND", F.lit(int(horizon_days * MICROS_PER_DAY)), F.col(index_time))
    end = F.least(event_time, horizon)
    raw = days_between(F.col(index_time), end)
    negative_value = F.lit(float(horizon_days)) if early == "censor" else F.lit(0.0)
    survival = (
        F.when(raw.isNull(), F.lit(float(horizon_days)))
        .when(raw < 0, negative_value)
        .otherwise(raw + F.lit(0.0))
    )
    status = F.when(F.col(event_date).isNotNull() & (event_time <= horizon), F.lit(1)).otherwise(F.lit(0))
    return joined.withColumn("survival_time", survival).withColumn("status", status)
