"""Column expressions shared by the jobs; all are built-in Spark functions."""

from staychain.functions.columns import (
    at_midnight,
    band,
    days_between,
    hours_between,
    level_position,
    minute_of,
    per_hour,
    round_exact,
    site_number,
)

__all__ = [
    "at_midnight",
    "band",
    "days_between",
    "hours_between",
    "level_position",
    "minute_of",
    "per_hour",
    "round_exact",
    "site_number",
]
