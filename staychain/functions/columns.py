"""Column expressions: time arithmetic, safe rates, site parsing and banding.

Everything here returns a ``Column`` made of Spark's built-in functions, so it
stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000.0
MICROS_PER_DAY = 86_400_000_000.0


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Fractional hours from ``start`` to ``end`` at microsecond precision."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(MICROS_PER_HOUR)


def days_between(start: Column | str, end: Column | str) -> Column:
    """Fractional days from ``start`` to ``end`` at microsecond precision."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(MICROS_PER_DAY)


def at_midnight(date: Column | str) -> Column:
    """A DATE as the timestamp (without zone) of its midnight."""
    return _col(date).cast("timestamp_ntz")


def minute_of(ts: Column | str) -> Column:
    """The timestamp truncated to its minute (session zone UTC)."""
    return F.date_trunc("minute", _col(ts))


def minute_number(ts: Column | str) -> Column:
    """Whole minutes from 1970-01-01 to a timestamp (session zone UTC)."""
    return F.floor(F.unix_micros(_col(ts).cast("timestamp")) / F.lit(60_000_000))


def per_hour(count: Column | str, hours: Column | str) -> Column:
    """``count / hours``; 0.0 when hours is 0 or the count is 0 or null.

    Never null and never negative zero.
    """
    count_c, hours_c = _col(count), _col(hours)
    rate = F.try_divide(count_c.cast("double"), hours_c)
    return (
        F.when(count_c.isNull() | (count_c == 0) | rate.isNull(), F.lit(0.0))
        .otherwise(rate + F.lit(0.0))
    )


def site_number(site_text: Column | str) -> Column:
    """The site text read as a whole number.

    Surrounding spaces and leading zeros are allowed; null stays null, and a
    whole number too large for an integer reads as null (it is no site). Any
    other non-null text stops the job with an error, because a site that is
    not a number means the extract is broken.
    """
    text = F.trim(_col(site_text))
    return (
        F.when(_col(site_text).isNull(), F.lit(None).cast("int"))
        .when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("int"))
        .otherwise(
            F.raise_error(F.concat(F.lit("site is not a whole number: '"), _col(site_text), F.lit("'"))).cast("int")
        )
    )


def site_checked(site_text: Column | str, keep: Column) -> Column:
    """``keep`` for rows whose site text is null or a whole number; any other text stops the job.

    One CASE expression, so the check cannot be skipped: no part of it is
    pushed into the scan, and every row's site text is validated before
    ``keep`` can drop the row.
    """
    text = F.trim(_col(site_text))
    bad = _col(site_text).isNotNull() & ~text.rlike(r"^[+-]?[0-9]+$")
    message = F.concat(F.lit("site is not a whole number: '"), _col(site_text), F.lit("'"))
    return F.when(bad, F.raise_error(message).cast("boolean")).otherwise(keep)


def band(value: Column | str, edges: Sequence[tuple[float | None, str]], otherwise: str | None = None) -> Column:
    """Ordered banding: the label of the first edge with ``value <= edge``.

    ``edges`` is a list of ``(upper_inclusive, label)``; an upper bound of
    ``None`` takes every remaining non-null value. Null values stay null.
    """
    v = _col(value)
    expr = None
    for upper, label in edges:
        cond = v.isNotNull() if upper is None else (v <= F.lit(upper))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(otherwise))


def level_position(value: Column | str, levels: Sequence[str]) -> Column:
    """1-based position of a category in its level order (0 when absent)."""
    return F.array_position(F.array(*[F.lit(x) for x in levels]), _col(value))


def round_exact(value: Column | str, digits: int = 1) -> Column:
    """Round the exact binary value of a double to ``digits`` decimals, exact halves to even.

    ``format_number`` rounds the double's exact value half-to-even, so 6.25
    becomes 6.2 while 0.15 (stored just below 0.15) becomes 0.1.
    """
    text = F.format_number(_col(value), digits)
    return F.when(_col(value).isNull(), F.lit(None).cast("double")).otherwise(
        F.regexp_replace(text, ",", "").cast("double")
    )
