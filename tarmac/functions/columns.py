"""Scalar column expressions used across the analyses (all JVM-side)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Noon on a 2019 day on the trend models' time axis: 19 + 1200 * 3.5 / 10000.
NOON_2019 = 19.42


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_day(date: str | Column) -> Column:
    """Calendar day of a date as ``MM-DD`` text; 02-29 is its own day."""
    return F.date_format(col(date), "MM-dd")


def short_year(date: str | Column) -> Column:
    """Two-digit year of a date (2018 -> 18)."""
    return F.year(col(date)) % 100


def time_feature(date: str | Column, hhmm: str | Column) -> Column:
    """Trend-model time axis: two-digit year plus ``hhmm * 3.5 / 10000``.

    ``hhmm`` is local clock text read as a whole number, so ``0005`` is 5 and
    ``2400`` adds 0.84 to its day. Noon in 2019 is 19.42.
    """
    h = col(hhmm).cast("int").cast("double")
    return short_year(date).cast("double") + h * F.lit(3.5) / F.lit(10000.0)


def minute_of_day(hhmm: str | Column) -> Column:
    """Minutes since midnight of ``hhmm`` clock text; ``2400`` is 1440."""
    h = col(hhmm).cast("int")
    return F.floor(h / 100).cast("int") * 60 + h % 100


def ratio_or_zero(num: str | Column, den: str | Column) -> Column:
    """``num / den``, or 0.0 when ``den`` is 0."""
    return F.when(col(den) != 0, col(num) / col(den)).otherwise(F.lit(0.0))


def ratio_or_null(num: str | Column, den: str | Column) -> Column:
    """``num / den``, or null when ``den`` is 0 or null."""
    return F.when(col(den) != 0, col(num).cast("double") / col(den))


def percent(num: str | Column, den: str | Column) -> Column:
    """``100 * num / den`` as a double (null when ``den`` is 0)."""
    return F.when(col(den) != 0, F.lit(100.0) * col(num) / col(den))


def two_decimals(x: str | Column) -> Column:
    """``%.2f`` text of a number with halves rounded up (0.125 gives 0.13).

    The value is first rounded half up to 9 decimals, so a mean whose exact
    value is a half (5.945) rounds up even when floating-point summation
    order left it a few units in the last place below; the JVM formatter
    then rounds the shortest decimal form half up."""
    return F.format_string("%.2f", F.round(col(x).cast("double"), 9))


def join_values(values: str | Column) -> Column:
    """Space-separated text of an array of numbers; an empty array gives ''."""
    return F.array_join(F.transform(col(values), lambda v: v.cast("string")), " ")


def is_delayed(delay: str | Column = "DepDelayMinutes") -> Column:
    """A departure is delayed when it left more than 0 minutes late."""
    return col(delay) > 0
