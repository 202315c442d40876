"""Row filters. Equalities and ranges on stored columns (route, airport,
date, year) are pushed by Catalyst into the Parquet scan, where row-group
statistics skip data; the calendar-day test is computed per row."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.columns import month_day


def complete_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    """Keeps ``cols`` and drops rows with a null in any of them."""
    return df.select(*cols).na.drop(how="any", subset=cols)


def non_null(df: DataFrame, cols: list[str]) -> DataFrame:
    """Drops rows with a null in any of ``cols``, keeping every column."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def in_year(df: DataFrame, year: int, date_col: str = "FlightDate") -> DataFrame:
    """Rows whose date lies in ``year``, as a range so row groups prune."""
    return df.filter((F.col(date_col) >= F.lit(_dt.date(year, 1, 1)))
                     & (F.col(date_col) < F.lit(_dt.date(year + 1, 1, 1))))


def on_route(df: DataFrame, origin: int, dest: int) -> DataFrame:
    """One directed route."""
    return df.filter((F.col("OriginAirportID") == origin) & (F.col("DestAirportID") == dest))


def from_airport(df: DataFrame, origin: int, date: str | None = None) -> DataFrame:
    """Departures from one airport, optionally on one date (``yyyy-MM-dd``)."""
    cond = F.col("OriginAirportID") == origin
    if date is not None:
        cond = cond & (F.col("FlightDate") == F.lit(_dt.date.fromisoformat(date)))
    return df.filter(cond)


def on_calendar_day(df: DataFrame, day: str, holdout_year: int = 2019) -> DataFrame:
    """One ``MM-DD`` in every year except the held-out one. The test is on
    FlightDate itself: the stored Month column is not used, because a row's
    date parts may disagree with its date."""
    return df.filter((month_day("FlightDate") == day) & (F.year("FlightDate") != holdout_year))


def delayed_only(df: DataFrame, delay: str = "DepDelayMinutes") -> DataFrame:
    """Rows with a delay above 0 minutes."""
    return df.filter(F.col(delay) > 0)
