"""Seasonal delay profiles: how late, and how often, each airport (or route,
or carrier) runs on each calendar day, over all years.

Plan shape: one partial hash aggregate per (key, date) - a busy airport is
spread over its dates and combined map-side - then a second small aggregate
per (key, MM-DD) over the daily rows. No group is ever held whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.columns import month_day, percent, ratio_or_zero, two_decimals
from tarmac.functions.filters import complete_rows

# Columns a flight needs, all non-null, to count in the seasonal profile.
PROFILE_COLUMNS = ["OriginAirportID", "FlightDate", "DepDelayMinutes", "ArrDelayMinutes",
                   "DestAirportID", "DepDel15"]

PROFILE_METRICS = ["delay_minutes", "flights", "delayed_flights", "mean_delay",
                   "mean_delay_when_late", "n_days", "pct_delayed"]


def daily_totals(df: DataFrame, key: str, key_alias: str,
                 delay: str = "DepDelayMinutes") -> DataFrame:
    """Per key and FlightDate: flights, delayed flights (delay above 0),
    their delay minutes and the two daily means."""
    d = F.col(delay)
    daily = df.groupBy(F.col(key).alias(key_alias), F.col("FlightDate").alias("flight_date")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.count(F.when(d > 0, F.lit(1))).alias("delayed_flights"),
        F.sum(F.when(d > 0, d).otherwise(F.lit(0.0))).alias("delay_minutes"),
    )
    return daily.withColumns({
        "mean_delay": F.col("delay_minutes") / F.col("flights"),
        "mean_delay_when_late": ratio_or_zero("delay_minutes", "delayed_flights"),
    })


def across_years(daily: DataFrame, key_alias: str) -> DataFrame:
    """Per key and MM-DD: totals summed over the dates, daily means averaged
    unweighted, the number of dates and the pooled delayed percentage."""
    prof = daily.groupBy(key_alias, month_day("flight_date").alias("month_day")).agg(
        F.sum("delay_minutes").alias("delay_minutes"),
        F.sum("flights").alias("flights"),
        F.sum("delayed_flights").alias("delayed_flights"),
        F.avg("mean_delay").alias("mean_delay"),
        F.avg("mean_delay_when_late").alias("mean_delay_when_late"),
        F.count(F.lit(1)).alias("n_days"),
    )
    return prof.withColumn("pct_delayed", percent("delayed_flights", "flights"))


def seasonal_delay_profile(flights: DataFrame) -> DataFrame:
    """Seven delay metrics per origin airport and calendar day over all years.

    A flight counts only when all of PROFILE_COLUMNS are present; delayed
    means more than 0 minutes late. Means are plain averages of daily means.
    """
    rows = complete_rows(flights, PROFILE_COLUMNS)
    prof = across_years(daily_totals(rows, "OriginAirportID", "origin_id"), "origin_id")
    return prof.select("origin_id", "month_day", *PROFILE_METRICS)


def daily_airport_totals(flights: DataFrame) -> DataFrame:
    """Per origin airport and date: flights, delayed flights, delay minutes
    and the two daily means, for every airport and date."""
    rows = complete_rows(flights, ["OriginAirportID", "FlightDate", "DepDelayMinutes"])
    return daily_totals(rows, "OriginAirportID", "origin_id").select(
        "origin_id", "flight_date", "flights", "delayed_flights", "delay_minutes",
        "mean_delay", "mean_delay_when_late")


def delay_profile_by_carrier(flights: DataFrame) -> DataFrame:
    """The seasonal profile keyed by reporting carrier instead of airport."""
    rows = complete_rows(flights, ["Reporting_Airline", "FlightDate", "DepDelayMinutes"])
    prof = across_years(daily_totals(rows, "Reporting_Airline", "carrier"), "carrier")
    return prof.select("carrier", "month_day", "flights", "delayed_flights", "mean_delay",
                       "mean_delay_when_late", "n_days", "pct_delayed")


def route_delay_profile(flights: DataFrame) -> DataFrame:
    """Per directed route and calendar day over all years: flights, delayed
    flights, pooled mean delay, mean delay of delayed flights, delayed
    percentage and number of dates flown."""
    rows = complete_rows(flights, ["OriginAirportID", "DestAirportID", "FlightDate",
                                   "DepDelayMinutes"])
    d = F.col("DepDelayMinutes")
    daily = rows.groupBy(F.col("OriginAirportID").alias("origin_id"),
                         F.col("DestAirportID").alias("dest_id"), "FlightDate").agg(
        F.count(F.lit(1)).alias("f"), F.count(F.when(d > 0, F.lit(1))).alias("d"),
        F.sum(d).alias("m"), F.sum(F.when(d > 0, d)).alias("m_late"))
    prof = daily.groupBy("origin_id", "dest_id", month_day("FlightDate").alias("month_day")).agg(
        F.sum("f").alias("flights"), F.sum("d").alias("delayed_flights"),
        F.sum("m").alias("m"), F.sum("m_late").alias("m_late"),
        F.count(F.lit(1)).alias("n_days"))
    return prof.select(
        "origin_id", "dest_id", "month_day", "flights", "delayed_flights",
        (F.col("m") / F.col("flights")).alias("mean_delay"),
        F.coalesce(F.col("m_late") / F.col("delayed_flights"), F.lit(0.0)).alias("mean_delay_when_late"),
        percent("delayed_flights", "flights").alias("pct_delayed"),
        "n_days")


def number_lines(df: DataFrame, group_col: str, order_col: str) -> DataFrame:
    """Adds ``line_no`` (from 1) in the order (group_col, order_col).

    The numbered rows are report rows - one per airport and calendar day,
    bounded by the calendar and the airport list, not by flights - so one
    ordered window numbers them after the aggregation has shrunk the data.
    """
    order = Window.orderBy(group_col, order_col)
    return df.withColumn("line_no", F.row_number().over(order).cast("long"))


def profile_report_lines(profile: DataFrame) -> DataFrame:
    """The profile as numbered text lines, ordered by origin id compared as
    text, then MM-DD:
    ``((ORIGIN,MM-DD),List(v1, ..., v7))`` with every metric as ``%.2f``."""
    values = F.concat_ws(", ", *[two_decimals(c) for c in PROFILE_METRICS])
    lines = profile.select(
        F.col("origin_id").cast("string").alias("_origin_text"), "month_day",
        F.concat(F.lit("(("), F.col("origin_id").cast("string"), F.lit(","), F.col("month_day"),
                 F.lit("),List("), values, F.lit("))")).alias("line"))
    return number_lines(lines, "_origin_text", "month_day").select("line_no", "line")


def delay_profile_report(flights: DataFrame) -> DataFrame:
    """Seasonal delay profile report: (line_no, line)."""
    return profile_report_lines(seasonal_delay_profile(flights))


SEASONAL_DELAY_PROFILE_SQL = """
WITH base AS (
  SELECT OriginAirportID, FlightDate, DepDelayMinutes FROM flights
  WHERE OriginAirportID IS NOT NULL AND FlightDate IS NOT NULL AND DepDelayMinutes IS NOT NULL
    AND ArrDelayMinutes IS NOT NULL AND DestAirportID IS NOT NULL AND DepDel15 IS NOT NULL
), daily AS (
  SELECT OriginAirportID AS origin_id, FlightDate,
         SUM(CASE WHEN DepDelayMinutes > 0 THEN DepDelayMinutes ELSE 0 END) AS m,
         COUNT(*) AS f, COUNT(*) FILTER (WHERE DepDelayMinutes > 0) AS d
  FROM base GROUP BY 1, 2
)
SELECT origin_id, strftime(FlightDate, '%m-%d') AS month_day, SUM(m) AS delay_minutes,
       CAST(SUM(f) AS BIGINT) AS flights, CAST(SUM(d) AS BIGINT) AS delayed_flights,
       AVG(m / f) AS mean_delay, AVG(CASE WHEN d = 0 THEN 0 ELSE m / d END) AS mean_delay_when_late,
       COUNT(*) AS n_days, 100.0 * SUM(d) / SUM(f) AS pct_delayed
FROM daily GROUP BY 1, 2
"""

DAILY_AIRPORT_TOTALS_SQL = """
SELECT OriginAirportID AS origin_id, FlightDate AS flight_date, COUNT(*) AS flights,
       COUNT(*) FILTER (WHERE DepDelayMinutes > 0) AS delayed_flights,
       SUM(CASE WHEN DepDelayMinutes > 0 THEN DepDelayMinutes ELSE 0 END) AS delay_minutes,
       SUM(CASE WHEN DepDelayMinutes > 0 THEN DepDelayMinutes ELSE 0 END) / COUNT(*) AS mean_delay,
       CASE WHEN COUNT(*) FILTER (WHERE DepDelayMinutes > 0) = 0 THEN 0
            ELSE SUM(CASE WHEN DepDelayMinutes > 0 THEN DepDelayMinutes ELSE 0 END)
                 / COUNT(*) FILTER (WHERE DepDelayMinutes > 0) END AS mean_delay_when_late
FROM flights
WHERE OriginAirportID IS NOT NULL AND FlightDate IS NOT NULL AND DepDelayMinutes IS NOT NULL
GROUP BY 1, 2
"""

DELAY_PROFILE_BY_CARRIER_SQL = """
WITH daily AS (
  SELECT Reporting_Airline AS carrier, FlightDate,
         SUM(CASE WHEN DepDelayMinutes > 0 THEN DepDelayMinutes ELSE 0 END) AS m,
         COUNT(*) AS f, COUNT(*) FILTER (WHERE DepDelayMinutes > 0) AS d
  FROM flights
  WHERE Reporting_Airline IS NOT NULL AND FlightDate IS NOT NULL AND DepDelayMinutes IS NOT NULL
  GROUP BY 1, 2
)
SELECT carrier, strftime(FlightDate, '%m-%d') AS month_day,
       CAST(SUM(f) AS BIGINT) AS flights, CAST(SUM(d) AS BIGINT) AS delayed_flights,
       AVG(m / f) AS mean_delay, AVG(CASE WHEN d = 0 THEN 0 ELSE m / d END) AS mean_delay_when_late,
       COUNT(*) AS n_days, 100.0 * SUM(d) / SUM(f) AS pct_delayed
FROM daily GROUP BY 1, 2
"""

ROUTE_DELAY_PROFILE_SQL = """
SELECT OriginAirportID AS origin_id, DestAirportID AS dest_id,
       strftime(FlightDate, '%m-%d') AS month_day, COUNT(*) AS flights,
       COUNT(*) FILTER (WHERE DepDelayMinutes > 0) AS delayed_flights,
       AVG(DepDelayMinutes) AS mean_delay,
       COALESCE(AVG(DepDelayMinutes) FILTER (WHERE DepDelayMinutes > 0), 0) AS mean_delay_when_late,
       100.0 * COUNT(*) FILTER (WHERE DepDelayMinutes > 0) / COUNT(*) AS pct_delayed,
       COUNT(DISTINCT FlightDate) AS n_days
FROM flights
WHERE OriginAirportID IS NOT NULL AND DestAirportID IS NOT NULL AND FlightDate IS NOT NULL
  AND DepDelayMinutes IS NOT NULL
GROUP BY 1, 2, 3
"""

# DuckDB's printf rounds the binary value half-even; the report rounds the
# value half up after snapping it to 9 decimals, so go through decimal text.
_HALF_UP = ("printf('%.2f', CAST(ROUND(ROUND(CAST(CAST(CAST({} AS DOUBLE) AS VARCHAR) "
            "AS DECIMAL(38,17)), 9), 2) AS DOUBLE))")

DELAY_PROFILE_REPORT_SQL = """
WITH p AS (""" + SEASONAL_DELAY_PROFILE_SQL + """)
SELECT ROW_NUMBER() OVER (ORDER BY CAST(origin_id AS VARCHAR), month_day) AS line_no,
       '((' || CAST(origin_id AS VARCHAR) || ',' || month_day || '),List('
       || """ + " || ', ' || ".join(_HALF_UP.format(c) for c in PROFILE_METRICS) + """
       || '))' AS line
FROM p
"""
