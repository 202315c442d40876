"""Noon delay forecasts from one-weight trend models.

Training points are ``(x, y)`` with ``x`` the time axis of
:func:`tarmac.functions.columns.time_feature` and ``y`` the departure delay.
A model is fitted per (origin, MM-DD) and population - 'all' flights or only
'delayed' ones - and forecasts noon of the same day in 2019.

Every variant is a single grouped aggregation that computes both
populations' sufficient statistics side by side, then the descent fold of
:mod:`tarmac.operators.trend`. Requested days restrict the scan through a
semi-join (broadcast when Spark's size estimate allows) instead of one job
per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.columns import NOON_2019, month_day, time_feature
from tarmac.functions.filters import complete_rows, from_airport, on_calendar_day
from tarmac.operators.trend import descend_udf, sgd_fold

HOLDOUT_YEAR = 2019
TRAINING_COLUMNS = ["OriginAirportID", "FlightDate", "DepTime", "DepDelayMinutes"]
POPULATIONS = ("all", "delayed")


def clean_day(text: str | Column) -> Column:
    """A requested ``MM-DD`` with surrounding white space removed."""
    c = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def training_points(flights: DataFrame, holdout_year: int | None = HOLDOUT_YEAR,
                    by_route: bool = False) -> DataFrame:
    """(origin_id, month_day, year, x, y) for flights with all of
    TRAINING_COLUMNS present, the held-out year excluded; ``by_route`` adds
    dest_id, present too."""
    dest = ["DestAirportID"] if by_route else []
    rows = complete_rows(flights, TRAINING_COLUMNS + dest)
    if holdout_year is not None:
        rows = rows.filter(F.year("FlightDate") != holdout_year)
    return rows.select(
        F.col("OriginAirportID").alias("origin_id"),
        *[F.col(c).alias("dest_id") for c in dest],
        month_day("FlightDate").alias("month_day"),
        F.year("FlightDate").alias("year"),
        time_feature("FlightDate", "DepTime").alias("x"),
        F.col("DepDelayMinutes").cast("double").alias("y"))


def moment_columns(x: Column, y: Column, population: str) -> list[Column]:
    """count, mean(x*x) and mean(x*y) of one population's training rows."""
    keep = (y > 0) if population == "delayed" else F.lit(True)
    return [F.count(F.when(keep, F.lit(1))).alias(f"n_{population}"),
            F.avg(F.when(keep, x * x)).alias(f"a_{population}"),
            F.avg(F.when(keep, x * y)).alias(f"b_{population}")]


def fit_wide(points: DataFrame, keys: list[str], iterations: int = 100,
             step: float = 0.001, vectorized: bool = False) -> DataFrame:
    """One row per key with, for each population p: n_p, weight_p,
    iterations_p and forecast_p (null when the population has no rows).

    ``vectorized`` runs the descent for a whole Arrow batch of models at
    once in numpy (identical arithmetic); it pays off when a plan fits tens
    of thousands of models, where the built-in fold is evaluated step by
    step per row.
    """
    x, y = F.col("x"), F.col("y")
    moments = points.groupBy(*keys).agg(*moment_columns(x, y, "all"),
                                        *moment_columns(x, y, "delayed"))
    cols = [F.col(k) for k in keys]
    descend = descend_udf(iterations, step) if vectorized else None
    for p in POPULATIONS:
        if vectorized:
            fold = descend(F.col(f"a_{p}"), F.col(f"b_{p}"))
        else:
            fold = sgd_fold(F.col(f"a_{p}"), F.col(f"b_{p}"), iterations, step)
        fitted = F.when(F.col(f"n_{p}") > 0, fold)
        cols += [F.col(f"n_{p}"), fitted["w"].alias(f"weight_{p}"),
                 fitted["t"].alias(f"iterations_{p}"),
                 (fitted["w"] * F.lit(NOON_2019)).alias(f"forecast_{p}")]
    return moments.select(*cols)


def fit_long(points: DataFrame, keys: list[str], vectorized: bool = False) -> DataFrame:
    """keys..., population, points, iterations, weight, forecast: one row per
    key and population with at least one training row."""
    wide = fit_wide(points, keys, vectorized=vectorized)
    per_pop = F.explode(F.array(*[
        F.struct(F.lit(p).alias("population"), F.col(f"n_{p}").alias("points"),
                 F.col(f"iterations_{p}").alias("iterations"),
                 F.col(f"weight_{p}").alias("weight"), F.col(f"forecast_{p}").alias("forecast"))
        for p in POPULATIONS]))
    return (wide.select(*keys, per_pop.alias("m"))
                .select(*keys, "m.*")
                .filter(F.col("points") > 0))


def seasonal_trend_models(flights: DataFrame) -> DataFrame:
    """The trend model of every origin, MM-DD and population, in one pass."""
    models = fit_long(training_points(flights), ["origin_id", "month_day"], vectorized=True)
    return models.select("origin_id", "month_day", "population", "points",
                         F.col("iterations").cast("int"), "weight", "forecast")


def route_noon_forecast(flights: DataFrame) -> DataFrame:
    """The noon-2019 forecast of every directed route, MM-DD and population."""
    return (fit_long(training_points(flights, by_route=True), ["origin_id", "dest_id", "month_day"], vectorized=True)
            .select("origin_id", "dest_id", "month_day", "population", "points", "weight", "forecast"))


def noon_forecast(flights: DataFrame, origin: int = 11292, day: str = "03-10",
                  population: str = "all") -> DataFrame:
    """The noon-2019 forecast for one airport and calendar day."""
    rows = on_calendar_day(from_airport(flights, origin), day, HOLDOUT_YEAR)
    models = fit_long(training_points(rows), ["origin_id", "month_day"])
    return (models.filter(F.col("population") == population)
                  .select("origin_id", "month_day", "population", "weight", "forecast"))


def requested_days(requests: DataFrame) -> DataFrame:
    """Distinct (origin_id, month_day) pairs asked for, white space removed,
    both present."""
    return (requests.select(F.col("origin_airport_id").alias("origin_id"),
                            clean_day("month_day").alias("month_day"))
                    .na.drop().dropDuplicates())


def forecasts_for_days(flights: DataFrame, days: DataFrame) -> DataFrame:
    """Both forecasts for every (origin_id, month_day) in ``days``; a day
    matches flights only when its text equals their MM-DD exactly."""
    points = training_points(flights).join(days, ["origin_id", "month_day"], "left_semi")
    return fit_long(points, ["origin_id", "month_day"])


def forecast_calendar(flights: DataFrame, requests: DataFrame) -> DataFrame:
    """Both noon forecasts for every requested airport and calendar day."""
    return (forecasts_for_days(flights, requested_days(requests))
            .select("origin_id", "month_day", "population", "weight", "forecast"))


def answer_requests(flights: DataFrame, requests: DataFrame) -> DataFrame:
    """Every request with its two forecasts (null without training data)."""
    points = training_points(flights).join(requested_days(requests),
                                           ["origin_id", "month_day"], "left_semi")
    models = fit_wide(points, ["origin_id", "month_day"]).select(
        F.col("origin_id").alias("_o"), F.col("month_day").alias("_d"),
        "forecast_all", "forecast_delayed")
    asked = requests.select("request_id", "origin_airport_id",
                            clean_day("month_day").alias("month_day"))
    joined = asked.join(models, (asked.origin_airport_id == models._o)
                        & (asked.month_day == models._d), "left")
    return joined.select("request_id", "origin_airport_id", "month_day",
                         "forecast_all", "forecast_delayed")


def forecast_with_intercept(flights: DataFrame) -> DataFrame:
    """Ordinary least squares with an intercept, per origin, MM-DD and
    population; forecast at noon 2019 (mean delay when x does not vary)."""
    pts = training_points(flights)
    x, y = F.col("x"), F.col("y")
    aggs = []
    for p in POPULATIONS:
        keep = (y > 0) if p == "delayed" else F.lit(True)
        xp, yp = F.when(keep, x), F.when(keep, y)
        aggs += [F.count(xp).alias(f"points_{p}"), F.covar_pop(xp, yp).alias(f"cov_{p}"),
                 F.var_pop(xp).alias(f"var_{p}"), F.avg(xp).alias(f"mx_{p}"),
                 F.avg(yp).alias(f"my_{p}")]
    stats = pts.groupBy("origin_id", "month_day").agg(*aggs)
    rows = []
    for p in POPULATIONS:
        slope = F.when(F.col(f"var_{p}") != 0, F.col(f"cov_{p}") / F.col(f"var_{p}"))
        intercept = F.col(f"my_{p}") - slope * F.col(f"mx_{p}")
        forecast = F.coalesce(intercept + slope * F.lit(NOON_2019), F.col(f"my_{p}"))
        rows.append(F.struct(F.lit(p).alias("population"), F.col(f"points_{p}").alias("points"),
                             slope.alias("slope"), intercept.alias("intercept"),
                             forecast.alias("forecast")))
    return (stats.select("origin_id", "month_day", F.explode(F.array(*rows)).alias("m"))
                 .select("origin_id", "month_day", "m.*")
                 .filter(F.col("points") > 0))


def forecast_backtest(flights: DataFrame, holdout_year: int = HOLDOUT_YEAR) -> DataFrame:
    """All-flights forecast against the mean delay seen in the held-out year."""
    pts = training_points(flights, holdout_year=None)
    x, y, held = F.col("x"), F.col("y"), F.col("year") == holdout_year
    stats = pts.groupBy("origin_id", "month_day").agg(
        F.count(F.when(held, F.lit(1))).alias("n_2019"),
        F.avg(F.when(held, y)).alias("actual"),
        F.count(F.when(~held, F.lit(1))).alias("n_train"),
        F.avg(F.when(~held, x * x)).alias("a"),
        F.avg(F.when(~held, x * y)).alias("b"))
    stats = stats.filter((F.col("n_2019") > 0) & (F.col("n_train") > 0))
    forecast = descend_udf()(F.col("a"), F.col("b"))["w"] * F.lit(NOON_2019)
    return stats.select("origin_id", "month_day", "n_2019", "actual",
                        forecast.alias("forecast"),
                        (forecast - F.col("actual")).alias("error"))


def forecast_accuracy_by_airport(flights: DataFrame) -> DataFrame:
    """How far the all-flights noon forecast lands from the delay seen in
    the held-out year, per origin airport over its calendar days: days
    compared, mean absolute error, mean error (bias) and worst miss."""
    bt = forecast_backtest(flights)
    return bt.groupBy("origin_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.avg(F.abs("error")).alias("mean_abs_error"),
        F.avg("error").alias("mean_error"),
        F.max(F.abs("error")).alias("max_abs_error"))


# DuckDB form of the descent: a recursive walk of up to 100 steps per model.
def _sgd_sql(moments: str) -> str:
    """``moments`` has keys..., a, b; returns keys..., weight, iterations."""
    return f"""
WITH RECURSIVE m AS ({moments}),
walk AS (
  SELECT m.*, 0 AS t, CAST(0.0 AS DOUBLE) AS w, false AS done FROM m
  UNION ALL
  SELECT m2.* EXCLUDE (t, w, done), m2.t + 1,
         m2.w - (0.001 / sqrt(m2.t + 1)) * (m2.a * m2.w - m2.b),
         (m2.t + 1 > 1) AND abs((m2.w - (0.001 / sqrt(m2.t + 1)) * (m2.a * m2.w - m2.b)) - m2.w)
              < 0.001 * greatest(abs(m2.w - (0.001 / sqrt(m2.t + 1)) * (m2.a * m2.w - m2.b)), 1.0)
  FROM walk AS m2 WHERE NOT m2.done AND m2.t < 100
)
SELECT * EXCLUDE (t, w, done, rn), w AS weight, t AS iterations FROM (
  SELECT *, row_number() OVER (PARTITION BY key_id ORDER BY t DESC) AS rn FROM walk) AS z
WHERE rn = 1
"""


_POINTS_SQL = """
SELECT OriginAirportID AS origin_id, DestAirportID AS dest_id, strftime(FlightDate, '%m-%d') AS month_day,
       year(FlightDate) AS year,
       CAST(year(FlightDate) % 100 AS DOUBLE) + CAST(CAST(DepTime AS INTEGER) AS DOUBLE) * 3.5 / 10000.0 AS x,
       CAST(DepDelayMinutes AS DOUBLE) AS y
FROM flights
WHERE OriginAirportID IS NOT NULL AND FlightDate IS NOT NULL AND DepTime IS NOT NULL
  AND DepDelayMinutes IS NOT NULL
"""


def _models_sql(where: str = "TRUE", keys: str = "origin_id, month_day") -> str:
    moments = f"""
SELECT row_number() OVER () AS key_id, {keys}, population, count(*) AS points,
       avg(x * x) AS a, avg(x * y) AS b
FROM (SELECT p.*, 'all' AS population FROM ({_POINTS_SQL}) AS p WHERE year <> 2019 AND {where}
      UNION ALL
      SELECT p.*, 'delayed' AS population FROM ({_POINTS_SQL}) AS p
      WHERE year <> 2019 AND y > 0 AND {where}) AS pts
GROUP BY {keys}, population"""
    return _sgd_sql(moments)


SEASONAL_TREND_MODELS_SQL = f"""
SELECT origin_id, month_day, population, points, CAST(iterations AS INTEGER) AS iterations,
       weight, weight * 19.42 AS forecast
FROM ({_models_sql()}) AS f
"""

ROUTE_NOON_FORECAST_SQL = f"""
SELECT origin_id, dest_id, month_day, population, points, weight, weight * 19.42 AS forecast
FROM ({_models_sql("dest_id IS NOT NULL", "origin_id, dest_id, month_day")}) AS f
"""

NOON_FORECAST_ALL_FLIGHTS_SQL = f"""
SELECT origin_id, month_day, population, weight, weight * 19.42 AS forecast
FROM ({_models_sql("origin_id = 11292 AND month_day = '03-10'")}) AS f WHERE population = 'all'
"""

NOON_FORECAST_DELAYED_FLIGHTS_SQL = f"""
SELECT origin_id, month_day, population, weight, weight * 19.42 AS forecast
FROM ({_models_sql("origin_id = 11292 AND month_day = '03-10'")}) AS f WHERE population = 'delayed'
"""

_REQUEST_DAYS_SQL = """
SELECT DISTINCT origin_airport_id AS origin_id,
       regexp_replace(month_day, '^\\s+|\\s+$', '', 'g') AS month_day
FROM forecast_requests WHERE origin_airport_id IS NOT NULL AND month_day IS NOT NULL
"""

FORECAST_CALENDAR_SQL = f"""
SELECT origin_id, month_day, population, weight, weight * 19.42 AS forecast
FROM ({_models_sql("(origin_id, month_day) IN (SELECT (origin_id, month_day) FROM (" + _REQUEST_DAYS_SQL + ") AS rq)")}) AS f
"""

ANSWER_FORECAST_REQUESTS_SQL = f"""
WITH f AS ({FORECAST_CALENDAR_SQL})
SELECT r.request_id, r.origin_airport_id,
       regexp_replace(r.month_day, '^\\s+|\\s+$', '', 'g') AS month_day,
       fa.forecast AS forecast_all, fd.forecast AS forecast_delayed
FROM forecast_requests AS r
LEFT JOIN f AS fa ON fa.origin_id = r.origin_airport_id
  AND fa.month_day = regexp_replace(r.month_day, '^\\s+|\\s+$', '', 'g') AND fa.population = 'all'
LEFT JOIN f AS fd ON fd.origin_id = r.origin_airport_id
  AND fd.month_day = regexp_replace(r.month_day, '^\\s+|\\s+$', '', 'g') AND fd.population = 'delayed'
"""

FORECAST_WITH_INTERCEPT_SQL = f"""
WITH pts AS (SELECT p.*, 'all' AS population FROM ({_POINTS_SQL}) AS p WHERE year <> 2019
             UNION ALL
             SELECT p.*, 'delayed' AS population FROM ({_POINTS_SQL}) AS p WHERE year <> 2019 AND y > 0),
s AS (SELECT origin_id, month_day, population, count(*) AS points, covar_pop(y, x) AS cov,
             var_pop(x) AS var, avg(x) AS mx, avg(y) AS my
      FROM pts GROUP BY 1, 2, 3)
SELECT origin_id, month_day, population, points,
       CASE WHEN var <> 0 THEN cov / var END AS slope,
       CASE WHEN var <> 0 THEN my - (cov / var) * mx END AS intercept,
       CASE WHEN var <> 0 THEN (my - (cov / var) * mx) + (cov / var) * 19.42 ELSE my END AS forecast
FROM s
"""

FORECAST_BACKTEST_2019_SQL = f"""
WITH actual AS (
  SELECT origin_id, month_day, count(*) AS n_2019, avg(y) AS actual
  FROM ({_POINTS_SQL}) AS p WHERE year = 2019 GROUP BY 1, 2),
model AS ({_models_sql()})
SELECT a.origin_id, a.month_day, a.n_2019, a.actual, m.weight * 19.42 AS forecast,
       m.weight * 19.42 - a.actual AS error
FROM actual AS a JOIN model AS m
  ON m.origin_id = a.origin_id AND m.month_day = a.month_day AND m.population = 'all'
"""

FORECAST_ACCURACY_BY_AIRPORT_SQL = f"""
SELECT origin_id, count(*) AS days, avg(abs(error)) AS mean_abs_error, avg(error) AS mean_error,
       max(abs(error)) AS max_abs_error
FROM ({FORECAST_BACKTEST_2019_SQL}) AS b GROUP BY origin_id
"""
