"""Delay predictions for a held-out year from what is known before departure.

Airports, carrier, scheduled hour, month, day of the week and distance are
hashed into one sparse vector, so no category list is collected and airports
never seen in training still get a prediction. Linear models fitted by Spark ML
read it: one for the length of a delay, one for the chance of any delay.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.filters import non_null

SCORED_COLUMNS = ["OriginAirportID", "FlightDate", "CRSDepTime", "Reporting_Airline",
                  "DepDelayMinutes"]
CATEGORIES = ["OriginAirportID", "DestAirportID", "Reporting_Airline", "_hour", "_month", "_weekday"]
HASHED_FEATURES = 1 << 14


def _with_features(flights: DataFrame) -> DataFrame:
    known = (flights.withColumn("_hour", F.substring("CRSDepTime", 1, 2))
                    .withColumn("_month", F.month("FlightDate").cast("string"))
                    .withColumn("_weekday", F.dayofweek("FlightDate").cast("string"))
                    .withColumn("_miles", F.coalesce("Distance", F.lit(0.0)) / 1000))
    return FeatureHasher(inputCols=[*CATEGORIES, "_miles"], categoricalCols=CATEGORIES,
                         numFeatures=HASHED_FEATURES, outputCol="_features").transform(known)


def _split(flights: DataFrame, start: str, end: str) -> tuple[DataFrame, DataFrame]:
    """Flights with a known delay before ``start``, and within [start, end)."""
    first, last = (F.lit(dt.date.fromisoformat(day)) for day in (start, end))
    known = flights.filter(F.col("DepDelayMinutes").isNotNull())
    day = F.col("FlightDate")
    return known.filter(day < first), known.filter((day >= first) & (day < last))


def scored_rows(flights: DataFrame, holdout_start: str = "2019-01-01",
                holdout_end: str = "2020-01-01") -> DataFrame:
    """Held-out rows with their actual delay and the ``prediction``.

    The model is linear in the logarithm of the delay, which keeps the few very
    long delays from drawing every prediction up. Without training rows every
    prediction is 0."""
    train, held = _split(flights, holdout_start, holdout_end)
    held = non_null(held, SCORED_COLUMNS)
    if train.isEmpty():
        return held.withColumn("prediction", F.lit(0.0))
    points = _with_features(train).select("_features", F.log1p("DepDelayMinutes").alias("_label"))
    model = LinearRegression(featuresCol="_features", labelCol="_label", predictionCol="_log",
                             solver="l-bfgs", regParam=0.001, maxIter=30).fit(points)
    return (model.transform(_with_features(held))
                 .withColumn("prediction", F.greatest(F.expm1("_log"), F.lit(0.0))))


def holdout_delay_model(flights: DataFrame, holdout_start: str = "2019-01-01",
                        holdout_end: str = "2020-01-01") -> DataFrame:
    """Predicted departure delay for every held-out row with the scored
    columns present, from flights before ``holdout_start`` only."""
    scored = scored_rows(flights, holdout_start, holdout_end)
    return scored.select(F.col("FlightDate").alias("flight_date"),
                         F.col("Reporting_Airline").alias("reporting_airline"),
                         F.col("Flight_Number_Reporting_Airline").alias("flight_number"),
                         F.col("OriginAirportID").alias("origin_id"), "prediction")


def airport_delay_risk(flights: DataFrame, holdout_start: str = "2019-01-01",
                       holdout_end: str = "2020-01-01") -> DataFrame:
    """Chance that a flight leaves late, per origin and month of the held-out
    year, and the airport's rank in that month (1: least likely late).

    A logistic model of single flights is averaged over each airport's
    schedule. Without training rows every chance is 0.5."""
    train, held = _split(flights, holdout_start, holdout_end)
    held = non_null(held, ["OriginAirportID"])
    if train.isEmpty():
        chances = held.withColumn("_late", F.lit(0.5))
    else:
        points = _with_features(train).select(
            "_features", (F.col("DepDelayMinutes") > 0).cast("double").alias("_label"))
        model = LogisticRegression(featuresCol="_features", labelCol="_label", family="binomial",
                                   regParam=0.001, maxIter=30).fit(points)
        chances = (model.transform(_with_features(held))
                        .withColumn("_late", vector_to_array("probability")[1]))
    months = chances.groupBy(F.col("OriginAirportID").alias("origin_id"),
                             F.month("FlightDate").alias("month")).agg(
        F.count(F.lit(1)).alias("flights"), F.avg("_late").alias("p_late"))
    return months.withColumn("rank", F.rank().over(Window.partitionBy("month").orderBy("p_late")))
