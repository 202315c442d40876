"""Delay quantiles for any run of months, from stored monthly summaries.

Each airport and month keeps one mergeable quantile sketch of its departure
delays. Any period is answered by merging the sketches of its months, without
reading flights again. A rank is off by less than one percent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Size of a sketch. At 800, ranks are off by about 0.4 % of the flights.
SKETCH_SIZE = 800
QUANTILES = {"q50": 0.5, "q90": 0.9, "q99": 0.99}


def monthly_summaries(flights: DataFrame) -> DataFrame:
    """``origin_id``, ``month`` (its first day), ``flights`` and ``sketch`` of
    their departure delays."""
    return (flights.filter("DepDelayMinutes IS NOT NULL")
            .groupBy(F.col("OriginAirportID").alias("origin_id"), F.trunc("FlightDate", "month").alias("month"))
            .agg(F.count("*").alias("flights"), F.kll_sketch_agg_double("DepDelayMinutes", SKETCH_SIZE).alias("sketch")))


def _answers(sketch: str) -> list[Column]:
    return [F.kll_sketch_get_quantile_double(sketch, F.lit(p)).alias(name) for name, p in QUANTILES.items()]


def period_quantiles(summaries: DataFrame, first_month: str, last_month: str, origin: int | None = None) -> DataFrame:
    """Number of flights and delay quantiles per airport over the months from
    ``first_month`` to ``last_month``, given by their first days."""
    months = summaries.filter(F.col("month").between(F.lit(first_month).cast("date"), F.lit(last_month).cast("date")))
    if origin is not None:
        months = months.filter(F.col("origin_id") == origin)
    merged = months.groupBy("origin_id").agg(F.sum("flights").alias("n"), F.kll_merge_agg_double("sketch").alias("sketch"))
    return merged.select("origin_id", "n", *_answers("sketch"))


def trailing_quantiles(summaries: DataFrame, months: int = 12) -> DataFrame:
    """The same per airport and month over the ``months`` that end with it."""
    number = F.year("month") * 12 + F.month("month")
    period = Window.partitionBy("origin_id").orderBy(number).rangeBetween(1 - months, 0)
    merged = summaries.select("origin_id", "month", F.sum("flights").over(period).alias("n"), F.kll_merge_agg_double("sketch").over(period).alias("merged"))
    return merged.select("origin_id", "month", "n", *_answers("merged"))
