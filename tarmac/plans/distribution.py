"""Whole-history delay distributions per origin airport: exact quantiles,
outlier fences, and each origin's busiest destinations.

Exact ranks come from value counts (tarmac.operators.ranks): the busiest
airport's rows are combined map-side per distinct delay value, so no task
ever sorts an airport's flights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.filters import complete_rows
from tarmac.operators.boxplot import upper_fence
from tarmac.operators.ranks import (COUNT, TOTAL, VALUE, quantiles, rank_value, value_counts,
                                    with_running_counts)
from tarmac.operators.topk import top_k_per_group


def _origin_delays(flights: DataFrame) -> DataFrame:
    return complete_rows(flights, ["OriginAirportID", "DepDelayMinutes"]).withColumnRenamed(
        "OriginAirportID", "origin_id")


def airport_delay_quartiles(flights: DataFrame) -> DataFrame:
    """n, mean and the values at zero-based rank floor(n * p) for p = 0.25,
    0.5, 0.75, 0.9 and 0.99 of each origin's departure delays."""
    q = quantiles(_origin_delays(flights), ["origin_id"], "DepDelayMinutes",
                  {"q1": 0.25, "median": 0.5, "q3": 0.75, "p90": 0.9, "p99": 0.99})
    return q.select("origin_id", F.col("n").cast("long"), F.col("mean").alias("mean_delay"),
                    "q1", "median", "q3", "p90", "p99")


def airport_delay_outliers(flights: DataFrame, k: float = 1.5) -> DataFrame:
    """Per origin: n, q1, q3, the fence q3 + k (q3 - q1), how many delays lie
    strictly above it, their share and the largest delay."""
    ranked = with_running_counts(value_counts(_origin_delays(flights), ["origin_id"],
                                              "DepDelayMinutes"), ["origin_id"])
    group = Window.partitionBy("origin_id")
    ranked = (ranked.withColumn("_q1", F.min(rank_value(0.25)).over(group))
                    .withColumn("_q3", F.min(rank_value(0.75)).over(group)))
    fence = upper_fence(F.col("_q1"), F.col("_q3"), k)
    g = ranked.groupBy("origin_id").agg(
        F.max(TOTAL).cast("long").alias("n"), F.max("_q1").alias("q1"), F.max("_q3").alias("q3"),
        F.sum(F.when(F.col(VALUE) > fence, F.col(COUNT)).otherwise(F.lit(0))).cast("long")
         .alias("outliers"),
        F.max(VALUE).alias("max_delay"))
    return g.select("origin_id", "n", "q1", "q3", upper_fence(F.col("q1"), F.col("q3"), k).alias("fence"),
                    "outliers", (F.col("outliers") / F.col("n")).alias("outlier_share"), "max_delay")


def top_destinations_per_origin(flights: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` busiest destinations of every origin over all years, ranked
    from 1 by flights (ties to the smaller destination id)."""
    rows = complete_rows(flights, ["OriginAirportID", "DestAirportID", "DepDelayMinutes"])
    counts = rows.groupBy(F.col("OriginAirportID").alias("origin_id"),
                          F.col("DestAirportID").alias("dest_id")).agg(
        F.count(F.lit(1)).alias("flights"))
    top = top_k_per_group(counts, ["origin_id"], [F.desc("flights"), F.asc("dest_id")], k)
    return top.select("origin_id", F.col("rank").cast("int"), "dest_id", "flights")


_ORIGIN_SAMPLE = """
SELECT OriginAirportID AS origin_id, list_sort(list(DepDelayMinutes)) AS s, count(*) AS n,
       avg(DepDelayMinutes) AS mean_delay
FROM flights WHERE OriginAirportID IS NOT NULL AND DepDelayMinutes IS NOT NULL GROUP BY 1
"""

AIRPORT_DELAY_QUARTILES_SQL = f"""
SELECT origin_id, n, mean_delay, s[CAST(floor(n * 0.25) AS BIGINT) + 1] AS q1,
       s[CAST(floor(n * 0.5) AS BIGINT) + 1] AS median, s[CAST(floor(n * 0.75) AS BIGINT) + 1] AS q3,
       s[CAST(floor(n * 0.9) AS BIGINT) + 1] AS p90, s[CAST(floor(n * 0.99) AS BIGINT) + 1] AS p99
FROM ({_ORIGIN_SAMPLE}) AS o
"""

AIRPORT_DELAY_OUTLIERS_SQL = f"""
WITH q AS (SELECT origin_id, n, s, s[CAST(floor(n * 0.25) AS BIGINT) + 1] AS q1,
                  s[CAST(floor(n * 0.75) AS BIGINT) + 1] AS q3 FROM ({_ORIGIN_SAMPLE}) AS o),
f AS (SELECT *, q3 + 1.5 * (q3 - q1) AS fence FROM q)
SELECT origin_id, n, q1, q3, fence, CAST(len(list_filter(s, lambda x: x > fence)) AS BIGINT) AS outliers,
       len(list_filter(s, lambda x: x > fence)) / n AS outlier_share, s[n] AS max_delay
FROM f
"""

TOP_DESTINATIONS_PER_ORIGIN_SQL = """
SELECT origin_id, CAST(rank AS INTEGER) AS rank, dest_id, flights FROM (
  SELECT OriginAirportID AS origin_id, DestAirportID AS dest_id, count(*) AS flights,
         row_number() OVER (PARTITION BY OriginAirportID ORDER BY count(*) DESC, DestAirportID) AS rank
  FROM flights
  WHERE OriginAirportID IS NOT NULL AND DestAirportID IS NOT NULL AND DepDelayMinutes IS NOT NULL
  GROUP BY 1, 2) AS r
WHERE rank <= 50
"""
