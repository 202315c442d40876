"""Daily airport delay totals from the load stream with a lateness cutoff.

A row is ignored when it is loaded more than ``cutoff_days`` after its
flight date. Because loads arrive in LoadedAt order and no flight is loaded
before it flies, the newest flight date seen so far never exceeds the
current load time; a watermark of ``cutoff_days`` on the flight date
therefore never discards a row the cutoff keeps, and lets Spark release a
day's state once no kept row for it can still arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac.functions.filters import non_null
from tarmac.streaming import keyed_log

KEYS = ["origin_id", "flight_date"]


def kept_rows(loads: DataFrame, cutoff_days: int = 60) -> DataFrame:
    """Rows loaded no later than flight date 00:00 plus ``cutoff_days``."""
    deadline = F.col("FlightDate").cast("timestamp") + F.make_interval(days=F.lit(cutoff_days))
    return non_null(loads.filter(F.col("LoadedAt") <= deadline),
                    ["OriginAirportID", "FlightDate", "DepDelayMinutes"])


def daily_totals_stream(loads: DataFrame, cutoff_days: int = 60) -> DataFrame:
    rows = kept_rows(loads, cutoff_days).withColumn("_day", F.col("FlightDate").cast("timestamp"))
    d = F.col("DepDelayMinutes")
    return (rows.withWatermark("_day", f"{cutoff_days} days")
                .groupBy(F.col("OriginAirportID").alias("origin_id"), F.col("_day"))
                .agg(F.count(F.lit(1)).alias("flights"),
                     F.count(F.when(d > 0, F.lit(1))).alias("delayed_flights"),
                     F.sum(F.when(d > 0, d).otherwise(F.lit(0.0))).alias("delay_minutes"))
                .select("origin_id", F.to_date("_day").alias("flight_date"), "flights",
                        "delayed_flights", "delay_minutes"))


def start(loads: DataFrame, root: str, checkpoint: str, cutoff_days: int = 60,
          available_now: bool = True, compact_every: int | None = 20) -> StreamingQuery:
    def apply(df: DataFrame, batch_id: int) -> None:
        keyed_log.write_batch(df, root, batch_id)
        keyed_log.maybe_compact(df.sparkSession, root, KEYS, batch_id, compact_every)
    writer = (daily_totals_stream(loads, cutoff_days).writeStream.outputMode("update")
              .foreachBatch(apply)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_totals(spark: SparkSession, root: str) -> DataFrame:
    return keyed_log.read_current(spark, root, KEYS).select(
        *KEYS, "flights", "delayed_flights", "delay_minutes")


STREAM_DAILY_TOTALS_LATE_CUTOFF_SQL = """
SELECT OriginAirportID AS origin_id, FlightDate AS flight_date, count(*) AS flights,
       count(*) FILTER (WHERE DepDelayMinutes > 0) AS delayed_flights,
       SUM(CASE WHEN DepDelayMinutes > 0 THEN DepDelayMinutes ELSE 0 END) AS delay_minutes
FROM flights
WHERE LoadedAt <= CAST(FlightDate AS TIMESTAMP) + INTERVAL 60 DAY
  AND OriginAirportID IS NOT NULL AND FlightDate IS NOT NULL AND DepDelayMinutes IS NOT NULL
GROUP BY 1, 2
"""
