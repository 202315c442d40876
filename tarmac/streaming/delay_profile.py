"""The seasonal delay profile kept current from the stream of flight loads.

Daily totals per (origin, date) are the streaming state (one row per
airport-day, so the state is bounded by the calendar, not by flights).
Each micro-batch emits only the days it changed (update mode); the batch
writes those days to a day log, recomputes the profile rows of the
affected (origin, MM-DD) keys from the current days, and writes them to the
profile log. Late rows and corrections simply update their day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac.functions.columns import month_day, ratio_or_zero
from tarmac.functions.filters import non_null
from tarmac.plans.profile import PROFILE_COLUMNS, PROFILE_METRICS, across_years
from tarmac.streaming import keyed_log

DAY_KEYS = ["origin_id", "flight_date"]
PROFILE_KEYS = ["origin_id", "month_day"]


def daily_state(loads: DataFrame) -> DataFrame:
    """Streaming per-day totals of profile-eligible rows."""
    rows = non_null(loads, PROFILE_COLUMNS)
    d = F.col("DepDelayMinutes")
    return rows.groupBy(F.col("OriginAirportID").alias("origin_id"),
                        F.col("FlightDate").alias("flight_date")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.count(F.when(d > 0, F.lit(1))).alias("delayed_flights"),
        F.sum(F.when(d > 0, d).otherwise(F.lit(0.0))).alias("delay_minutes"))


def _update(days_root: str, profile_root: str, compact_every: int | None):
    def apply(changed: DataFrame, batch_id: int) -> None:
        spark = changed.sparkSession
        stored = keyed_log.write_batch(changed, days_root, batch_id)
        touched = stored.select("origin_id", month_day("flight_date").alias("month_day")).distinct()
        days = keyed_log.read_current(spark, days_root, DAY_KEYS, upto_batch=batch_id)
        days = days.join(touched, (days.origin_id == touched.origin_id)
                         & (month_day(days.flight_date) == touched.month_day), "left_semi")
        daily = days.withColumns({
            "mean_delay": F.col("delay_minutes") / F.col("flights"),
            "mean_delay_when_late": ratio_or_zero("delay_minutes", "delayed_flights")})
        prof = across_years(daily, "origin_id").select(*PROFILE_KEYS, *PROFILE_METRICS)
        keyed_log.write_batch(prof, profile_root, batch_id)
        keyed_log.maybe_compact(spark, days_root, DAY_KEYS, batch_id, compact_every)
        keyed_log.maybe_compact(spark, profile_root, PROFILE_KEYS, batch_id, compact_every)
    return apply


def start(loads: DataFrame, days_root: str, profile_root: str, checkpoint: str,
          available_now: bool = True, compact_every: int | None = 20) -> StreamingQuery:
    """Starts the profile upkeep; returns the running query. Both logs are
    compacted every ``compact_every`` batches."""
    writer = (daily_state(loads).writeStream.outputMode("update")
              .foreachBatch(_update(days_root, profile_root, compact_every))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_profile(spark: SparkSession, profile_root: str) -> DataFrame:
    """The profile as of the last completed batch."""
    return keyed_log.read_current(spark, profile_root, PROFILE_KEYS).select(
        *PROFILE_KEYS, *PROFILE_METRICS)
