"""Answering forecast requests as they arrive.

The trend models of every (origin, MM-DD) are fitted once from the static
flight history (one aggregation, both populations side by side) and stored;
the request stream is left-joined to that table (a stream-static join) and
answers go to a Parquet file sink, so each request is answered exactly once
across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tarmac.plans.forecasts import clean_day, fit_wide, training_points
from tarmac.streaming.flights_stream import file_limit

REQUEST_SCHEMA = "request_id bigint, origin_airport_id bigint, month_day string, requested_at timestamp"


def build_models(flights: DataFrame, table: str) -> None:
    """Writes (origin_id, month_day, forecast_all, forecast_delayed)."""
    models = fit_wide(training_points(flights), ["origin_id", "month_day"], vectorized=True)
    models.select("origin_id", "month_day", "forecast_all", "forecast_delayed") \
          .write.mode("overwrite").parquet(table)


def read_requests(spark: SparkSession, folder: str, files_per_batch: int | None = 1) -> DataFrame:
    return (spark.readStream.schema(REQUEST_SCHEMA).options(**file_limit(files_per_batch))
                 .parquet(folder))


def answers(requests: DataFrame, models: DataFrame) -> DataFrame:
    asked = requests.select("request_id", "origin_airport_id",
                            clean_day("month_day").alias("month_day"))
    m = models.select(F.col("origin_id").alias("_o"), F.col("month_day").alias("_d"),
                      "forecast_all", "forecast_delayed")
    joined = asked.join(m, (asked.origin_airport_id == m._o) & (asked.month_day == m._d), "left")
    return joined.select("request_id", "origin_airport_id", "month_day", "forecast_all",
                         "forecast_delayed")


def start(requests: DataFrame, models_table: str, out: str, checkpoint: str,
          available_now: bool = True) -> StreamingQuery:
    models = requests.sparkSession.read.parquet(models_table)
    writer = (answers(requests, models).writeStream.outputMode("append").format("parquet")
              .option("path", out).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
