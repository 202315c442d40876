"""Dropping rows repeated in every column from the load stream.

Each row is reduced to a SHA-256 digest of all its values (a float's -0.0
counted as 0.0, null distinct from every value); the stream keeps the first
row of every digest with ``dropDuplicates`` and appends survivors to a
Parquet table through the file sink, whose commit log makes the output
exactly-once across restarts. The state holds one digest per distinct row;
configure the RocksDB state store for large histories.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

REPORT = [("FlightDate", "flight_date"), ("Reporting_Airline", "reporting_airline"),
          ("Flight_Number_Reporting_Airline", "flight_number"), ("OriginAirportID", "origin_id"),
          ("SourceFile", "source_file"), ("LoadedAt", "loaded_at"),
          ("DepDelayMinutes", "dep_delay_minutes")]


def row_digest(df: DataFrame) -> Column:
    """SHA-256 of every column's value; equal rows (null equal to null)
    share a digest. Doubles print exactly in JSON; timestamps are encoded as
    whole microseconds so no precision is lost."""
    parts = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(c == 0, F.lit(0.0)).otherwise(c)
        elif isinstance(field.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = F.unix_micros(c.cast("timestamp"))
        parts.append(F.struct(c.isNull().alias("n"), c.alias("v")))
    return F.sha2(F.to_json(F.struct(*parts)), 256)


def distinct_stream(loads: DataFrame) -> DataFrame:
    # Only the digest and the reported columns are shuffled.
    keyed = loads.select(row_digest(loads).alias("_digest"), *[F.col(a).alias(b) for a, b in REPORT])
    return keyed.dropDuplicates(["_digest"]).drop("_digest")


def start(loads: DataFrame, table: str, checkpoint: str,
          available_now: bool = True) -> StreamingQuery:
    writer = (distinct_stream(loads).writeStream.outputMode("append").format("parquet")
              .option("path", table).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table)


STREAM_FLIGHT_DEDUP_SQL = """
SELECT FlightDate AS flight_date, Reporting_Airline AS reporting_airline,
       Flight_Number_Reporting_Airline AS flight_number, OriginAirportID AS origin_id,
       SourceFile AS source_file, LoadedAt AS loaded_at, DepDelayMinutes AS dep_delay_minutes
FROM (SELECT DISTINCT * FROM flights) AS d
"""
