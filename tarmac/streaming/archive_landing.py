"""Landing monthly archives continuously as they appear in a folder.

The landing folder is read with the ``binaryFile`` stream source (files in
modification-time order). Every micro-batch unpacks its archives once
(tarmac.sources.archives), skips archives whose bytes were already landed
(a digest registry kept beside the table) or repeat an earlier archive of
the same batch, and writes three outputs under its batch id with
overwrite: landed rows partitioned by Year and Month, quarantined problems,
and the registry entries. A replayed batch rewrites exactly the same
folders, and the stream checkpoint records which files were taken, so a
restart neither loses nor repeats an archive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tarmac.sources.archives import LandingRun
from tarmac.streaming import keyed_log
from tarmac.streaming.flights_stream import file_limit

BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def read_landing(spark: SparkSession, pattern: str, files_per_batch: int | None = 1) -> DataFrame:
    """Streaming binary-file listing of archives matching ``pattern``."""
    return (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
                 .options(**file_limit(files_per_batch)).load(pattern))


def land_batch(batch: DataFrame, batch_id: int, table: str, quarantine: str,
               registry: str) -> None:
    spark = batch.sparkSession
    earlier = keyed_log.read_log(spark, registry, before_batch=batch_id)
    seen = earlier.select("digest") if earlier is not None else None
    run = LandingRun(batch, seen_digests=seen)
    run.lines.persist()
    try:
        (run.rows.write.mode("overwrite").partitionBy("Year", "Month")
            .parquet(f"{table.rstrip('/')}/batch_id={batch_id}"))
        keyed_log.write_batch(run.quarantine, quarantine, batch_id)
        keyed_log.write_batch(run.unpacked, registry, batch_id)
    finally:
        run.lines.unpersist()


def start(archives: DataFrame, table: str, quarantine: str, registry: str, checkpoint: str,
          available_now: bool = True) -> StreamingQuery:
    writer = (archives.writeStream
              .foreachBatch(lambda df, bid: land_batch(df, bid, table, quarantine, registry))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def landed_rows(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table)
