"""Flight loads as a stream: monthly files landing as Parquet in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.schema import FLIGHTS_SCHEMA


def file_limit(files_per_batch: int | None) -> dict[str, int]:
    """Reader option for the most files in a micro-batch; None sets no limit."""
    return {} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}


def read_flight_loads(spark: SparkSession, folder: str, files_per_batch: int | None = 1) -> DataFrame:
    """Streaming DataFrame over Parquet flight files in ``folder``, taken in
    modification-time order, ``files_per_batch`` files per micro-batch (None: all that wait)."""
    return (spark.readStream.schema(FLIGHTS_SCHEMA)
                 .options(**file_limit(files_per_batch)).parquet(folder))
