"""Merging the load stream into a current-flights table.

Each micro-batch reduces its rows to the best version per flight key
(later LoadedAt, then greater SourceFile, then greater DepDelayMinutes with
null lowest) and stores them in a batch-keyed log; the current table is the
winning version per key over the log. Because the winner is decided by the
version order, not by arrival, replaying a batch or splitting the stream
differently gives the same table; keys are only ever updated or inserted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tarmac.plans.quality import CURRENT_KEY, FLIGHT_KEY, VERSION_COLUMNS, current_version_order, latest_versions
from tarmac.streaming import keyed_log


def start(loads: DataFrame, root: str, checkpoint: str,
          available_now: bool = True, compact_every: int | None = 20) -> StreamingQuery:
    def apply(batch: DataFrame, batch_id: int) -> None:
        keyed_log.write_batch(latest_versions(batch), root, batch_id)
        keyed_log.maybe_compact(batch.sparkSession, root, CURRENT_KEY, batch_id, compact_every,
                                current_version_order())
    # Columns are pruned before a batch is handed over, not in it.
    writer = (loads.select(*FLIGHT_KEY, *VERSION_COLUMNS).writeStream.foreachBatch(apply)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_flights(spark: SparkSession, root: str) -> DataFrame:
    return keyed_log.read_current(spark, root, CURRENT_KEY, current_version_order())
