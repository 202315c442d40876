"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tarmac.session import checkpoint_root

#: Whether Spark removes a query's shuffle files as soon as it ends.
RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_made: set[str] = set()
#: Folders named since the innermost ``settled_in_parts`` of this thread began.
_inside: ContextVar[list[str] | None] = ContextVar("inside", default=None)


def new_folder(df: DataFrame, name: str) -> str:
    """A path for one run below the shared checkpoint folder."""
    path = f"{checkpoint_root(df.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    _made.add(path)
    if (inside := _inside.get()) is not None:
        inside.append(path)
    return path


def write_once(df: DataFrame, path: str, *partitions: str, mode: str = "error") -> DataFrame:
    """``df`` written as Parquet and read back. Shuffle files behind it are
    released at once, so disks hold those of one step only."""
    conf = df.sparkSession.conf
    before = conf.get(RELEASE_SHUFFLES)
    conf.set(RELEASE_SHUFFLES, "true")
    try:
        df.write.mode(mode).partitionBy(*partitions).parquet(path)
    finally:
        conf.set(RELEASE_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def settled(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once and read back: later steps neither recompute it nor
    lose it with an executor. The folder stays until its owner clears it."""
    return write_once(df, new_folder(df, name))


def settled_in_parts(make: Callable[[int], DataFrame], parts: int, name: str) -> DataFrame:
    """The results of ``make`` for 0 to ``parts`` - 1, written one after another
    and read back as one table. Tables that ``make`` wrote on the way to a part
    are removed before the next, so disks hold the steps of one part only."""
    path = None
    for part in range(parts):
        steps: list[str] = []
        outer = _inside.set(steps)
        try:
            result = make(part)
        finally:
            _inside.reset(outer)
        path = path or new_folder(result, name)
        kept = write_once(result, path, mode="append")
        for step in steps:
            if step in _made:
                remove_folder(result.sparkSession, step)
    return kept


def settled_alone(make: Callable[[], DataFrame], name: str) -> DataFrame:
    """The result of ``make`` written once and read back, as by ``settled``.
    Tables that ``make`` wrote on the way are removed then, so disks hold those
    of one step only."""
    return settled_in_parts(lambda _: make(), 1, name)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Removes a folder that ``new_folder`` named in this run, once nothing
    reads it any more."""
    if path not in _made:
        raise ValueError(f"{path} was not made in this run")
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(place, True)
    _made.discard(path)
