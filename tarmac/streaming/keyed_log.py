"""A merge-on-read table for streaming upserts.

Each micro-batch writes the rows it changed under ``<root>/batch_id=<n>``
with overwrite, so replaying a batch after a restart rewrites the same
folder with the same rows instead of appending twice. Readers take, per
key, the row of the latest batch (or the row that wins a given version
order). Only the changed rows are written per batch.

Compaction writes the winning row of every key up to batch n as a base
snapshot ``<root>.base/upto=<n>``; readers then combine the newest snapshot
with the batches after it only (pruned by the ``batch_id`` partition
column), so reads stay proportional to the table plus recent changes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def write_batch(df: DataFrame, root: str, batch_id: int) -> DataFrame:
    """Stores one micro-batch's rows, replacing an earlier attempt of it, and
    returns them as stored, so later steps need not compute them again."""
    folder = f"{root.rstrip('/')}/batch_id={batch_id}"
    df.write.mode("overwrite").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _try_read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except Exception as err:  # nothing written there yet
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def base_root(root: str) -> str:
    return f"{root.rstrip('/')}.base"


def latest_base(spark: SparkSession, root: str, upto_batch: int | None = None):
    """(rows, upto) of the newest base snapshot at or before ``upto_batch``,
    or (None, -1) when there is none. Only partition values are read to
    find it."""
    bases = _try_read(spark, base_root(root))
    if bases is None:
        return None, -1
    if upto_batch is not None:
        bases = bases.filter(F.col("upto") <= upto_batch)
    upto = bases.agg(F.max("upto")).first()[0]
    if upto is None:
        return None, -1
    rows = bases.filter(F.col("upto") == upto).drop("upto").withColumn("batch_id", F.lit(upto))
    return rows, upto


def read_log(spark: SparkSession, root: str, before_batch: int | None = None) -> DataFrame | None:
    """All stored rows with their ``batch_id``; None while nothing is stored.
    ``before_batch`` keeps only batches with a smaller id."""
    try:
        log = spark.read.parquet(root)
    except Exception as err:  # no batch written yet
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise
    if before_batch is not None:
        log = log.filter(F.col("batch_id") < before_batch)
    return log


def latest_per_key(log: DataFrame, keys: Sequence[str], order: Column | None = None) -> DataFrame:
    """Per key, the stored row with the greatest ``order`` (default: the
    latest batch), via a partial ``max_by`` aggregate."""
    cols = [c for c in log.columns if c not in keys and c != "batch_id"]
    order = order if order is not None else F.col("batch_id")
    g = log.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(c) for c in cols]), order).alias("_v"))
    return g.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in cols])


def current_rows(spark: SparkSession, root: str, upto_batch: int | None = None) -> DataFrame | None:
    """Newest base snapshot plus the batches after it (up to ``upto_batch``),
    with their ``batch_id``; None when nothing is stored."""
    base, upto = latest_base(spark, root, upto_batch)
    log = read_log(spark, root)
    if log is not None:
        log = log.filter(F.col("batch_id") > upto)
        if upto_batch is not None:
            log = log.filter(F.col("batch_id") <= upto_batch)
    if base is None:
        return log
    return base if log is None else base.unionByName(log.select(*base.columns))


def read_current(spark: SparkSession, root: str, keys: Sequence[str],
                 order: Column | None = None, upto_batch: int | None = None) -> DataFrame:
    """The current table: the winning row of every key."""
    rows = current_rows(spark, root, upto_batch)
    if rows is None:
        raise FileNotFoundError(root)
    return latest_per_key(rows, keys, order)


def compact(spark: SparkSession, root: str, keys: Sequence[str], upto_batch: int,
            order: Column | None = None) -> None:
    """Writes the winning row of every key up to ``upto_batch`` as the base
    snapshot for that batch (overwriting an earlier attempt of it)."""
    current = read_current(spark, root, keys, order, upto_batch)
    current.write.mode("overwrite").parquet(f"{base_root(root)}/upto={upto_batch}")


def maybe_compact(spark: SparkSession, root: str, keys: Sequence[str], batch_id: int,
                  every: int | None, order: Column | None = None) -> None:
    """Compacts after every ``every``-th batch (never when ``every`` is None)."""
    if every and batch_id > 0 and batch_id % every == 0:
        compact(spark, root, keys, batch_id, order)
