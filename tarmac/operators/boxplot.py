"""Box-plot statistics of a numeric sample per group.

For each group: minimum, maximum, median, q1, q3 (the value at zero-based
rank floor(n * p) of the ascending sample), mean, n, the upper outlier fence
``q3 + 1.5 * (q3 - q1)`` and the ascending list of values strictly above it,
repeats kept. The delayed-only form keeps values above 0 inside each group;
a group left empty still yields a row of zeros.

Built on value counts (see :mod:`tarmac.operators.ranks`): the outlier list
is expanded from (value, count) pairs, so only the output itself grows with
the group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.ranks import (TOTAL, VALUE, WEIGHT, rank_value, value_counts,
                                    with_running_counts)

SUMMARY_COLUMNS = ["min_delay", "max_delay", "median", "q1", "q3", "mean_delay", "n",
                   "fence", "outliers"]


def upper_fence(q1, q3, k: float = 1.5):
    """Outlier threshold ``q3 + k * (q3 - q1)``."""
    return q3 + F.lit(k) * (q3 - q1)


def box_plot_counts(counts: DataFrame, keys: Sequence[str], delayed_only: bool = False,
                    k: float = 1.5) -> DataFrame:
    """Box plots from a (keys..., _v, _c) value-count table."""
    ranked = with_running_counts(counts, keys, positive_only=delayed_only)
    group = Window.partitionBy(*keys)
    ranked = (ranked.withColumn("_q1", F.min(rank_value(0.25)).over(group))
                    .withColumn("_q3", F.min(rank_value(0.75)).over(group)))
    fence = upper_fence(F.col("_q1"), F.col("_q3"), k)
    live = F.col(WEIGHT) > 0
    outlier_run = F.when(live & (F.col(VALUE) > fence),
                         F.array_repeat(F.col(VALUE), F.col(WEIGHT).cast("int")))
    summary = ranked.groupBy(*keys).agg(
        F.min(F.when(live, F.col(VALUE))).alias("min_delay"),
        F.max(F.when(live, F.col(VALUE))).alias("max_delay"),
        F.min(rank_value(0.5)).alias("median"),
        F.max("_q1").alias("q1"),
        F.max("_q3").alias("q3"),
        F.try_divide(F.sum(F.col(VALUE) * F.col(WEIGHT)), F.max(TOTAL)).alias("mean_delay"),
        F.max(TOTAL).alias("n"),
        F.sort_array(F.flatten(F.collect_list(outlier_run))).alias("outliers"),
    )
    zero = F.lit(0.0)
    out = summary.select(
        *keys,
        *[F.coalesce(F.col(c), zero).alias(c)
          for c in ["min_delay", "max_delay", "median", "q1", "q3", "mean_delay"]],
        F.col("n").cast("long").alias("n"),
        F.coalesce(upper_fence(F.col("q1"), F.col("q3"), k), zero).alias("fence"),
        F.col("outliers").cast("array<double>").alias("outliers"),
    )
    return out


def box_plot(df: DataFrame, keys: Sequence[str], value: str = "DepDelayMinutes",
             delayed_only: bool = False, k: float = 1.5) -> DataFrame:
    """Box plot of ``value`` per group of ``keys`` (rows with a null value
    are ignored; groups are those having at least one non-null value)."""
    return box_plot_counts(value_counts(df, keys, value), keys, delayed_only, k)


__all__ = ["box_plot", "box_plot_counts", "upper_fence", "SUMMARY_COLUMNS"]
