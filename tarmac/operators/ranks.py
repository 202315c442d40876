"""Exact order statistics per group without collecting a group's rows.

The value at zero-based rank ``floor(n * p)`` of a group's sorted sample is
found from value counts: rows are first counted per (group, value) with a
map-side partial aggregate, so a hot group is spread over its distinct
values and shrinks before the shuffle. A running count over each group's
distinct values (a window over the reduced table) then locates every rank.
Memory per group is bounded by its number of distinct values (delay minutes
take at most a few thousand), never by its number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VALUE = "_v"
COUNT = "_c"
WEIGHT = "_w"
TOTAL = "_n"
RUNNING = "_cum"


def value_counts(df: DataFrame, keys: Sequence[str], value: str | Column) -> DataFrame:
    """(keys..., _v, _c): how many rows of each group hold each value.
    Rows with a null value are not counted."""
    v = F.col(value) if isinstance(value, str) else value
    return (df.select(*keys, v.cast("double").alias(VALUE))
              .filter(F.col(VALUE).isNotNull())
              .groupBy(*keys, VALUE)
              .agg(F.count(F.lit(1)).alias(COUNT)))


def with_running_counts(counts: DataFrame, keys: Sequence[str],
                        positive_only: bool = False) -> DataFrame:
    """Adds the weight of each value (its count, or 0 when ``positive_only``
    and the value is not above 0), the group total ``_n`` and the running
    total ``_cum`` up to and including the value, in ascending value order."""
    weight = F.col(COUNT)
    if positive_only:
        weight = F.when(F.col(VALUE) > 0, F.col(COUNT)).otherwise(F.lit(0))
    group = Window.partitionBy(*keys)
    running = group.orderBy(VALUE).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (counts.withColumn(WEIGHT, weight.cast("long"))
                  .withColumn(TOTAL, F.sum(WEIGHT).over(group))
                  .withColumn(RUNNING, F.sum(WEIGHT).over(running)))


def rank_value(p: float) -> Column:
    """Per-row candidate for the value at zero-based rank ``floor(_n * p)``:
    the row's value when its running total first passes that rank. Take the
    minimum over the group to get the answer."""
    rank = F.floor(F.col(TOTAL) * F.lit(p))
    return F.when((F.col(WEIGHT) > 0) & (F.col(RUNNING) > rank), F.col(VALUE))


def quantiles(df: DataFrame, keys: Sequence[str], value: str,
              probs: dict[str, float], positive_only: bool = False) -> DataFrame:
    """Exact rank quantiles per group, plus n, mean, min and max.

    Returns keys..., n, mean, min, max and one column per entry of ``probs``
    (name -> p), each the value at zero-based rank floor(n * p) of the
    group's ascending sample.
    """
    return quantiles_from_counts(value_counts(df, keys, value), keys, probs, positive_only)


def quantiles_from_counts(counts: DataFrame, keys: Sequence[str], probs: dict[str, float],
                          positive_only: bool = False) -> DataFrame:
    """:func:`quantiles` from a (keys..., _v, _c) value-count table."""
    ranked = with_running_counts(counts, keys, positive_only)
    live = F.col(WEIGHT) > 0
    aggs = [F.max(TOTAL).alias("n"),
            F.try_divide(F.sum(F.col(VALUE) * F.col(WEIGHT)), F.max(TOTAL)).alias("mean"),
            F.min(F.when(live, F.col(VALUE))).alias("min"),
            F.max(F.when(live, F.col(VALUE))).alias("max")]
    aggs += [F.min(rank_value(p)).alias(name) for name, p in probs.items()]
    return ranked.groupBy(*keys).agg(*aggs)
