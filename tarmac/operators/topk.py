"""Top-k per group and dense ranking on aggregated tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Keeps the first ``k`` rows of each group in ``order`` and numbers them
    from 1. Spark plans the filter as a group limit inside the window, so
    each task keeps at most k rows per group before the final sort."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def competition_rank(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                     rank_col: str = "rank") -> DataFrame:
    """``1 + number of rows in the group strictly before`` (ties share a rank)."""
    w = Window.partitionBy(*group).orderBy(*order) if group else Window.orderBy(*order)
    return df.withColumn(rank_col, F.rank().over(w))
