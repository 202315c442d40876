"""Bounded-memory estimates: approximate quantiles and distinct counts,
frequent routes from mergeable summaries, and a sampled delay profile.

Each estimate is computed per task in fixed memory and merged, so the cost
of a hot key does not depend on how many rows it holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.columns import percent
from tarmac.functions.filters import non_null
from tarmac.session import checkpoint_root


def approx_airport_delay_quantiles(flights: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of departure delay per origin from a
    mergeable quantile sketch; rank error is at most n / ``accuracy``."""
    rows = non_null(flights, ["OriginAirportID", "DepDelayMinutes"])
    g = rows.groupBy(F.col("OriginAirportID").alias("origin_id")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col("DepDelayMinutes").cast("double"), [0.5, 0.9, 0.99],
                            accuracy).alias("q"))
    return g.select("origin_id", "n", F.col("q")[0].alias("q50"), F.col("q")[1].alias("q90"),
                    F.col("q")[2].alias("q99"))


def approx_distinct_tails_per_airport(flights: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct aircraft per origin and year from a HyperLogLog++ sketch
    (relative standard deviation ``rsd``)."""
    rows = flights.filter(F.col("OriginAirportID").isNotNull() & F.col("Year").isNotNull())
    return rows.groupBy(F.col("OriginAirportID").alias("origin_id"),
                        F.col("Year").cast("int").alias("year")).agg(
        F.approx_count_distinct("Tail_Number", rsd).alias("tails"))


def _misra_gries(counters: int):
    """Per-task frequent-item summary over (origin, dest) pairs.

    Keeps at most ``counters`` counters: each batch's exact pair counts are
    merged in, then every counter is lowered by the (counters+1)-th largest
    and non-positive ones are dropped. A pair's kept count undercounts its
    true count by at most rows / (counters + 1). The task's row total is
    emitted on a row with null keys.
    """
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = None
        total = 0
        for pdf in batches:
            pdf = pdf.dropna()
            total += len(pdf)
            if pdf.empty:
                continue
            batch = pdf.groupby(["origin_id", "dest_id"]).size()
            summary = batch if summary is None else summary.add(batch, fill_value=0)
            summary = summary.astype("int64")
            if len(summary) > counters:
                cut = summary.nlargest(counters + 1).iloc[-1]
                summary = summary - cut
                summary = summary[summary > 0]
        if summary is None:
            out = pd.DataFrame({"origin_id": [], "dest_id": [], "flights": []})
        else:
            out = summary.rename("flights").reset_index()
            out.columns = ["origin_id", "dest_id", "flights"]
        totals = pd.DataFrame({"origin_id": [None], "dest_id": [None], "flights": [total]})
        yield pd.concat([out.astype("Int64"), totals.astype("Int64")], ignore_index=True)
    return summarise


def approx_top_routes(flights: DataFrame, min_share: float = 0.005,
                      counters: int = 4000) -> DataFrame:
    """Directed routes holding at least ``min_share`` of all flights, found
    with mergeable Misra-Gries summaries (``counters`` counters per task).

    Estimated counts are below the true count by at most total / (counters+1)
    (0.025% of rows by default); every route at ``min_share`` or above is
    reported, and none below ``min_share - 1/(counters+1)``.
    """
    spark = flights.sparkSession
    pairs = flights.select(F.col("OriginAirportID").alias("origin_id"),
                           F.col("DestAirportID").alias("dest_id"))
    partial = pairs.mapInPandas(_misra_gries(counters),
                                "origin_id bigint, dest_id bigint, flights bigint")
    checkpoint_root(spark)
    merged = (partial.groupBy("origin_id", "dest_id").agg(F.sum("flights").alias("flights"))
                     .checkpoint())
    total = merged.filter(F.col("origin_id").isNull()).agg(F.sum("flights")).first()[0] or 0
    threshold = (min_share - 1.0 / (counters + 1)) * total
    return (merged.filter(F.col("origin_id").isNotNull() & (F.col("flights") >= F.lit(threshold))
                          & (F.col("flights") > 0))
                  .select("origin_id", "dest_id", "flights"))


def sampled_delay_profile(flights: DataFrame, fraction: float = 0.1, seed: int = 17) -> DataFrame:
    """Each origin's flight count and delayed share estimated from a
    Bernoulli sample of rows (each kept with probability ``fraction``)."""
    kept = non_null(flights.sample(withReplacement=False, fraction=fraction, seed=seed),
                    ["OriginAirportID", "DepDelayMinutes"])
    g = kept.groupBy(F.col("OriginAirportID").alias("origin_id")).agg(
        F.count(F.lit(1)).alias("kept"),
        F.count(F.when(F.col("DepDelayMinutes") > 0, F.lit(1))).alias("late"))
    return g.select("origin_id", F.round(F.col("kept") / F.lit(fraction)).cast("long").alias("est_flights"),
                    percent("late", "kept").alias("est_pct_delayed"))
