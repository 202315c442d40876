"""Estimates for travellers that hold in the year after the data.

Small groups of flights have means and quantiles that luck decides. Here, a
group's figure is drawn towards that of its airport by as much as the data
themselves advise, and a range is widened until it holds in a later year than
the ones it was learned from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.operators.ranks import COUNT, VALUE, quantiles_from_counts, value_counts

GROUP = ["origin_id", "month", "dep_time_blk"]
#: The variance between groups counts as this share of that within them, at least.
LEAST_BETWEEN = 1e-6


def _departures(flights: DataFrame) -> DataFrame:
    return flights.filter("DepTimeBlk IS NOT NULL AND DepDelayMinutes IS NOT NULL").select(
        F.col("OriginAirportID").alias("origin_id"), F.month("FlightDate").alias("month"), F.col("DepTimeBlk").alias("dep_time_blk"),
        F.year("FlightDate").alias("year"), "DepDelayMinutes")


def reliable_best_time_to_fly(flights: DataFrame, before: int = 2019) -> DataFrame:
    """Expected departure delay per airport, month and hour block, and which
    block is best, from the years before ``before``.

    A group's own mean moves towards the airport's by s / (s + n * b): s is the
    variance of flights within groups, b that of the groups' true means around
    their airport's, both estimated over all airports (analysis of variance),
    and n the group's flights."""
    delay = F.col("DepDelayMinutes")
    groups = (_departures(flights).filter(F.col("year") < before).groupBy(*GROUP)
              .agg(F.count("*").alias("flights"), F.avg(delay).alias("own_mean"), F.var_pop(delay).alias("spread")))
    airport = Window.partitionBy("origin_id")
    n, own, mean = F.col("flights"), F.col("own_mean"), F.col("airport_mean")
    groups = groups.withColumn("airport_mean", F.sum(n * own).over(airport) / F.sum(n).over(airport))
    airports = groups.groupBy("origin_id").agg(
        F.sum(n).alias("n"), F.count("*").alias("k"), F.sum(n * n).alias("squares"), F.sum(n * F.col("spread")).alias("within"),
        F.sum(n * (own - mean) ** 2).alias("between"))
    within = F.try_divide(F.sum("within"), F.sum(F.col("n") - F.col("k")))
    between = F.try_divide(F.sum("between") - F.sum(F.col("k") - 1) * within, F.sum(F.col("n") - F.col("squares") / F.col("n")))
    # One row for all airports.
    variances = airports.agg(within.alias("s"), between.alias("b")).select("s", F.greatest("b", F.col("s") * LEAST_BETWEEN).alias("b"))
    share = F.coalesce(F.try_divide("s", F.col("s") + n * F.col("b")), F.lit(0.0))
    expected = groups.crossJoin(F.broadcast(variances)).withColumn("expected_delay", own + share * (mean - own))
    order = Window.partitionBy("origin_id", "month").orderBy("expected_delay", "dep_time_blk")
    return expected.select(*GROUP, "flights", "own_mean", "airport_mean", "expected_delay", (F.row_number().over(order) == 1).alias("best"))


def _levels(counts: DataFrame, share: float, weight: int) -> DataFrame:
    """Quantile per airport and hour block, drawn towards that of all flights
    as if ``weight`` flights of it belonged to the group."""
    own = quantiles_from_counts(counts.groupBy("origin_id", "dep_time_blk", VALUE).agg(F.sum(COUNT).alias(COUNT)), ["origin_id", "dep_time_blk"], {"own": share})
    every = quantiles_from_counts(counts.groupBy(VALUE).agg(F.sum(COUNT).alias(COUNT)).withColumn("all", F.lit(1)), ["all"], {"every": share})
    n = F.col("n")
    return own.crossJoin(F.broadcast(every.select("every"))).select(
        "origin_id", "dep_time_blk", "every", ((n * F.col("own") + weight * F.col("every")) / (n + weight)).alias("level"))


def delay_allowance_forecast(flights: DataFrame, year: int = 2019, share: float = 0.9, weight: int = 200) -> DataFrame:
    """Minutes to allow for in ``year`` so that ``share`` of the flights of an
    airport, month and hour block leave within them, learned from earlier years.

    Levels learned without the last earlier year are compared with that year's
    flights; the quantile of the differences (conformal calibration) is added to
    levels learned from all earlier years. Groups without a level get that of
    all flights."""
    rows = _departures(flights)
    counts = value_counts(rows.filter(F.col("year") < year), ["origin_id", "dep_time_blk", "year"], "DepDelayMinutes")
    place = ["origin_id", "dep_time_blk"]
    earlier = _levels(counts.filter(F.col("year") < year - 1), share, weight)
    tested = counts.filter(F.col("year") == year - 1).join(earlier, place)
    over = tested.select(F.lit(1).alias("all"), (F.col(VALUE) - F.col("level")).alias(VALUE), COUNT).groupBy("all", VALUE).agg(F.sum(COUNT).alias(COUNT))
    # One row: the correction for all groups.
    more = quantiles_from_counts(over, ["all"], {"more": share}).select("more")
    levels = _levels(counts, share, weight)
    asked = rows.filter(F.col("year") == year).groupBy(*GROUP).agg(F.count("*").alias("flights"))
    rest = levels.select(F.max("every").alias("rest"))
    allowance = F.greatest(F.coalesce("level", "rest", F.lit(0.0)) + F.coalesce("more", F.lit(0.0)), F.lit(0.0))
    return (asked.join(levels, place, "left").join(F.broadcast(rest)).join(F.broadcast(more), how="left")
            .select(*GROUP, "flights", allowance.alias("allowance")))
