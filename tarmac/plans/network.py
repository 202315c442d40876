"""Network views of delay: propagation along aircraft rotations, and a
delay-weighted link ranking of airports over the route graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.plans.quality import row_digest
from tarmac.session import checkpoint_root


# Order of an aircraft's legs within a day; after the scheduled departure
# text and origin, the remaining columns only break ties between versions.
LEG_ORDER = ["CRSDepTime", "OriginAirportID", "DestAirportID", "LoadedAt", "SourceFile",
             "DepDelayMinutes", "ArrDelayMinutes"]


def aircraft_rotation_delays(flights: DataFrame, late: float = 15.0) -> DataFrame:
    """Per origin: legs with a known inbound delay, how many of those had a
    late inbound (arrival delay >= ``late``), and how many of those also
    left late; the propagation rate is their ratio.

    Distinct rows only. A leg's inbound is the previous leg of the same
    aircraft (Tail_Number as stored) on the same date, ordered by scheduled
    departure text then origin id. The window partitions by aircraft and
    day, so no partition holds more than one aircraft-day of legs. Legs
    still tied (a flight reported in two versions) are ordered by the
    remaining columns so the result is repeatable.
    """
    # Hash-partitioning by (aircraft, day) satisfies both the de-duplication
    # (its keys include them) and the window, so rows are shuffled once,
    # and a digest stands for the columns that only tell rows apart.
    legs = (flights.filter(F.col("Tail_Number").isNotNull() & F.col("FlightDate").isNotNull()
                           & F.col("CRSDepTime").isNotNull() & F.col("OriginAirportID").isNotNull()
                           & (F.col("Cancelled") == 0))
                   .select("Tail_Number", "FlightDate", *LEG_ORDER, row_digest(flights).alias("digest"))
                   .repartition("Tail_Number", "FlightDate")
                   .dropDuplicates())
    w = Window.partitionBy("Tail_Number", "FlightDate").orderBy(*LEG_ORDER)
    legs = legs.select("OriginAirportID", "DepDelayMinutes",
                       F.lag("ArrDelayMinutes").over(w).alias("inbound_arr"),
                       (F.row_number().over(w) > 1).alias("has_inbound"))
    valid = legs.filter(F.col("has_inbound") & F.col("inbound_arr").isNotNull()
                        & F.col("DepDelayMinutes").isNotNull())
    late_in = F.col("inbound_arr") >= late
    g = valid.groupBy(F.col("OriginAirportID").alias("origin_id")).agg(
        F.count(F.lit(1)).alias("legs_with_inbound"),
        F.count(F.when(late_in, F.lit(1))).alias("late_inbound"),
        F.count(F.when(late_in & (F.col("DepDelayMinutes") >= late), F.lit(1))).alias("late_both"))
    return g.withColumn("propagation_rate",
                        F.when(F.col("late_inbound") > 0,
                               F.col("late_both") / F.col("late_inbound")))


def delay_root_airports(flights: DataFrame) -> DataFrame:
    """Per origin where runs of late departures began: how many runs, the
    delay of their first legs, and the later legs and minutes they passed on;
    ranked by passed minutes, most first.

    A run is unbroken lateness over one aircraft's legs of a date, in scheduled
    order. The latest report of each flight counts; flights without a tail
    number or a departure delay are no legs.
    """
    report = F.max(F.struct("LoadedAt", "SourceFile", "DepDelayMinutes", "Tail_Number", "CRSDepTime"))
    legs = (flights.groupBy("FlightDate", "Reporting_Airline", "Flight_Number_Reporting_Airline", "OriginAirportID").agg(report.alias("report"))
            .select("*", "report.*").where("Tail_Number IS NOT NULL AND DepDelayMinutes IS NOT NULL"))
    day = (Window.partitionBy("Tail_Number", "FlightDate")
           .orderBy("CRSDepTime", "OriginAirportID", "Flight_Number_Reporting_Airline", "Reporting_Airline"))
    late = F.col("DepDelayMinutes") > 0
    begins = late & ~F.lag(late, 1, False).over(day)
    rows = (legs.withColumn("begins", begins)
            .withColumn("root", F.last(F.when(F.col("begins"), F.col("OriginAirportID")), ignorenulls=True).over(day)).where(late))
    delay = F.col("DepDelayMinutes")
    passed = F.coalesce(F.sum(F.when(~F.col("begins"), delay)), F.lit(0.0))
    roots = rows.groupBy(F.col("root").alias("origin_id")).agg(
        F.count_if("begins").alias("chains"), F.sum(F.when(F.col("begins"), delay)).alias("own_minutes"),
        F.count_if(~F.col("begins")).alias("passed_legs"), passed.alias("passed_minutes"))
    return roots.withColumn("rank", F.rank().over(Window.orderBy(F.desc("passed_minutes"))))


def delay_edges(flights: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(nodes, edges): every airport id seen as origin or destination, and
    route edges u -> v weighted by total arrival delay (zero-weight edges
    dropped), with each edge's share p = w / W(u) of u's outgoing weight."""
    nodes = (flights.select(F.explode(F.array("OriginAirportID", "DestAirportID")).alias("node"))
                    .filter(F.col("node").isNotNull()).dropDuplicates())
    w = (flights.filter(F.col("OriginAirportID").isNotNull() & F.col("DestAirportID").isNotNull())
                .groupBy(F.col("OriginAirportID").alias("src"), F.col("DestAirportID").alias("dst"))
                .agg(F.sum("ArrDelayMinutes").alias("w"))
                .filter(F.col("w") > 0))
    out = Window.partitionBy("src")
    edges = w.select("src", "dst", (F.col("w") / F.sum("w").over(out)).alias("p"))
    return nodes, edges


def propagation_weighted_rank(spark: SparkSession, flights: DataFrame, rounds: int = 30,
                              damping: float = 0.85, checkpoint_every: int = 5) -> DataFrame:
    """Delay-weighted link ranking (PageRank over arrival-delay weights).

    r starts at 1/N; each round r'(v) = (1-d)/N + d * (sum_u r(u) p(u,v) + D/N)
    with D the rank held by nodes without outgoing edges. A round reads the
    previous ranks once: joined with the edge table (broadcast when Spark's
    size estimate allows; it has one row per route), each node sends
    r(u) p(u,v) along its edges, or its whole rank to a null target when it
    has none, plus a zero to itself so every node keeps a row. One aggregate
    per target sums what arrives, and D is read back from the null row by a
    window over that per-airport table: two exchanges per round. The lineage
    is cut with a reliable checkpoint every few rounds.
    """
    nodes, edges = delay_edges(flights)
    checkpoint_root(spark)
    nodes = nodes.checkpoint()
    edges = edges.checkpoint()
    n = nodes.count()
    ranks = nodes.select("node", F.lit(1.0 / n).alias("r"))
    everyone = Window.partitionBy()
    for i in range(1, rounds + 1):
        sent = ranks.join(edges, ranks.node == edges.src, "left").select(
            F.explode(F.array(
                F.struct(F.col("dst").alias("dst"),
                         F.when(F.col("src").isNull(), F.col("r"))
                          .otherwise(F.col("r") * F.col("p")).alias("share")),
                F.struct(F.col("node").alias("dst"), F.lit(0.0).alias("share")))).alias("s"))
        received = sent.groupBy(F.col("s.dst").alias("node")).agg(F.sum("s.share").alias("inflow"))
        d_mass = F.max(F.when(F.col("node").isNull(), F.col("inflow"))).over(everyone)
        ranks = (received.withColumn("_d", F.coalesce(d_mass, F.lit(0.0)))
                         .filter(F.col("node").isNotNull())
                         .select("node",
                                 (F.lit((1.0 - damping) / n)
                                  + F.lit(damping) * (F.col("inflow")
                                                      + F.col("_d") / F.lit(float(n)))).alias("r")))
        if i % checkpoint_every == 0 or i == rounds:
            ranks = ranks.checkpoint()
    position = F.rank().over(Window.orderBy(F.desc("score")))
    scored = ranks.select(F.col("node").alias("airport_id"), F.col("r").alias("score"))
    return scored.select("airport_id", "score", position.cast("int").alias("position"))


AIRCRAFT_ROTATION_DELAYS_SQL = """
WITH d AS (SELECT DISTINCT * FROM flights
           WHERE Tail_Number IS NOT NULL AND FlightDate IS NOT NULL AND CRSDepTime IS NOT NULL
             AND OriginAirportID IS NOT NULL AND Cancelled = 0),
l AS (SELECT OriginAirportID, DepDelayMinutes,
             lag(ArrDelayMinutes) OVER w AS inbound_arr, row_number() OVER w AS rn
      FROM d WINDOW w AS (PARTITION BY Tail_Number, FlightDate ORDER BY CRSDepTime NULLS FIRST,
                          OriginAirportID NULLS FIRST, DestAirportID NULLS FIRST, LoadedAt NULLS FIRST,
                          SourceFile NULLS FIRST, DepDelayMinutes NULLS FIRST,
                          ArrDelayMinutes NULLS FIRST))
SELECT OriginAirportID AS origin_id, count(*) AS legs_with_inbound,
       count(*) FILTER (WHERE inbound_arr >= 15) AS late_inbound,
       count(*) FILTER (WHERE inbound_arr >= 15 AND DepDelayMinutes >= 15) AS late_both,
       CASE WHEN count(*) FILTER (WHERE inbound_arr >= 15) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE inbound_arr >= 15 AND DepDelayMinutes >= 15)
                 / count(*) FILTER (WHERE inbound_arr >= 15) END AS propagation_rate
FROM l WHERE rn > 1 AND inbound_arr IS NOT NULL AND DepDelayMinutes IS NOT NULL
GROUP BY 1
"""

DELAY_ROOT_AIRPORTS_SQL = """
WITH v AS (SELECT * FROM flights QUALIFY row_number() OVER (
             PARTITION BY FlightDate, Reporting_Airline, Flight_Number_Reporting_Airline, OriginAirportID
             ORDER BY LoadedAt DESC NULLS LAST, SourceFile DESC NULLS LAST, DepDelayMinutes DESC NULLS LAST,
                      Tail_Number DESC NULLS LAST, CRSDepTime DESC) = 1),
l AS (SELECT *, row_number() OVER w AS leg, count(*) FILTER (DepDelayMinutes <= 0) OVER (w ROWS UNBOUNDED PRECEDING) AS run
      FROM v WHERE Tail_Number IS NOT NULL AND DepDelayMinutes IS NOT NULL
      WINDOW w AS (PARTITION BY Tail_Number, FlightDate
                   ORDER BY CRSDepTime, OriginAirportID, Flight_Number_Reporting_Airline, Reporting_Airline NULLS FIRST)),
c AS (SELECT min_by(OriginAirportID, leg) AS origin_id, min_by(DepDelayMinutes, leg) AS own, sum(DepDelayMinutes) AS total, count(*) AS legs
      FROM l WHERE DepDelayMinutes > 0 GROUP BY Tail_Number, FlightDate, run)
SELECT origin_id, count(*) AS chains, sum(own) AS own_minutes, sum(legs - 1)::BIGINT AS passed_legs, sum(total - own) AS passed_minutes,
       rank() OVER (ORDER BY sum(total - own) DESC)::INT AS rank
FROM c GROUP BY origin_id
"""
