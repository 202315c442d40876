"""How early one airport can be reached from another, by plan and in fact.

A search over each day's timetable, for all pairs of airports at once. What is
kept of the flights so far is the earliest landing at each airport; one more
flight is then added to all journeys together. Each route is looked up once for
all origins, so work grows with days, routes and origins, not with pairs of
flights.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions.columns import minute_of_day

#: Minutes needed to change planes.
CHANGE = 30
TIMETABLES = ("planned", "actual")


def _timetables(flights: DataFrame) -> DataFrame:
    """(date, origin, dest, leaves_planned, lands_planned, leaves_actual,
    lands_actual) in minutes of the date: the schedule, and the same with the
    delays added."""
    leaves, lands = minute_of_day("CRSDepTime"), minute_of_day("CRSArrTime")
    lands = lands + F.when(lands < leaves, 1440).otherwise(0)
    return (flights.where(F.col("CRSArrTime").isNotNull() & F.col("OriginAirportID").isNotNull() & F.col("DestAirportID").isNotNull())
            .select(F.col("FlightDate").alias("date"), F.col("OriginAirportID").alias("origin"), F.col("DestAirportID").alias("dest"),
                    leaves.cast("double").alias("leaves_planned"), lands.cast("double").alias("lands_planned"),
                    (leaves + F.col("DepDelay")).alias("leaves_actual"), (lands + F.col("ArrDelay")).alias("lands_actual")))


def _search(origin: np.ndarray, dest: np.ndarray, leaves: np.ndarray, lands: np.ndarray, airports: int, most_flights: int) -> np.ndarray:
    """Earliest landing at each airport (row) from each origin (column) by up
    to ``most_flights`` flights; infinite where there is no journey."""
    order = np.lexsort((leaves, dest, origin))
    origin, dest, leaves, lands = origin[order], dest[order], leaves[order], lands[order]
    begins = np.flatnonzero(np.append(True, (origin[1:] != origin[:-1]) | (dest[1:] != dest[:-1]))[:len(order)])
    routes = []
    for start, end in zip(begins, np.append(begins[1:], len(order))):
        # Earliest landing of this and all later flights; none after the last.
        landing = np.append(np.minimum.accumulate(lands[start:end][::-1])[::-1], np.inf)
        routes.append((origin[start], dest[start], leaves[start:end], landing))
    reached = np.full((airports, airports), np.inf)
    for a, b, _, landing in routes:
        reached[b, a] = landing[0]
    for _ in range(most_flights - 1):
        ready, reached = reached + CHANGE, reached.copy()
        for a, b, off, landing in routes:
            np.minimum(reached[b], landing[off.searchsorted(ready[a])], out=reached[b])
    return reached


def _journeys(flights: DataFrame, most_flights: int) -> DataFrame:
    """(date, origin, dest, planned, actual): the earliest landing by either
    timetable, null where it has no journey."""
    legs = _timetables(flights)
    kind = legs.schema["origin"].dataType.simpleString()

    def day(legs: pa.Table) -> pa.Table:
        column = lambda name: legs.column(name).to_numpy()  # Null times are NaN.
        airports, index = np.unique(np.concatenate([column("origin"), column("dest")]), return_inverse=True)
        origin, dest = index[:legs.num_rows], index[legs.num_rows:]
        found = []
        for name in TIMETABLES:
            leaves, lands = column(f"leaves_{name}"), column(f"lands_{name}")
            known = ~np.isnan(leaves + lands)
            found.append(_search(origin[known], dest[known], leaves[known], lands[known], len(airports), most_flights))
        at, start = np.nonzero(np.isfinite(np.minimum(*found)) & ~np.eye(len(airports), dtype=bool))
        lands = [pa.array(x[at, start], mask=np.isinf(x[at, start])) for x in found]
        date = pa.repeat(legs.column("date")[0], len(at))
        return pa.table([date, pa.array(airports[start]), pa.array(airports[at]), *lands], ["date", "origin", "dest", *TIMETABLES])

    return legs.groupBy("date").applyInArrow(day, f"date date, origin {kind}, dest {kind}, planned double, actual double")


def earliest_arrivals(flights: DataFrame, most_flights: int = 3) -> DataFrame:
    """(timetable, date, origin, dest, lands): the earliest landing of any
    journey of up to ``most_flights`` flights of one date, in minutes of it."""
    entries = F.array(*(F.struct(F.lit(name).alias("timetable"), F.col(name).alias("lands")) for name in TIMETABLES))
    return (_journeys(flights, most_flights).select("date", "origin", "dest", F.inline(entries)).where("lands IS NOT NULL")
            .select("timetable", "date", "origin", "dest", "lands"))


def earliest_arrival_by_route(flights: DataFrame) -> DataFrame:
    """Per pair of airports: dates on which the second can be reached from the
    first with up to two changes, the earliest planned arrival of any date,
    dates on which delays left no such journey, and the mean minutes by which
    the earliest arrival was later than planned on the others."""
    days = _journeys(flights, most_flights=3).where("planned IS NOT NULL")
    return days.groupBy(F.col("origin").alias("origin_id"), F.col("dest").alias("dest_id")).agg(
        F.count("*").alias("days"), F.min("planned").cast("int").alias("earliest_arrival"),
        F.count_if(F.col("actual").isNull()).alias("stranded_days"), F.avg(F.col("actual") - F.col("planned")).alias("mean_lost"))


EARLIEST_ARRIVAL_BY_ROUTE_SQL = """
WITH m AS (SELECT DISTINCT FlightDate AS d, OriginAirportID AS o, DestAirportID AS a, DepDelay, ArrDelay,
                  CRSDepTime[1:2]::INT * 60 + CRSDepTime[3:4]::INT AS leaves, CRSArrTime[1:2]::INT * 60 + CRSArrTime[3:4]::INT AS lands
           FROM flights WHERE CRSArrTime IS NOT NULL),
p AS (SELECT d, o, a, DepDelay, ArrDelay, leaves, lands + CASE WHEN lands < leaves THEN 1440 ELSE 0 END AS lands FROM m),
f AS (SELECT 'planned' AS t, d, o, a, leaves::DOUBLE AS leaves, lands::DOUBLE AS lands FROM p UNION ALL
      SELECT 'actual', d, o, a, leaves + DepDelay, lands + ArrDelay FROM p WHERE DepDelay IS NOT NULL AND ArrDelay IS NOT NULL),
j AS (SELECT t, d, o, a, lands FROM f UNION ALL
      SELECT x.t, x.d, x.o, y.a, y.lands FROM f x JOIN f y ON x.t = y.t AND x.d = y.d AND x.a = y.o AND y.leaves >= x.lands + 30 UNION ALL
      SELECT x.t, x.d, x.o, z.a, z.lands FROM f x JOIN f y ON x.t = y.t AND x.d = y.d AND x.a = y.o AND y.leaves >= x.lands + 30
      JOIN f z ON y.t = z.t AND y.d = z.d AND y.a = z.o AND z.leaves >= y.lands + 30),
e AS (SELECT d, o, a, min(lands) FILTER (t = 'planned') AS planned, min(lands) FILTER (t = 'actual') AS actual
      FROM j WHERE o <> a GROUP BY ALL)
SELECT o AS origin_id, a AS dest_id, count(*) AS days, min(planned)::INT AS earliest_arrival,
       count(*) FILTER (actual IS NULL) AS stranded_days, avg(actual - planned) AS mean_lost
FROM e WHERE planned IS NOT NULL GROUP BY ALL
"""
