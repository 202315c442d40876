"""Missed connections: how often a delay breaks a change of planes.

Pairs of flights are counted, never listed. Flights are first counted per
airport, date and minute. For an arrival, the departures of one layover band
are those scheduled within 30 minutes; they are found in sorted arrays, and so
are those among them that left before the arrival landed. Work grows with the
flights, not with the pairs at a hub.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.functions.columns import minute_of_day

#: Minutes of a layover band, and the first minute of each.
BAND = 30
BANDS = range(30, 240, BAND)
#: Rows that are counted together; whole days of airports only.
ROWS = 200_000
_PLACE = ["airport_id", "date"]


def _before(keys: np.ndarray, weights: np.ndarray, asked: np.ndarray) -> np.ndarray:
    """Summed weights of keys below each asked value."""
    order = np.argsort(keys, kind="stable")
    return np.append(0, np.cumsum(weights[order]))[np.searchsorted(keys[order], asked)]


def count_connections(group: np.ndarray, outbound: np.ndarray, minute: np.ndarray, actual: np.ndarray,
                      n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Connections and missed ones for each inbound row and layover band.

    Rows of one ``group`` meet: ``n`` flights scheduled at ``minute`` that
    really landed or left at ``actual``."""
    group = np.unique(group, return_inverse=True)[1]
    time = np.unique(actual, return_inverse=True)[1]
    day, times = 2 * 1441, int(time.max()) + 1
    at, arrivals = group * day + minute, ~outbound
    opens = at[arrivals, None] + np.array(BANDS)
    leaves, weight = at[outbound], n[outbound]
    total = _before(leaves, weight, opens + BAND) - _before(leaves, weight, opens)
    # A departure belongs to the bands that open up to 29 minutes before it.
    start = leaves[:, None] - np.arange(BAND)
    gone = (start * times + time[outbound][:, None]).ravel()
    asked = opens * times
    missed = _before(gone, np.repeat(weight, BAND), np.stack([asked + time[arrivals][:, None], asked]))
    return total * n[arrivals][:, None], (missed[0] - missed[1]) * n[arrivals][:, None]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums per airport and band over whole days of airports."""
    def counts(table: pa.Table) -> pa.RecordBatch:
        airport, date, outbound, minute, actual, other, n = (c.to_numpy() for c in table.columns)
        place = np.unique(np.stack([airport, date]), axis=1, return_inverse=True)[1].ravel()
        route = np.unique(np.stack([place, other]), axis=1, return_inverse=True)[1].ravel()
        outbound = outbound.astype(bool)
        # Going back to where one came from is no connection.
        found = [(a - b) for a, b in zip(*(count_connections(group, outbound, minute, actual, n) for group in (place, route)))]
        airports, row = np.unique(airport[~outbound], return_inverse=True)
        sums = np.zeros((2, len(airports), len(BANDS)), np.int64)
        for total, each in zip(sums, found):
            np.add.at(total, row, each)
        return pa.record_batch([np.repeat(airports, len(BANDS)), np.tile(np.array(BANDS, np.int32), len(airports)), *(s.ravel() for s in sums)],
                               ["airport_id", "layover_from", "connections", "missed"])

    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        held = pa.concat_tables([held, table]) if held else table
        if len(held) >= ROWS:
            airport, date = (held[k].to_numpy() for k in range(2))
            last = int(np.flatnonzero((airport != airport[-1]) | (date != date[-1]))[-1]) + 1 if (airport[0], date[0]) != (airport[-1], date[-1]) else 0
            if last:
                yield counts(held.slice(0, last))
                held = held.slice(last)
    if held:
        yield counts(held)


def missed_connection_risk(flights: DataFrame) -> DataFrame:
    """Per airport and half hour of scheduled layover (30 to 239 minutes): how
    many connections there are and how many delays break.

    A connection is any flight that lands on the day it left and any later
    flight of that date from the same airport to another place than the first
    came from. It is missed when the first lands after the second has left."""
    def side(here: str, there: str, minute: Column, delay: str, outbound: bool) -> DataFrame:
        return flights.select(F.col(here).alias("airport_id"), F.datediff("FlightDate", F.lit("1970-01-01")).alias("date"),
                              F.lit(int(outbound)).alias("outbound"), minute.alias("minute"), (minute + F.col(delay)).alias("actual"),
                              F.coalesce(there, F.lit(-1)).alias("other")).na.drop()

    leaves, lands = minute_of_day("CRSDepTime"), minute_of_day("CRSArrTime")
    events = (side("OriginAirportID", "DestAirportID", leaves, "DepDelay", True)
              .union(side("DestAirportID", "OriginAirportID", F.when(lands > leaves, lands), "ArrDelay", False))
              .groupBy(*_PLACE, "outbound", "minute", "actual", "other").agg(F.count("*").alias("n")))
    counted = (events.repartition(*_PLACE).sortWithinPartitions(*_PLACE)
               .mapInArrow(_count, "airport_id bigint, layover_from int, connections bigint, missed bigint"))
    return (counted.groupBy("airport_id", "layover_from").agg(F.sum("connections").alias("connections"), F.sum("missed").alias("missed"))
            .where("connections > 0").withColumn("missed_share", F.col("missed") / F.col("connections")))


MISSED_CONNECTION_RISK_SQL = """
WITH f AS (SELECT *, CRSDepTime[1:2]::INT * 60 + CRSDepTime[3:4]::INT AS leaves,
                  CRSArrTime[1:2]::INT * 60 + CRSArrTime[3:4]::INT AS lands FROM flights),
pairs AS (
  SELECT i.DestAirportID AS airport_id, o.leaves - i.lands AS layover, i.lands + i.ArrDelay > o.leaves + o.DepDelay AS missed
  FROM f AS i JOIN f AS o ON o.OriginAirportID = i.DestAirportID AND o.FlightDate = i.FlightDate
    AND o.DestAirportID <> i.OriginAirportID AND o.leaves - i.lands BETWEEN 30 AND 239
  WHERE i.lands > i.leaves AND i.ArrDelay IS NOT NULL AND o.DepDelay IS NOT NULL)
SELECT airport_id, (layover // 30 * 30)::INT AS layover_from, count(*) AS connections, count_if(missed) AS missed,
       count_if(missed) / count(*) AS missed_share
FROM pairs GROUP BY ALL
"""
