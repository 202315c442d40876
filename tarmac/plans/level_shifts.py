"""Lasting shifts in an airport's delay level.

Daily means are cut into segments so that the squared distances from the
segments' means, plus a price for each segment, are least. A series has one
value for each date, so its length is bounded by the calendar.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_DATES = 30
PRICE = 3.0


def best_cut(y: np.ndarray, least: int = MIN_DATES, price: float = PRICE) -> list[int]:
    """First places of the segments of least cost; of equal cuts, one with the
    fewest segments. A segment costs ``price`` times the variance of ``y``
    times the logarithm of its length, and has at least ``least`` values."""
    n = len(y)
    if n < 2 * least:
        return [0]
    y = y - y.mean()
    each = price * float(y.var()) * np.log(n)
    sums, squares = np.append(0, np.cumsum(y)), np.append(0, np.cumsum(y * y))
    close = 1e-9 * max(squares[-1], 1e-300)
    cost, parts, came = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.zeros(n + 1, int)
    cost[0] = 0
    for end in range(least, n + 1):
        start = np.arange(end - least + 1)
        total = cost[start] + squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start) + each
        equal = np.flatnonzero(total <= total.min() + close)
        came[end] = at = equal[np.argmin(parts[equal])]
        cost[end], parts[end] = total[at], parts[at] + 1
    starts = [int(came[n])]
    while starts[-1]:
        starts.append(int(came[starts[-1]]))
    return starts[::-1]


def _segments(days: pd.DataFrame) -> pd.DataFrame:
    days = days.sort_values("flight_date", ignore_index=True)
    starts = best_cut(days["y"].to_numpy())
    part = np.searchsorted(starts, np.arange(len(days)), side="right")
    out = days.groupby(part).agg(origin_id=("origin_id", "first"), from_date=("flight_date", "first"), to_date=("flight_date", "last"),
                                 dates=("y", "size"), level=("y", "mean"))
    out["segment"], out["change"] = out.index, out["level"].diff()
    return out[["origin_id", "segment", "from_date", "to_date", "dates", "level", "change"]]


def delay_level_shifts(flights: DataFrame) -> DataFrame:
    """Periods of steady delay per origin airport: first and last date, number
    of dates, mean of the daily mean delays and its change from the period
    before."""
    days = (flights.filter("DepDelayMinutes IS NOT NULL").groupBy(F.col("OriginAirportID").alias("origin_id"), F.col("FlightDate").alias("flight_date"))
            .agg(F.avg("DepDelayMinutes").alias("y")))
    return days.groupBy("origin_id").applyInPandas(
        _segments, "origin_id bigint, segment int, from_date date, to_date date, dates bigint, level double, change double")
