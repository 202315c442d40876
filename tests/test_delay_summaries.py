"""Quantiles from stored summaries against all sorted delays."""

from __future__ import annotations

import bisect
import os
from collections import defaultdict

from tarmac import jobs
from tarmac.plans.delay_summaries import QUANTILES, period_quantiles, trailing_quantiles


def within_one_percent(value: float, ordered: list[float], p: float) -> bool:
    exact, allowed = int(len(ordered) * p), max(1, 0.01 * len(ordered))
    first, last = bisect.bisect_left(ordered, value), bisect.bisect_right(ordered, value) - 1
    return first <= last and first - allowed <= exact <= last + allowed


def test_any_period_is_answered_from_summaries(spark, data_dir, tmp_dir):
    flights = os.path.join(data_dir, "sf0.1", "flights.parquet")
    jobs.main(["delay-summaries", flights, f"{tmp_dir}/summaries"])
    summaries = spark.read.parquet(f"{tmp_dir}/summaries")
    delays = defaultdict(list)
    for origin, day, delay in (spark.read.parquet(flights).filter("DepDelayMinutes IS NOT NULL")
                               .select("OriginAirportID", "FlightDate", "DepDelayMinutes").collect()):
        delays[origin, day.year * 12 + day.month].append(delay)
    rows = trailing_quantiles(summaries).collect()
    assert {(r.origin_id, r.month.year * 12 + r.month.month) for r in rows} == delays.keys()
    for r in rows:
        last = r.month.year * 12 + r.month.month
        ordered = sorted(x for m in range(last - 11, last + 1) for x in delays.get((r.origin_id, m), []))
        assert r.n == len(ordered) and all(within_one_percent(r[name], ordered, p) for name, p in QUANTILES.items())
    found, = period_quantiles(summaries, "2012-03-01", "2014-07-01", 11292).collect()
    ordered = sorted(x for m in range(2012 * 12 + 3, 2014 * 12 + 8) for x in delays.get((11292, m), []))
    assert found.n == len(ordered) and all(within_one_percent(found[name], ordered, p) for name, p in QUANTILES.items())
