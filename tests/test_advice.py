"""Connections, airport states, level shifts and estimates for a later year,
against brute force, planted answers and held-out flights."""

from __future__ import annotations

import datetime as dt
import itertools
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.plans import airport_state, connections, guidance, level_shifts
from tests.conftest import flight_rows

GROUP = ["origin_id", "month", "dep_time_blk"]


def clock(minute: int) -> str:
    return f"{minute // 60:02d}{minute % 60:02d}"


def busy_hub(n: int) -> list[dict]:
    """Flights through one airport on two days, many at the same minutes."""
    chooser, rows = random.Random(n), []
    for _ in range(n):
        out = chooser.random() < 0.5
        leaves, other = chooser.randrange(0, 1300, 5), chooser.randint(2, 5)
        rows.append({"FlightDate": chooser.choice(["2018-03-01", "2018-03-02"]), "OriginAirportID": 1 if out else other,
                     "DestAirportID": other if out else 1, "CRSDepTime": clock(leaves),
                     "CRSArrTime": chooser.choice([None, "2400", clock((leaves + 90) % 1440)]),
                     "DepDelay": chooser.choice([None, -5.0, 0.0, 40.0]), "ArrDelay": chooser.choice([None, -10.0, 0.0, 35.0, 200.0])})
    return rows


@pytest.mark.parametrize("rows_at_once", [200_000, 50])
def test_connections_equal_all_pairs(spark, monkeypatch, rows_at_once):
    monkeypatch.setattr(connections, "ROWS", rows_at_once)
    rows = busy_hub(500)
    minute = lambda t: int(t[:2]) * 60 + int(t[2:])
    want = {}
    for a, b in itertools.product(rows, rows):
        if (a["CRSArrTime"] and a["ArrDelay"] is not None and b["DepDelay"] is not None and minute(a["CRSArrTime"]) > minute(a["CRSDepTime"])
                and a["FlightDate"] == b["FlightDate"] and a["DestAirportID"] == b["OriginAirportID"] and b["DestAirportID"] != a["OriginAirportID"]):
            lands, leaves = minute(a["CRSArrTime"]), minute(b["CRSDepTime"])
            if 30 <= leaves - lands <= 239:
                found = want.setdefault((a["DestAirportID"], (leaves - lands) // 30 * 30), [0, 0])
                found[0] += 1
                found[1] += lands + a["ArrDelay"] > leaves + b["DepDelay"]
    got = {(r.airport_id, r.layover_from): [r.connections, r.missed] for r in connections.missed_connection_risk(flight_rows(spark, rows)).collect()}
    assert got == want and sum(x[1] for x in want.values()) > 100
    assert connections.missed_connection_risk(flight_rows(spark, [])).collect() == []


def test_later_landings_change_no_state(spark):
    rows = [r | {"DepDelayMinutes": 0.0} for r in busy_hub(200)]
    until = "2018-03-01"
    later = [r | {"ArrDelay": 77.0} if r["FlightDate"] > until else r for r in rows]
    states = [sorted(map(tuple, airport_state.delay_state_at_departure(flight_rows(spark, x)).filter(F.col("flight_date") <= until).collect()))
              for x in (rows, later)]
    assert states[0] == states[1] and any(r[5] is not None for r in states[0])


def cut_cost(y: np.ndarray, starts: tuple[int, ...], price: float) -> float:
    return sum(((part - part.mean()) ** 2).sum() + price * y.var() * np.log(len(y)) for part in np.split(y, starts))


def test_cut_of_least_cost():
    chooser = np.random.default_rng(3)
    for _ in range(40):
        y = np.round(chooser.normal(0, 2, 14) + np.repeat(chooser.normal(0, 4, 2), 7), 1)
        cuts = [c for k in range(4) for c in itertools.combinations(range(3, 12), k) if all(b - a >= 3 for a, b in zip(c, c[1:]))]
        found = level_shifts.best_cut(y, least=3, price=1.0)
        assert found[0] == 0 and np.isclose(cut_cost(y, tuple(found[1:]), 1.0), min(cut_cost(y, c, 1.0) for c in cuts))
    assert level_shifts.best_cut(np.full(500, 7.25)) == [0]


def test_planted_shifts_are_found(spark):
    chooser, rows = random.Random(1), []
    for day in range(300):
        level = 10 + 20 * (100 <= day < 200)
        rows += [{"FlightDate": str(dt.date(2018, 1, 1) + dt.timedelta(day)), "OriginAirportID": 1, "DepDelayMinutes": float(level + chooser.randint(-8, 8))}
                 for _ in range(5)]
    found = level_shifts.delay_level_shifts(flight_rows(spark, rows)).orderBy("segment").collect()
    begins = [(r.from_date - dt.date(2018, 1, 1)).days for r in found]
    assert len(found) == 3 and abs(begins[1] - 100) <= 3 and abs(begins[2] - 200) <= 3
    assert found[0].change is None and abs(found[1].change - 20) < 2 and abs(found[2].change + 20) < 2


@pytest.fixture(scope="module")
def flights(spark, data_dir):
    return spark.read.parquet(os.path.join(data_dir, "sf0.1", "flights.parquet"))


def held_out(flights):
    return flights.filter("FlightDate >= '2019-01-01' AND DepDelayMinutes IS NOT NULL").select(
        F.col("OriginAirportID").alias("origin_id"), F.month("FlightDate").alias("month"), F.col("DepTimeBlk").alias("dep_time_blk"), "DepDelayMinutes")


def test_pooled_means_beat_own_means(flights):
    groups = guidance.reliable_best_time_to_fly(flights).cache()
    far = (F.col("expected_delay") - F.col("own_mean")) / (F.col("airport_mean") - F.col("own_mean"))
    shares = {r.flights: r.share for r in groups.filter("abs(airport_mean - own_mean) > 1").select("flights", far.alias("share")).collect()}
    ordered = [shares[n] for n in sorted(shares)]
    assert all(0 <= b <= a + 1e-9 < 1 for a, b in zip(ordered, ordered[1:]))
    error = lambda c: F.avg((F.col("DepDelayMinutes") - F.col(c)) ** 2)
    pooled, own = held_out(flights).join(groups, GROUP).agg(error("expected_delay"), error("own_mean")).first()
    assert pooled < own
    assert groups.filter("best").count() == groups.select("origin_id", "month").distinct().count()


def test_allowance_holds_in_a_later_year(flights):
    allowed = guidance.delay_allowance_forecast(flights).cache()
    kept, = held_out(flights).join(allowed, GROUP).agg(F.avg((F.col("DepDelayMinutes") <= F.col("allowance")).cast("int"))).first()
    assert 0.88 <= kept <= 0.93
    changed = flights.withColumn("DepDelayMinutes", F.when(F.year("FlightDate") == 2019, F.col("DepDelayMinutes") + 500).otherwise(F.col("DepDelayMinutes")))
    assert guidance.delay_allowance_forecast(changed).exceptAll(allowed).count() == 0
