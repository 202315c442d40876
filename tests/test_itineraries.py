"""Journeys over several flights and runs of late departures, against brute
force over all flights and answers written out by hand."""

from __future__ import annotations

import random

from tarmac.plans import itineraries, network
from tests.conftest import flight_rows


def clock(minute: int) -> str:
    return f"{minute // 60:02d}{minute % 60:02d}"


def timetable(n: int) -> list[dict]:
    """Flights between six airports on two days; a third of them use airport 1."""
    chooser, rows = random.Random(n), []
    for _ in range(n):
        leaves, (a, b) = chooser.randrange(0, 1440, 5), chooser.sample([1, 1, 2, 3, 4, 5, 6], 2)
        rows.append({"FlightDate": chooser.choice(["2018-03-01", "2018-03-02"]), "OriginAirportID": a, "DestAirportID": b,
                     "CRSDepTime": clock(leaves), "CRSArrTime": chooser.choice([None, "2400"] + 8 * [clock((leaves + chooser.randint(40, 400)) % 1440)]),
                     "DepDelay": chooser.choice([None, -5.0, 0.0, 40.0]), "ArrDelay": chooser.choice([None, -10.0, 0.0, 35.0, 300.0])})
    return rows


def earliest(rows: list[dict], actual: bool) -> dict[tuple, float]:
    """Earliest landing by (date, origin, dest) among all journeys, each tried."""
    minute, flights = lambda t: int(t[:2]) * 60 + int(t[2:]), []
    for r in rows:
        if r["CRSArrTime"] and not (actual and None in (r["DepDelay"], r["ArrDelay"])):
            leaves, lands = minute(r["CRSDepTime"]), minute(r["CRSArrTime"])
            lands += 1440 * (lands < leaves)
            flights.append((r["FlightDate"], r["OriginAirportID"], r["DestAirportID"],
                            leaves + (r["DepDelay"] if actual else 0), lands + (r["ArrDelay"] if actual else 0)))
    found, journeys = {}, [(f[0], f[1], f[2], f[4]) for f in flights]
    for _ in range(3):
        for date, origin, dest, lands in journeys:
            if origin != dest:
                found[date, origin, dest] = min(lands, found.get((date, origin, dest), lands))
        journeys = [(date, origin, f[2], f[4]) for date, origin, at, lands in journeys
                    for f in flights if f[0] == date and f[1] == at and f[3] >= lands + 30]
    return found


def test_earliest_arrivals_equal_all_journeys(spark):
    for n in (25, 120):
        rows = timetable(n)
        got = {(r.timetable, str(r.date), r.origin, r.dest): r.lands for r in itineraries.earliest_arrivals(flight_rows(spark, rows)).collect()}
        want = {(name, *key): lands for name in ("planned", "actual") for key, lands in earliest(rows, name == "actual").items()}
        assert got == want


def test_lost_minutes_and_stranded_days(spark):
    flight = {"FlightDate": "2018-03-01", "DepDelay": 0.0, "ArrDelay": 0.0}
    first = flight | {"OriginAirportID": 1, "DestAirportID": 2, "CRSDepTime": "0800", "CRSArrTime": "0900"}
    onward = flight | {"OriginAirportID": 2, "DestAirportID": 3}
    rows = [first | {"ArrDelay": 1.0}, onward | {"CRSDepTime": "0930", "CRSArrTime": "1000"}, onward | {"CRSDepTime": "1100", "CRSArrTime": "1130"}]
    rows += [r | {"FlightDate": "2018-03-02"} for r in rows[:2]]
    found = {(r.origin_id, r.dest_id): r[2:] for r in itineraries.earliest_arrival_by_route(flight_rows(spark, rows * 2)).collect()}
    assert found == {(1, 2): (2, 540, 0, 1.0), (2, 3): (2, 600, 0, 0.0), (1, 3): (2, 600, 1, 90.0)}
    assert itineraries.earliest_arrival_by_route(flight_rows(spark, [])).collect() == []


def test_delay_is_traced_to_its_root(spark):
    day = [(1, "0600", 0.0), (2, "0800", 20.0), (3, "1000", 30.0), (4, "1200", 5.0), (5, "1400", 0.0), (3, "1600", 10.0)]
    rows = [{"FlightDate": "2018-03-01", "Reporting_Airline": "AA", "Flight_Number_Reporting_Airline": k, "OriginAirportID": at,
             "CRSDepTime": time, "DepDelayMinutes": delay, "Tail_Number": "N1", "SourceFile": "b"} for k, (at, time, delay) in enumerate(day)]
    older = [r | {"SourceFile": "a", "DepDelayMinutes": 99.0} for r in rows]
    unknown = [r | {"Tail_Number": None, "FlightDate": "2018-03-02"} for r in rows]
    found = {r.origin_id: r[1:] for r in network.delay_root_airports(flight_rows(spark, rows * 2 + older + unknown)).collect()}
    assert found == {2: (1, 20.0, 2, 35.0, 1), 3: (1, 10.0, 0, 0.0, 2)}


def test_journeys_shuffle_flights_once(spark):
    found = itineraries.earliest_arrival_by_route(flight_rows(spark, timetable(5)))
    plan = found._jdf.queryExecution().executedPlan().toString()
    # By date, and the sums of each pair of airports.
    assert plan.count("Exchange hashpartitioning") == 2
