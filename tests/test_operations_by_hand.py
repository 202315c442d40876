"""Operations on a few made-up flights, against answers written out by hand."""

from __future__ import annotations

from tarmac.plans import operations
from tests.conftest import flight_rows


def result(df):
    return sorted(map(tuple, df.collect()))


def test_cancellation_rates_count_cancelled_flights_without_a_code(spark):
    flight = lambda carrier, year, cancelled, code=None: {
        "Reporting_Airline": carrier, "Year": year, "Cancelled": cancelled, "CancellationCode": code}
    flights = flight_rows(spark, [
        flight("AA", 2018, 1.0, "A"), flight("AA", 2018, 1.0, "A"), flight("AA", 2018, 1.0),
        flight("AA", 2018, 0.0, "B"), flight("AA", 2018, None), flight("AA", 2018, 0.0),
        flight("AA", 2018, 1.0, "C"), flight("AA", 2018, 0.0),
        flight("AA", 2019, 0.0), flight(None, 2018, 1.0, "A"), flight("AA", None, 1.0, "A")])
    assert result(operations.cancellation_rates(flights)) == [
        ("AA", 2018, "A", 2, 8, 0.25), ("AA", 2018, "C", 1, 8, 0.125), ("AA", 2018, "all", 4, 8, 0.5),
        ("AA", 2019, "all", 0, 1, 0.0)]


def test_best_and_worst_hour_ties_go_to_the_first_block(spark):
    flight = lambda block, delay, origin=1: {"OriginAirportID": origin, "DepTimeBlk": block, "DepDelayMinutes": delay}
    flights = flight_rows(spark, [
        flight("0800-0859", 2.0), flight("0700-0759", 0.0), flight("0700-0759", 4.0),
        flight("1800-1859", 9.0), flight("1700-1759", 9.0), flight("0600-0659", None), flight(None, 0.0),
        flight("0900-0959", 5.0, origin=2)])
    assert result(operations.best_departure_hour_by_airport(flights)) == [
        (1, "0700-0759", 2.0, 2, "1700-1759", 9.0), (2, "0900-0959", 5.0, 1, "0900-0959", 5.0)]


def test_busiest_routes_keep_direction_and_break_ties_by_airport(spark):
    flight = lambda origin, dest, delay=None: {"OriginAirportID": origin, "DestAirportID": dest, "DepDelayMinutes": delay}
    flights = flight_rows(spark, [
        flight(2, 1, 10.0), flight(2, 1), flight(1, 3), flight(1, 2, 4.0), flight(None, 2, 1.0), flight(3, None, 1.0)])
    assert result(operations.busiest_routes(flights)) == [(1, 2, 1, 2, 10.0), (2, 1, 2, 1, 4.0), (3, 1, 3, 1, None)]
    assert [r.rank for r in operations.busiest_routes(flights, k=1).collect()] == [1]


def test_change_is_null_after_a_year_without_flights(spark):
    flight = lambda year, delay: {"OriginAirportID": 1, "Year": year, "DepDelayMinutes": delay, "DepDel15": float(delay >= 15)}
    flights = flight_rows(spark, [flight(2015, 0.0), flight(2015, 20.0), flight(2016, 4.0), flight(2018, 6.0)])
    got = operations.year_over_year_delay_change(flights).select("year", "flights", "mean_delay", "prev_mean_delay", "change")
    assert result(got) == [(2015, 2, 10.0, None, None), (2016, 1, 4.0, 10.0, -6.0), (2018, 1, 6.0, None, None)]
