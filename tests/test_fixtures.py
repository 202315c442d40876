"""Hand-sized fixtures for the rules that decide correctness: unweighted
daily means, zero-based rank quartiles, zero rows for emptied groups, top-k
ties and inner lookup matches, and the trend model's descent."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tarmac.plans import boxplots, forecasts, profile
from tests.conftest import flight_rows


def _profile_flights(spark):
    # Made-up flights for the test.
    rows = []

    def add(date, pairs):
        for dep, arr in pairs:
            rows.append({"OriginAirportID": 11292, "DestAirportID": 13930, "FlightDate": date,
                         "DepDelayMinutes": dep, "ArrDelayMinutes": arr,
                         "DepDel15": None if dep is None else float(dep >= 15)})
    add("2016-03-10", [(0.0, 0.0), (0.0, 0.0)])
    add("2017-03-10", [(10.0, 5.0), (30.0, 25.0), (0.0, 0.0), (None, None), (500.0, None)])
    add("2018-03-10", [(60.0, 70.0)])
    add("2016-02-29", [(5.0, 0.0)])
    add("2018-07-04", [(1.0, 0.0)] + [(0.0, 0.0)] * 7)
    return flight_rows(spark, rows)


def test_profile_means_are_unweighted_daily_means(spark):
    got = {r.month_day: r for r in profile.seasonal_delay_profile(_profile_flights(spark)).collect()}
    assert set(got) == {"02-29", "03-10", "07-04"}
    r = got["03-10"]
    assert (r.delay_minutes, r.flights, r.delayed_flights, r.n_days) == (100.0, 6, 3, 3)
    assert r.mean_delay == pytest.approx((0 + 40 / 3 + 60) / 3)
    assert r.mean_delay_when_late == pytest.approx((0 + 20 + 60) / 3)
    assert r.pct_delayed == pytest.approx(50.0)


def test_profile_report_lines(spark):
    lines = profile.delay_profile_report(_profile_flights(spark)).orderBy("line_no").collect()
    assert [r.line_no for r in lines] == [1, 2, 3]
    assert lines[0].line == "((11292,02-29),List(5.00, 1.00, 1.00, 5.00, 5.00, 1.00, 100.00))"
    assert lines[1].line == "((11292,03-10),List(100.00, 6.00, 3.00, 24.44, 26.67, 3.00, 50.00))"
    # 1/8 = 0.125 rounds half up to 0.13
    assert lines[2].line == "((11292,07-04),List(1.00, 8.00, 1.00, 0.13, 1.00, 1.00, 12.50))"


def test_report_orders_origin_ids_as_text(spark):
    rows = [{"OriginAirportID": o, "DestAirportID": 1, "FlightDate": "2018-01-01",
             "DepDelayMinutes": 1.0, "ArrDelayMinutes": 1.0, "DepDel15": 0.0}
            for o in (9, 10, 100)]
    lines = profile.delay_profile_report(flight_rows(spark, rows)).orderBy("line_no").collect()
    assert [l.line.split(",")[0] for l in lines] == ["((10", "((100", "((9"]


BOX_CASES = [
    ([10, 20, 30, 40], (10, 40, 30, 20, 40, 25, 4, 70, []), (10, 40, 30, 20, 40, 25, 4, 70, [])),
    ([7], (7, 7, 7, 7, 7, 7, 1, 7, []), (7, 7, 7, 7, 7, 7, 1, 7, [])),
    ([0, 0, 0], (0, 0, 0, 0, 0, 0, 3, 0, []), (0, 0, 0, 0, 0, 0, 0, 0, [])),
    ([0, 0, 0, 0, 0, 0, 5, 100], (0, 100, 0, 0, 5, 13.125, 8, 12.5, [100]),
     (5, 100, 100, 5, 100, 52.5, 2, 242.5, [])),
    ([0, 0, 0, 0, 0, 0, 0, 9, 9], (0, 9, 0, 0, 0, 2, 9, 0, [9, 9]),
     (9, 9, 9, 9, 9, 9, 2, 9, [])),
]


@pytest.mark.parametrize("delayed_only", [False, True])
def test_box_plot_cases(spark, delayed_only):
    rows = [(i, float(v)) for i, (sample, _, _) in enumerate(BOX_CASES) for v in sample]
    df = spark.createDataFrame(rows, "g int, DepDelayMinutes double")
    got = {r.g: r for r in boxplots.box_plot(df, ["g"], delayed_only=delayed_only).collect()}
    for i, (_, all_rows, delayed) in enumerate(BOX_CASES):
        want = delayed if delayed_only else all_rows
        r = got[i]
        assert (r.min_delay, r.max_delay, r.median, r.q1, r.q3) == tuple(float(x) for x in want[:5])
        assert r.mean_delay == pytest.approx(want[5])
        assert (r.n, r.fence, list(r.outliers)) == (want[6], float(want[7]), [float(x) for x in want[8]])


def test_destination_top_k_and_lookup(spark):
    # Made-up flights and airport names for the test.
    delays = {10001: [0, 5, 10, 15], 10002: [0, 0, 0], 10003: [4, 8], 10004: [1, 2],
              10005: [9, None, None, None, None]}
    rows = [{"OriginAirportID": 11292, "FlightDate": "2018-11-20", "DestAirportID": d,
             "DepDelayMinutes": None if v is None else float(v)}
            for d, vs in delays.items() for v in vs]
    flights = flight_rows(spark, rows)
    airports = spark.createDataFrame([(10002, "Twin"), (10003, "Twin"), (10004, "Delta"),
                                      (10005, "Echo")], "airport_id bigint, airport_name string")
    for delayed in (False, True):
        got = boxplots.destination_box_plot(flights, airports, k=3, delayed_only=delayed).collect()
        assert sorted(r.dest_id for r in got) == [10002, 10003]
        zero = [r for r in got if r.dest_id == 10002][0]
        assert zero.n == (0 if delayed else 3) and zero.airport_name == "Twin"


def _forecast_flights(spark):
    # Made-up flights for the test.
    pts = [("2009-03-10", "0600", 0.0), ("2012-03-10", "1200", 30.0), ("2015-03-10", "1800", 0.0),
           ("2017-03-10", "0005", 10.0), ("2018-03-10", "2400", 60.0),
           ("2019-03-10", "1200", 999.0), ("2018-03-11", "1200", 0.0)]
    return flight_rows(spark, [{"OriginAirportID": 11292, "FlightDate": d, "DepTime": t,
                                "DepDelayMinutes": y} for d, t, y in pts])


def _descent(points, iterations=100, step=0.001):
    a = sum(x * x for x, _ in points) / len(points)
    b = sum(x * y for x, y in points) / len(points)
    w, t_last = 0.0, 0
    for t in range(1, iterations + 1):
        new = w - (step / math.sqrt(t)) * (a * w - b)
        t_last = t
        done = t > 1 and abs(new - w) < 0.001 * max(abs(new), 1.0)
        w = new
        if done:
            break
    return w, t_last


def test_noon_forecasts(spark):
    flights = _forecast_flights(spark)
    xs = [9.21, 12.42, 15.63, 17.00175, 18.84]
    ys = [0.0, 30.0, 0.0, 10.0, 60.0]
    models = {r.population: r for r in forecasts.seasonal_trend_models(flights).collect()
              if r.month_day == "03-10"}
    w_all, t_all = _descent(list(zip(xs, ys)))
    w_del, t_del = _descent([(x, y) for x, y in zip(xs, ys) if y > 0])
    assert (models["all"].iterations, models["delayed"].iterations) == (t_all, t_del) == (64, 53)
    assert models["all"].weight == pytest.approx(1.435598297, abs=1e-9)
    assert models["all"].forecast == pytest.approx(27.879318932, abs=1e-8)
    assert models["delayed"].weight == pytest.approx(2.043092574, abs=1e-9)
    assert models["delayed"].forecast == pytest.approx(39.676857782, abs=1e-8)
    one = forecasts.noon_forecast(flights, 11292, "03-10", "delayed").collect()
    assert one[0].forecast == pytest.approx(39.676857782, abs=1e-8)
    other = forecasts.seasonal_trend_models(flights).filter(F.col("month_day") == "03-11").collect()
    assert [(r.population, r.forecast) for r in other] == [("all", 0.0)]


def test_descent_matches_mllib_trainer(spark):
    from pyspark.mllib.regression import LabeledPoint, LinearRegressionWithSGD
    import random
    rng = random.Random(7)
    for trial in range(3):
        pts = [(rng.randint(9, 18) + rng.randint(1, 2359) * 3.5 / 10000, float(rng.randint(0, 200)))
               for _ in range(rng.randint(3, 40))]
        rdd = spark.sparkContext.parallelize([LabeledPoint(y, [x]) for x, y in pts], 2)
        model = LinearRegressionWithSGD.train(rdd, iterations=100, step=0.001)
        df = spark.createDataFrame([(1, "01-01", 2018, x, y) for x, y in pts],
                                   "origin_id long, month_day string, year int, x double, y double")
        ours = forecasts.fit_wide(df, ["origin_id", "month_day"]).first().weight_all
        assert ours == pytest.approx(model.weights[0], rel=1e-9, abs=1e-12)
