"""Bounded-memory estimates against exact answers, the sampled profile
against full counts, the link ranking against a dense power iteration, and
the delay model against the per-airport mean baseline."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.plans import approx, model, network
from tests.conftest import flight_rows


@pytest.fixture(scope="module")
def flights(spark, data_dir):
    return spark.read.parquet(os.path.join(data_dir, "sf0.01", "flights.parquet"))


def test_approx_quantiles_within_rank_error(flights):
    got = {r.origin_id: r for r in approx.approx_airport_delay_quantiles(flights).collect()}
    samples = {}
    for r in flights.select("OriginAirportID", "DepDelayMinutes").na.drop().collect():
        samples.setdefault(r[0], []).append(r[1])
    assert set(got) == set(samples)
    for origin, values in samples.items():
        values.sort()
        n = len(values)
        assert got[origin].n == n
        for p, name in ((0.5, "q50"), (0.9, "q90"), (0.99, "q99")):
            rank, slack = math.floor(n * p), max(1, math.floor(0.01 * n))
            allowed = set(values[max(0, rank - slack): rank + slack + 1])
            assert getattr(got[origin], name) in allowed


def test_distinct_tails_within_five_percent(flights):
    got = {(r.origin_id, r.year): r.tails
           for r in approx.approx_distinct_tails_per_airport(flights).collect()}
    exact = {(r[0], r[1]): r[2] for r in flights.groupBy("OriginAirportID", "Year")
             .agg(F.count_distinct("Tail_Number")).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= round(0.05 * v)


def test_frequent_routes(flights):
    counts = {(r[0], r[1]): r[2] for r in flights.groupBy("OriginAirportID", "DestAirportID")
              .count().na.drop().collect()}
    total = sum(counts.values())
    got = {(r.origin_id, r.dest_id): r.flights for r in approx.approx_top_routes(flights).collect()}
    for route, c in counts.items():
        if c >= 0.005 * total:
            assert route in got
        if c < 0.0025 * total:
            assert route not in got
    for route, est in got.items():
        assert abs(est - counts[route]) <= 0.0005 * total


def test_frequent_routes_with_many_counters_evicted(spark):
    # A long tail of single-flight routes forces the summary to evict.
    rows = [{"OriginAirportID": 1, "DestAirportID": 2}] * 300
    rows += [{"OriginAirportID": 10 + i, "DestAirportID": 5000 + i} for i in range(3000)]
    got = approx.approx_top_routes(flight_rows(spark, rows).repartition(3), counters=50).collect()
    assert [(r.origin_id, r.dest_id) for r in got] == [(1, 2)]
    assert abs(got[0].flights - 300) <= 3300 / 51


def test_sampled_profile_for_large_origins(flights):
    got = {r.origin_id: r for r in approx.sampled_delay_profile(flights).collect()}
    exact = flights.select("OriginAirportID", "DepDelayMinutes").na.drop().groupBy("OriginAirportID") \
        .agg(F.count(F.lit(1)).alias("n"), F.avg((F.col("DepDelayMinutes") > 0).cast("double")).alias("p")) \
        .filter("n >= 2000").collect()
    for r in exact:
        assert abs(got[r.OriginAirportID].est_pct_delayed - 100 * r.p) <= 3.5
        assert abs(got[r.OriginAirportID].est_flights - r.n) <= 0.1 * r.n


def test_link_rank_matches_power_iteration(spark):
    # Made-up routes and delays for the test.
    edges = [(1, 2, 10.0), (1, 3, 30.0), (2, 3, 5.0), (3, 1, 7.0), (3, 4, 0.0), (4, 5, None),
             (2, 2, 3.0)]
    rows = [{"OriginAirportID": u, "DestAirportID": v, "ArrDelayMinutes": w} for u, v, w in edges]
    got = {r.airport_id: r for r in network.propagation_weighted_rank(
        spark, flight_rows(spark, rows), rounds=30, checkpoint_every=7).collect()}
    nodes = [1, 2, 3, 4, 5]
    idx = {n: i for i, n in enumerate(nodes)}
    W = np.zeros((5, 5))
    for u, v, w in edges:
        if w:
            W[idx[u], idx[v]] += w
    out = W.sum(axis=1)
    r = np.full(5, 1 / 5)
    for _ in range(30):
        dangling = r[out == 0].sum()
        flow = np.array([sum(r[u] * W[u, v] / out[u] for u in range(5) if out[u] > 0)
                         for v in range(5)])
        r = 0.15 / 5 + 0.85 * (flow + dangling / 5)
    for n in nodes:
        assert got[n].score == pytest.approx(r[idx[n]], rel=1e-9)
    order = sorted(nodes, key=lambda n: -r[idx[n]])
    assert got[order[0]].position == 1


def test_delay_model_learns(flights):
    """Closer than each airport's mean by absolute error and than always
    answering 0 by squared error."""
    known = flights.na.drop(subset=["DepDelayMinutes"])
    before = known.filter("FlightDate < '2019-01-01'")
    means = before.groupBy("OriginAirportID").agg(F.avg("DepDelayMinutes").alias("mean"))
    overall = before.agg(F.avg("DepDelayMinutes")).first()[0]
    scored = model.scored_rows(flights).join(means, "OriginAirportID", "left")
    actual, predicted = F.col("DepDelayMinutes"), F.col("prediction")
    r = scored.agg(F.avg(F.abs(actual - predicted)).alias("error"),
                   F.avg(F.abs(actual - F.coalesce("mean", F.lit(overall)))).alias("mean_error"),
                   F.avg((actual - predicted) ** 2).alias("squared"), F.avg(actual ** 2).alias("zero_squared"),
                   F.min(predicted).alias("least"), F.stddev(predicted).alias("spread"),
                   F.count(F.lit(1)).alias("rows")).first()
    assert r.error <= r.mean_error and r.squared < r.zero_squared
    assert r.least >= 0 and r.spread > 0
    assert r.rows == known.filter("FlightDate >= '2019-01-01'").na.drop(subset=model.SCORED_COLUMNS).count()


def test_delay_risk_beats_overall_share(flights):
    known = flights.na.drop(subset=["DepDelayMinutes"])
    late = (F.col("DepDelayMinutes") > 0).cast("double")
    share = known.filter("FlightDate < '2019-01-01'").agg(F.avg(late)).first()[0]
    held = known.filter("FlightDate >= '2019-01-01'").select(
        F.col("OriginAirportID").alias("origin_id"), F.month("FlightDate").alias("month"), late.alias("late"))
    r = held.join(model.airport_delay_risk(flights), ["origin_id", "month"], "left").agg(
        F.avg((F.col("p_late") - F.col("late")) ** 2).alias("model"),
        F.avg((F.lit(share) - F.col("late")) ** 2).alias("share"), F.count_if(F.col("p_late").isNull()).alias("missing")).first()
    assert r.model < r.share and r.missing == 0


def test_models_without_training_rows(spark):
    held = flight_rows(spark, [{"FlightDate": "2019-02-03", "OriginAirportID": 1, "CRSDepTime": "0900",
                                "Reporting_Airline": "AA", "DepDelayMinutes": 4.0}])
    assert [r.prediction for r in model.holdout_delay_model(held).collect()] == [0.0]
    assert [(r.p_late, r["rank"]) for r in model.airport_delay_risk(held).collect()] == [(0.5, 1)]
