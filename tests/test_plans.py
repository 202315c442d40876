"""Plan shape of the core analyses: built-in expressions only (no Python
evaluation), filters and column pruning pushed into the Parquet scan, and a
single scan of flights for many forecast days."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from tarmac import catalog


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


CORE = ["seasonal_delay_profile", "route_box_plot", "route_box_plot_delayed",
        "destination_box_plot", "destination_box_plot_delayed", "noon_forecast_all_flights",
        "noon_forecast_delayed_flights", "forecast_calendar", "daily_box_plot_all_airports",
        "airport_delay_quartiles", "answer_forecast_requests"]


@pytest.mark.parametrize("name", CORE)
def test_no_python_evaluation(spark, data_dir, name):
    plan = _plan(getattr(catalog, name)(spark, os.path.join(data_dir, "sf0.001")))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                   "Scan ExistingRDD"):
        assert marker not in plan


def _formatted(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def _scan_detail(text: str, key: str) -> str:
    return [l for l in text.splitlines() if l.startswith(key)][0]


def test_route_filters_reach_the_scan(spark, data_dir):
    text = _formatted(catalog.route_box_plot(spark, os.path.join(data_dir, "sf0.001")))
    pushed = _scan_detail(text, "PushedFilters")
    assert "EqualTo(OriginAirportID,11292)" in pushed and "EqualTo(DestAirportID,13930)" in pushed
    assert "GreaterThanOrEqual(FlightDate,2018-01-01)" in pushed
    assert _scan_detail(text, "ReadSchema").count(":") == 5


def test_profile_reads_only_its_columns(spark, data_dir):
    text = _formatted(catalog.seasonal_delay_profile(spark, os.path.join(data_dir, "sf0.001")))
    assert _scan_detail(text, "ReadSchema").count(":") == 7


def test_all_day_models_use_one_arrow_batched_step(spark, data_dir):
    plan = _plan(catalog.seasonal_trend_models(spark, os.path.join(data_dir, "sf0.001")))
    assert "BatchEvalPython" not in plan and plan.count("ArrowEvalPython") == 1


def test_calendar_scans_flights_once(spark, data_dir):
    plan = _plan(catalog.forecast_calendar(spark, os.path.join(data_dir, "sf0.001")))
    assert sum("flights.parquet" in l and "FileScan" in l for l in plan.splitlines()) == 1
