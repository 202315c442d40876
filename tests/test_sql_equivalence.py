"""Every batch analysis with a SQL statement of its result is compared with
that SQL run by DuckDB over the same tables (sf0.001 and the table copy with
nulls and repeats)."""

from __future__ import annotations

import os

import pytest

from tarmac import catalog
from tarmac.plans import (airport_state, boxplots, connections, distribution, forecasts, itineraries, network, operations,
                          profile, quality, scorecard)
from tests.compare import assert_same, duck

PAIRS = {
    "seasonal_delay_profile": profile.SEASONAL_DELAY_PROFILE_SQL,
    "delay_profile_report": profile.DELAY_PROFILE_REPORT_SQL,
    "daily_airport_totals": profile.DAILY_AIRPORT_TOTALS_SQL,
    "route_delay_profile": profile.ROUTE_DELAY_PROFILE_SQL,
    "delay_profile_by_carrier": profile.DELAY_PROFILE_BY_CARRIER_SQL,
    "route_box_plot": boxplots.ROUTE_BOX_PLOT_SQL,
    "route_box_plot_delayed": boxplots.ROUTE_BOX_PLOT_DELAYED_SQL,
    "destination_box_plot": boxplots.DESTINATION_BOX_PLOT_SQL,
    "destination_box_plot_delayed": boxplots.DESTINATION_BOX_PLOT_DELAYED_SQL,
    "daily_box_plot_all_airports": boxplots.DAILY_BOX_PLOT_ALL_AIRPORTS_SQL,
    "route_box_plot_all_routes": boxplots.ROUTE_BOX_PLOT_ALL_ROUTES_SQL,
    "destination_box_plot_every_origin": boxplots.DESTINATION_BOX_PLOT_EVERY_ORIGIN_SQL,
    "top_destinations_per_origin": distribution.TOP_DESTINATIONS_PER_ORIGIN_SQL,
    "airport_delay_quartiles": distribution.AIRPORT_DELAY_QUARTILES_SQL,
    "airport_delay_outliers": distribution.AIRPORT_DELAY_OUTLIERS_SQL,
    "noon_forecast_all_flights": forecasts.NOON_FORECAST_ALL_FLIGHTS_SQL,
    "noon_forecast_delayed_flights": forecasts.NOON_FORECAST_DELAYED_FLIGHTS_SQL,
    "forecast_calendar": forecasts.FORECAST_CALENDAR_SQL,
    "seasonal_trend_models": forecasts.SEASONAL_TREND_MODELS_SQL,
    "answer_forecast_requests": forecasts.ANSWER_FORECAST_REQUESTS_SQL,
    "forecast_with_intercept": forecasts.FORECAST_WITH_INTERCEPT_SQL,
    "forecast_backtest_2019": forecasts.FORECAST_BACKTEST_2019_SQL,
    "column_null_profile": quality.COLUMN_NULL_PROFILE_SQL,
    "late_corrections_report": quality.LATE_CORRECTIONS_REPORT_SQL,
    "drop_duplicate_flight_rows": quality.DROP_DUPLICATE_FLIGHT_ROWS_SQL,
    "latest_flight_versions": quality.LATEST_FLIGHT_VERSIONS_SQL,
    "unknown_airport_ids": quality.UNKNOWN_AIRPORT_IDS_SQL,
    "validate_flight_records": quality.VALIDATE_FLIGHT_RECORDS_SQL,
    "aircraft_rotation_delays": network.AIRCRAFT_ROTATION_DELAYS_SQL,
    "forecast_accuracy_by_airport": forecasts.FORECAST_ACCURACY_BY_AIRPORT_SQL,
    "route_noon_forecast": forecasts.ROUTE_NOON_FORECAST_SQL,
    "restated_delay_figures": quality.RESTATED_DELAY_FIGURES_SQL,
    "route_best_time_to_fly": operations.ROUTE_BEST_TIME_TO_FLY_SQL,
    "missed_connection_risk": connections.MISSED_CONNECTION_RISK_SQL,
    "earliest_arrival_by_route": itineraries.EARLIEST_ARRIVAL_BY_ROUTE_SQL,
    "delay_root_airports": network.DELAY_ROOT_AIRPORTS_SQL,
    "delay_state_at_departure": airport_state.DELAY_STATE_AT_DEPARTURE_SQL,
    "scorecard_at_all_levels": scorecard.SCORECARD_AT_ALL_LEVELS_SQL,
}
PAIRS.update({name: getattr(operations, f"{name.upper()}_SQL") for name in [
    "taxi_time_by_airport", "city_market_profile", "busiest_routes", "delay_group_histogram",
    "year_over_year_delay_change", "day_of_week_delay", "air_time_recovery", "rolling_30_day_delay",
    "carrier_share_by_airport", "best_departure_hour_by_airport", "best_departure_hour_by_airline",
    "delay_cause_breakdown", "airline_on_time_ranking", "monthly_airport_scorecard",
    "cancellation_rates", "diverted_flight_summary", "least_delayed_airports",
    "delay_cause_trend", "taxi_out_trend", "airport_delay_guide"]})


@pytest.fixture(scope="module")
def folders(data_dir):
    out = {"sf0.001": os.path.join(data_dir, "sf0.001")}
    odd = os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd")
    if os.path.isdir(os.path.join(data_dir, "odd")):
        out["odd"] = os.path.join(data_dir, "odd")
    elif os.path.isdir(odd):
        out["odd"] = odd
    return {k: (v, duck(v)) for k, v in out.items()}


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_matches_sql(spark, folders, name):
    for folder, con in folders.values():
        assert_same(getattr(catalog, name)(spark, folder), con, PAIRS[name])
