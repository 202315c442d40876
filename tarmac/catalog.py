"""Analyses over a data folder: each function takes a session and the folder
holding the Parquet tables (flights, airports, carriers, forecast_requests,
ontime_archives) and returns the result DataFrame, unevaluated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.plans import (airport_state, approx, boxplots, connections, delay_summaries, distribution, forecasts,
                          guidance, ingest, itineraries, level_shifts, model, network, operations, profile, quality, scorecard)
from tarmac.session import scratch_dir
from tarmac.sources.tables import read_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


# Seasonal profiles
def seasonal_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.seasonal_delay_profile(_t(spark, data_dir, "flights"))


def delay_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.delay_profile_report(_t(spark, data_dir, "flights"))


def daily_airport_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.daily_airport_totals(_t(spark, data_dir, "flights"))


def route_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.route_delay_profile(_t(spark, data_dir, "flights"))


def delay_profile_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.delay_profile_by_carrier(_t(spark, data_dir, "flights"))


# Box plots
def route_box_plot(spark: SparkSession, data_dir: str) -> DataFrame:
    return boxplots.route_box_plot(_t(spark, data_dir, "flights"))


def route_box_plot_delayed(spark: SparkSession, data_dir: str) -> DataFrame:
    return boxplots.route_box_plot(_t(spark, data_dir, "flights"), delayed_only=True)


def destination_box_plot(spark: SparkSession, data_dir: str) -> DataFrame:
    return boxplots.destination_box_plot(_t(spark, data_dir, "flights"),
                                         _t(spark, data_dir, "airports"))


def destination_box_plot_delayed(spark: SparkSession, data_dir: str) -> DataFrame:
    return boxplots.destination_box_plot(_t(spark, data_dir, "flights"),
                                         _t(spark, data_dir, "airports"), delayed_only=True)


def daily_box_plot_all_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    return boxplots.daily_box_plot_all_airports(_t(spark, data_dir, "flights"))


def route_box_plot_all_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return boxplots.route_box_plot_all_routes(_t(spark, data_dir, "flights"))


def destination_box_plot_every_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    return boxplots.destination_box_plot_every_origin(_t(spark, data_dir, "flights"),
                                                      _t(spark, data_dir, "airports"))


def box_plot_report_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return boxplots.box_plot_report_text(_t(spark, data_dir, "flights"),
                                         _t(spark, data_dir, "airports"))


# Forecasts
def noon_forecast_all_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasts.noon_forecast(_t(spark, data_dir, "flights"), population="all")


def noon_forecast_delayed_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasts.noon_forecast(_t(spark, data_dir, "flights"), population="delayed")


def forecast_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasts.forecast_calendar(_t(spark, data_dir, "flights"),
                                       _t(spark, data_dir, "forecast_requests"))


def seasonal_trend_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasts.seasonal_trend_models(_t(spark, data_dir, "flights"))


def answer_forecast_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasts.answer_requests(_t(spark, data_dir, "flights"),
                                     _t(spark, data_dir, "forecast_requests"))


def forecast_with_intercept(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasts.forecast_with_intercept(_t(spark, data_dir, "flights"))


def forecast_backtest_2019(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasts.forecast_backtest(_t(spark, data_dir, "flights"))


# Operations
def taxi_time_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.taxi_time_by_airport(_t(spark, data_dir, "flights"))


def city_market_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.city_market_profile(_t(spark, data_dir, "flights"))


def busiest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.busiest_routes(_t(spark, data_dir, "flights"))


def delay_group_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.delay_group_histogram(_t(spark, data_dir, "flights"))


def year_over_year_delay_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.year_over_year_delay_change(_t(spark, data_dir, "flights"))


def day_of_week_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.day_of_week_delay(_t(spark, data_dir, "flights"))


def air_time_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.air_time_recovery(_t(spark, data_dir, "flights"))


def rolling_30_day_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.rolling_30_day_delay(_t(spark, data_dir, "flights"))


def carrier_share_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.carrier_share_by_airport(_t(spark, data_dir, "flights"))


def best_departure_hour_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.best_departure_hour_by_airport(_t(spark, data_dir, "flights"))


def best_departure_hour_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.best_departure_hour_by_airline(_t(spark, data_dir, "flights"))


def delay_cause_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.delay_cause_breakdown(_t(spark, data_dir, "flights"))


def airline_on_time_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.airline_on_time_ranking(_t(spark, data_dir, "flights"))


def monthly_airport_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.monthly_airport_scorecard(_t(spark, data_dir, "flights"))


def cancellation_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.cancellation_rates(_t(spark, data_dir, "flights"))


def diverted_flight_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.diverted_flight_summary(_t(spark, data_dir, "flights"), _t(spark, data_dir, "airports"))


def least_delayed_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.least_delayed_airports(_t(spark, data_dir, "flights"), _t(spark, data_dir, "airports"))


# Data quality and versions
def column_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.column_null_profile(_t(spark, data_dir, "flights"))


def late_corrections_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_corrections_report(_t(spark, data_dir, "flights"))


def drop_duplicate_flight_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.drop_duplicate_flight_rows(_t(spark, data_dir, "flights"))


def latest_flight_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.latest_versions(_t(spark, data_dir, "flights"))


def unknown_airport_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unknown_airport_ids(_t(spark, data_dir, "flights"), _t(spark, data_dir, "airports"))


def validate_flight_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.validate_flight_records(_t(spark, data_dir, "flights"), _t(spark, data_dir, "airports"))


# Networks
def aircraft_rotation_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.aircraft_rotation_delays(_t(spark, data_dir, "flights"))


def propagation_weighted_airport_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.propagation_weighted_rank(spark, _t(spark, data_dir, "flights"))


# Estimates and models
def approx_airport_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_airport_delay_quantiles(_t(spark, data_dir, "flights"))


def approx_distinct_tails_per_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_tails_per_airport(_t(spark, data_dir, "flights"))


def approx_top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_top_routes(_t(spark, data_dir, "flights"))


def sampled_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.sampled_delay_profile(_t(spark, data_dir, "flights"))


def holdout_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.holdout_delay_model(_t(spark, data_dir, "flights"))


# Archives
def ingest_monthly_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.ingest_monthly_archives(_t(spark, data_dir, "ontime_archives"))


def quarantine_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.quarantine_malformed_lines(_t(spark, data_dir, "ontime_archives"))


def archive_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.archive_inventory(_t(spark, data_dir, "ontime_archives"))


def replace_reissued_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.replace_reissued_months(_t(spark, data_dir, "flights"),
                                          _t(spark, data_dir, "ontime_archives"))


def profile_after_monthly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest.profile_after_monthly_refresh(_t(spark, data_dir, "flights"),
                                                _t(spark, data_dir, "ontime_archives"))


# Distributions
def airport_delay_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return distribution.airport_delay_quartiles(_t(spark, data_dir, "flights"))


def airport_delay_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return distribution.airport_delay_outliers(_t(spark, data_dir, "flights"))


def top_destinations_per_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    return distribution.top_destinations_per_origin(_t(spark, data_dir, "flights"))


# Further analyses
def forecast_accuracy_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasts.forecast_accuracy_by_airport(_t(spark, data_dir, "flights"))


def route_best_time_to_fly(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.route_best_time_to_fly(_t(spark, data_dir, "flights"))


def delay_cause_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.delay_cause_trend(_t(spark, data_dir, "flights"))


def taxi_out_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.taxi_out_trend(_t(spark, data_dir, "flights"))


def route_noon_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasts.route_noon_forecast(_t(spark, data_dir, "flights"))


def restated_delay_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.restated_delay_figures(_t(spark, data_dir, "flights"))


def airport_delay_guide(spark: SparkSession, data_dir: str) -> DataFrame:
    return operations.airport_delay_guide(_t(spark, data_dir, "flights"), _t(spark, data_dir, "airports"))


def airport_delay_risk_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.airport_delay_risk(_t(spark, data_dir, "flights"))


# Connections, airport states and advice
def missed_connection_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return connections.missed_connection_risk(_t(spark, data_dir, "flights"))


def earliest_arrival_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    return itineraries.earliest_arrival_by_route(_t(spark, data_dir, "flights"))


def delay_root_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.delay_root_airports(_t(spark, data_dir, "flights"))


def delay_state_at_departure(spark: SparkSession, data_dir: str) -> DataFrame:
    return airport_state.delay_state_at_departure(_t(spark, data_dir, "flights"))


def reliable_best_time_to_fly(spark: SparkSession, data_dir: str) -> DataFrame:
    return guidance.reliable_best_time_to_fly(_t(spark, data_dir, "flights"))


def delay_allowance_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return guidance.delay_allowance_forecast(_t(spark, data_dir, "flights"))


def delay_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    return level_shifts.delay_level_shifts(_t(spark, data_dir, "flights"))


def scorecard_at_all_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return scorecard.scorecard_at_all_levels(_t(spark, data_dir, "flights"))


def delay_quantiles_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores the monthly summaries in the shared folder and answers every
    trailing year from them."""
    folder = f"{scratch_dir(spark, 'delay-summaries')}/table"
    delay_summaries.monthly_summaries(_t(spark, data_dir, "flights")).write.parquet(folder)
    return delay_summaries.trailing_quantiles(spark.read.parquet(folder))
