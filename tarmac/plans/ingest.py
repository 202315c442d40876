"""Landing monthly archives and applying them to the flight history.

A landing run unpacks every archive once (tarmac.sources.archives). Rows of
well-formed lines become typed flights; malformed lines and unreadable
archives are quarantined; an archive whose bytes repeat an earlier delivery
is skipped. A month present in the archives replaces that month of the
history as a whole (a reissue), by an anti-join on (Year, Month).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.plans.profile import seasonal_delay_profile
from tarmac.schema import FLIGHT_TYPES
from tarmac.sources.archives import LANDED_REPORT_COLUMNS, LandingRun

FLIGHT_COLUMNS = [n for n, _ in FLIGHT_TYPES]


def ingest_monthly_archives(archives: DataFrame) -> DataFrame:
    """Typed rows of every well-formed line of first deliveries."""
    return LandingRun(archives).rows.select(*LANDED_REPORT_COLUMNS)


def quarantine_malformed_lines(archives: DataFrame) -> DataFrame:
    """Unreadable archives and malformed lines, with a reason."""
    return LandingRun(archives).quarantine


def archive_inventory(archives: DataFrame) -> DataFrame:
    """One status row per archive."""
    return LandingRun(archives).inventory


def refreshed_flights(flights: DataFrame, archive_rows: DataFrame) -> DataFrame:
    """Flights with every (Year, Month) present in ``archive_rows`` replaced
    by those rows; other months untouched. Adds ``from_archive``."""
    months = archive_rows.select("Year", "Month").dropDuplicates()
    # At most one row per calendar month: broadcast, so the history is
    # filtered where it lies instead of being shuffled for the anti-join.
    kept = flights.join(F.broadcast(months), ["Year", "Month"], "left_anti")
    return (kept.select(*FLIGHT_COLUMNS, F.lit(False).alias("from_archive"))
                .unionByName(archive_rows.select(*FLIGHT_COLUMNS, F.lit(True).alias("from_archive"))))


def replace_reissued_months(flights: DataFrame, archives: DataFrame) -> DataFrame:
    """Per year and month of the refreshed history: rows, summed departure
    delay and whether the month came from the archives."""
    table = refreshed_flights(flights, LandingRun(archives).rows)
    return table.groupBy(F.col("Year").alias("year"), F.col("Month").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("DepDelayMinutes").alias("dep_delay_minutes"),
        F.max("from_archive").alias("from_archive"))


def profile_after_monthly_refresh(flights: DataFrame, archives: DataFrame) -> DataFrame:
    """The seasonal delay profile of the refreshed history."""
    return seasonal_delay_profile(refreshed_flights(flights, LandingRun(archives).rows))
