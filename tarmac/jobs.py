"""Batch and streaming jobs with input and output locations.

Run ``python -m tarmac.jobs <job> --help``. Inputs are Parquet folders (the
flights table, landed archives, requests) or, for archives, a landing
folder read with the binary-file source.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.plans import boxplots, delay_summaries, forecasts, ingest, profile, quality
from tarmac.session import build_session
from tarmac.sources.archives import LandingRun
from tarmac.sources import forecast_files
from tarmac.sources.forecast_files import write_forecasts
from tarmac.functions.filters import in_year
from tarmac.sources.reports import write_lines
from tarmac.sources.tables import read_airports_csv, read_flights_csv


# Order of rows inside each written file: Parquet keeps min/max statistics
# per row group, so clustering by airport and date lets airport and date
# filters skip row groups. A local sort per task; nothing is shuffled.
CLUSTER_ORDER = ["OriginAirportID", "FlightDate"]


def read_flights(spark: SparkSession, path: str, year: int | None = None) -> DataFrame:
    """A flights table: a Parquet folder, or monthly CSV files (see
    :func:`tarmac.sources.tables.read_flights_csv`); ``year`` keeps one year."""
    if path.endswith((".csv", ".csv.gz")):
        flights = read_flights_csv(spark, path)
    else:
        flights = spark.read.parquet(path)
    return in_year(flights, year) if year is not None else flights


def read_airports(spark: SparkSession, path: str) -> DataFrame:
    """An airport lookup: Parquet, or a CSV with a header, id first, name second."""
    return read_airports_csv(spark, path) if path.endswith((".csv", ".csv.gz")) else spark.read.parquet(path)


def profile_report(spark: SparkSession, flights_path: str, out: str) -> None:
    """Seasonal delay profile report: ordered ``((ORIGIN,MM-DD),List(...))``
    lines, replacing earlier output."""
    lines = profile.delay_profile_report(read_flights(spark, flights_path))
    write_lines(lines, out, ["line_no"])


def box_plot_reports(spark: SparkSession, flights_path: str, airports_path: str, out: str,
                     origin: int = 11292, dest: int = 13930, year: int = 2018,
                     date: str = "2018-11-20", k: int = 50) -> None:
    """Route and destination box plots, each as one text file of tuple lines."""
    lines = boxplots.box_plot_report_text(read_flights(spark, flights_path),
                                          read_airports(spark, airports_path), origin, dest, year,
                                          date, k)
    for report in ("route_all", "route_delayed", "destination_all", "destination_delayed"):
        write_lines(lines.filter(F.col("report") == report), f"{out}/{report}", ["line_no"],
                    single_file=True)


def destination_delays(spark: SparkSession, flights_path: str, airports_path: str, out: str, origin: int | None = None,
                       dest: int | None = None, year: int | None = None, date: str | None = None, k: int = 50) -> None:
    """Box plots to the busiest destinations per origin and whole year, as a
    table. Both inputs may be CSV files."""
    boxes = boxplots.destination_box_plot_by_year(read_flights(spark, flights_path), read_airports(spark, airports_path), k,
                                                  origin, dest, year, date)
    boxes.write.mode("overwrite").parquet(out)


def publish_forecasts(spark: SparkSession, flights_path: str, requests_path: str, out: str) -> None:
    """Noon forecasts of every requested airport and day, each in a text folder
    of its own. A rerun replaces the files."""
    calendar = forecasts.forecast_calendar(read_flights(spark, flights_path), spark.read.parquet(requests_path))
    forecast_files.publish_forecasts(calendar, out)


def gather_forecasts(spark: SparkSession, root: str, out: str) -> None:
    """The published forecast folders below ``root`` as one table."""
    forecast_files.gather_airport_forecasts(spark, root).write.mode("overwrite").parquet(out)


def store_delay_summaries(spark: SparkSession, flights_path: str, out: str) -> None:
    """One mergeable delay summary per airport and month."""
    delay_summaries.monthly_summaries(read_flights(spark, flights_path)).write.mode("overwrite").parquet(out)


def forecast_calendar(spark: SparkSession, flights_path: str, out: str,
                      requests_path: str | None = None, origin: int | None = None,
                      days: list[str] | None = None) -> None:
    """Both noon forecasts for every requested (airport, day) - from a
    request table, or one airport and a list of days - stored partitioned by
    month_day and population. Days already stored are left as they are, so
    a rerun after a stop only completes the missing ones."""
    flights = read_flights(spark, flights_path)
    if requests_path:
        requests = spark.read.parquet(requests_path)
    else:
        requests = spark.createDataFrame([(origin, d) for d in days or []],
                                         "origin_airport_id bigint, month_day string")
    write_forecasts(forecasts.forecast_calendar(flights, requests), out)


def land_archives(spark: SparkSession, landing: str, table: str, quarantine: str,
                  registry: str) -> None:
    """Lands every archive of a landing folder not landed before: rows
    partitioned by Year and Month (one sub-folder per archive digest, written
    with dynamic partition overwrite so a rerun after a stop rewrites only
    what it lands), quarantined problems, and the digest registry."""
    archives = spark.read.format("binaryFile").load(landing)
    try:
        seen = spark.read.parquet(registry).select("digest")
    except Exception as err:  # first run: nothing landed yet
        if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
            raise
        seen = None
    run = LandingRun(archives, seen_digests=seen)
    run.lines.persist()
    try:
        rows = run.rows.join(F.broadcast(run.unpacked.select("path", "digest")), "path")
        rows = rows.sortWithinPartitions(*CLUSTER_ORDER)
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("Year", "Month", "digest").parquet(table))
        run.quarantine.write.mode("append").parquet(quarantine)
        run.unpacked.write.mode("append").parquet(registry)
    finally:
        run.lines.unpersist()


def refresh_history(spark: SparkSession, flights_path: str, landed_path: str, out: str,
                    report: str | None = None) -> None:
    """Writes the flight history with every landed month replaced; months
    not in the landed rows are copied unchanged. Optionally rebuilds the
    profile report from the refreshed table."""
    flights = read_flights(spark, flights_path)
    landed = spark.read.parquet(landed_path).drop("digest")
    table = ingest.refreshed_flights(flights, landed).drop("from_archive")
    table.sortWithinPartitions(*CLUSTER_ORDER).write.mode("overwrite") \
         .partitionBy("Year", "Month").parquet(out)
    if report:
        profile_report(spark, out, report)


def apply_landed_months(spark: SparkSession, landed_path: str, history: str,
                        report: str | None = None) -> None:
    """Replaces, inside a flight history partitioned by Year and Month, every
    month present in the landed rows with those rows. Dynamic partition
    overwrite rewrites only those months' folders; other months are not
    touched, and a rerun with the same landed rows leaves the table as it
    is. Optionally rebuilds the profile report from the refreshed history."""
    from tarmac.plans.ingest import FLIGHT_COLUMNS
    landed = spark.read.parquet(landed_path).select(*FLIGHT_COLUMNS)
    landed = landed.sortWithinPartitions(*CLUSTER_ORDER)
    (landed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
           .partitionBy("Year", "Month").parquet(history))
    if report:
        profile_report(spark, history, report)


def distinct_flights(spark: SparkSession, flights_path: str, out: str) -> None:
    """Writes the flights table with each distinct row once."""
    quality.distinct_rows(read_flights(spark, flights_path)).write.mode("overwrite").parquet(out)


def validate(spark: SparkSession, flights_path: str, airports_path: str, quarantine: str) -> None:
    """Writes failing rows with the names of the rules they break."""
    bad = quality.quarantined_rows(read_flights(spark, flights_path), read_airports(spark, airports_path))
    bad.write.mode("overwrite").parquet(quarantine)


def upsert_current(spark: SparkSession, flights_path: str, current: str, out: str) -> None:
    """Merges the latest versions of ``flights_path`` into the current
    table at ``current`` (if any) and writes the merged table to ``out``:
    keys updated or inserted, none deleted."""
    updates = quality.latest_versions(read_flights(spark, flights_path))
    try:
        merged = quality.upsert_current(spark.read.parquet(current), updates)
    except Exception as err:  # no current table yet
        if "PATH_NOT_FOUND" not in str(err):
            raise
        merged = updates
    merged.write.mode("overwrite").parquet(out)


def run_stream(spark: SparkSession, kind: str, source: str, outputs: list[str], checkpoint: str,
               once: bool = True, flights_path: str | None = None,
               files_per_batch: int | None = None) -> None:
    """Starts one streaming upkeep job and waits for it: until the inputs
    present now are processed (``once``) or until stopped.

    kinds and outputs: ``profile`` (days log, profile log), ``totals``
    (totals log), ``dedup`` (table), ``upsert`` (current-flights log),
    ``requests`` (models table, answers table; needs ``flights_path``),
    ``land`` (table, quarantine log, registry log; source is a glob of
    archives). ``files_per_batch`` limits the files of a micro-batch. Without
    it a batch takes all that wait, except for ``totals``: its late cutoff moves
    on between batches, so it takes files one by one."""
    from tarmac.streaming import (archive_landing, daily_totals, dedup, delay_profile,
                                  flights_stream, forecast_requests, upsert)
    if kind == "land":
        archives = archive_landing.read_landing(spark, source, files_per_batch)
        query = archive_landing.start(archives, *outputs, checkpoint, available_now=once)
    elif kind == "requests":
        forecast_requests.build_models(read_flights(spark, flights_path), outputs[0])
        query = forecast_requests.start(
            forecast_requests.read_requests(spark, source, files_per_batch), *outputs, checkpoint,
            available_now=once)
    else:
        if kind == "totals" and files_per_batch is None:
            files_per_batch = 1
        loads = flights_stream.read_flight_loads(spark, source, files_per_batch)
        module = {"profile": delay_profile, "totals": daily_totals, "dedup": dedup,
                  "upsert": upsert}[kind]
        query = module.start(loads, *outputs, checkpoint, available_now=once)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="tarmac.jobs")
    sub = p.add_subparsers(dest="job", required=True)
    a = sub.add_parser("profile", help="seasonal delay profile report")
    a.add_argument("flights"), a.add_argument("out")
    a = sub.add_parser("boxplots", help="route and destination box plot reports")
    a.add_argument("flights"), a.add_argument("airports"), a.add_argument("out")
    a.add_argument("--origin", type=int, default=11292), a.add_argument("--dest", type=int, default=13930)
    a.add_argument("--year", type=int, default=2018), a.add_argument("--date", default="2018-11-20")
    a.add_argument("--k", type=int, default=50, help="busiest destinations to keep")
    a = sub.add_parser("destinations", help="box plots to the busiest destinations per origin and year")
    a.add_argument("flights"), a.add_argument("airports"), a.add_argument("out")
    for name in ("--origin", "--dest", "--year"):
        a.add_argument(name, type=int)
    a.add_argument("--date"), a.add_argument("--k", type=int, default=50, help="busiest destinations to keep")
    a = sub.add_parser("publish-forecasts", help="noon forecasts as text folders, one for each airport, day and population")
    a.add_argument("flights"), a.add_argument("requests"), a.add_argument("out")
    a = sub.add_parser("gather-forecasts", help="published forecast folders as one table")
    a.add_argument("root"), a.add_argument("out")
    a = sub.add_parser("delay-summaries", help="one delay summary per airport and month")
    a.add_argument("flights"), a.add_argument("out")
    a = sub.add_parser("delay-quantiles", help="delay quantiles of a run of months, from stored summaries")
    a.add_argument("summaries"), a.add_argument("first_month"), a.add_argument("last_month"), a.add_argument("--origin", type=int)
    a = sub.add_parser("forecasts", help="noon forecasts for requested days")
    a.add_argument("flights"), a.add_argument("out")
    a.add_argument("--requests"), a.add_argument("--origin", type=int)
    a.add_argument("--days", nargs="*")
    a = sub.add_parser("land", help="land monthly archives")
    for x in ("landing", "table", "quarantine", "registry"):
        a.add_argument(x)
    a = sub.add_parser("refresh", help="replace landed months in the history")
    a.add_argument("flights"), a.add_argument("landed"), a.add_argument("out")
    a.add_argument("--report")
    a = sub.add_parser("apply-months", help="replace landed months inside a partitioned history")
    a.add_argument("landed"), a.add_argument("history"), a.add_argument("--report")
    a = sub.add_parser("dedup", help="distinct flights rows")
    a.add_argument("flights"), a.add_argument("out")
    a = sub.add_parser("validate", help="quarantine rows breaking consistency rules")
    a.add_argument("flights"), a.add_argument("airports"), a.add_argument("quarantine")
    a = sub.add_parser("upsert", help="merge latest versions into a current-flights table")
    a.add_argument("flights"), a.add_argument("current"), a.add_argument("out")
    a = sub.add_parser("stream", help="run a streaming upkeep job")
    a.add_argument("kind", choices=["profile", "totals", "dedup", "upsert", "requests", "land"])
    a.add_argument("source"), a.add_argument("checkpoint"), a.add_argument("outputs", nargs="+")
    a.add_argument("--flights"), a.add_argument("--continuous", action="store_true")
    a.add_argument("--files-per-batch", type=int)
    p.add_argument("--master")
    args = p.parse_args(argv)
    spark = build_session(args.master)
    if args.job == "profile":
        profile_report(spark, args.flights, args.out)
    elif args.job == "boxplots":
        box_plot_reports(spark, args.flights, args.airports, args.out, args.origin, args.dest,
                         args.year, args.date, args.k)
    elif args.job == "destinations":
        destination_delays(spark, args.flights, args.airports, args.out, args.origin, args.dest, args.year, args.date, args.k)
    elif args.job == "publish-forecasts":
        publish_forecasts(spark, args.flights, args.requests, args.out)
    elif args.job == "gather-forecasts":
        gather_forecasts(spark, args.root, args.out)
    elif args.job == "delay-summaries":
        store_delay_summaries(spark, args.flights, args.out)
    elif args.job == "delay-quantiles":
        delay_summaries.period_quantiles(spark.read.parquet(args.summaries), args.first_month, args.last_month, args.origin).show()
    elif args.job == "forecasts":
        forecast_calendar(spark, args.flights, args.out, args.requests, args.origin, args.days)
    elif args.job == "land":
        land_archives(spark, args.landing, args.table, args.quarantine, args.registry)
    elif args.job == "refresh":
        refresh_history(spark, args.flights, args.landed, args.out, args.report)
    elif args.job == "apply-months":
        apply_landed_months(spark, args.landed, args.history, args.report)
    elif args.job == "dedup":
        distinct_flights(spark, args.flights, args.out)
    elif args.job == "validate":
        validate(spark, args.flights, args.airports, args.quarantine)
    elif args.job == "upsert":
        upsert_current(spark, args.flights, args.current, args.out)
    elif args.job == "stream":
        run_stream(spark, args.kind, args.source, args.outputs, args.checkpoint,
                   once=not args.continuous, flights_path=args.flights,
                   files_per_batch=args.files_per_batch)


if __name__ == "__main__":
    main()
