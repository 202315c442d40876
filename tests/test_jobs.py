"""Jobs with input and output locations: ordered text reports replacing
earlier output, resumable forecast writes, forecast folder gathering, and
archive landing that neither repeats nor loses an archive on a rerun."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from tarmac import jobs
from tarmac.plans import forecasts
from tarmac.sources.forecast_files import gather_forecasts
from tests.conftest import flight_rows


def test_profile_report_replaces_output(spark, data_dir, tmp_dir):
    flights = os.path.join(data_dir, "sf0.001", "flights.parquet")
    out = os.path.join(tmp_dir, "report")
    jobs.profile_report(spark, flights, out)
    jobs.profile_report(spark, flights, out)
    lines = [l.rstrip("\n") for f in sorted(glob.glob(f"{out}/part-*")) for l in open(f)]
    keys = [(l[2:].split(",")[0], l.split(",")[1][:5]) for l in lines]
    assert keys == sorted(keys) and len(lines) == len(set(lines))


def test_forecast_calendar_resumes(spark, data_dir, tmp_dir):
    flights = os.path.join(data_dir, "sf0.001", "flights.parquet")
    days = sorted(r[0] for r in forecasts.training_points(spark.read.parquet(flights))
                  .filter("origin_id = 11292").select("month_day").distinct().collect())[:2]
    out = os.path.join(tmp_dir, "fc")
    jobs.forecast_calendar(spark, flights, out, origin=11292, days=days[:1])
    first = spark.read.parquet(out).collect()
    jobs.forecast_calendar(spark, flights, out, origin=11292, days=days + ["3-10"])
    again = spark.read.parquet(out)
    assert again.filter(F.col("month_day") == days[0]).count() == len(first)
    assert again.select("month_day").distinct().count() == 2


def test_gather_day_folders(spark, data_dir, tmp_dir):
    flights = spark.read.parquet(os.path.join(data_dir, "sf0.001", "flights.parquet"))
    requests = spark.createDataFrame([(11292, "03-10"), (11292, "05-11")],
                                     "origin_airport_id bigint, month_day string")
    fc = forecasts.forecast_calendar(flights, requests).collect()
    root = os.path.join(tmp_dir, "days")
    for r in fc:
        folder = "withZerosStats" if r.population == "all" else "withoutZerosStats"
        os.makedirs(f"{root}/{r.month_day}/{folder}")
        with open(f"{root}/{r.month_day}/{folder}/part-00000", "w") as fh:
            fh.write(f"{r.month_day}\n{r.forecast!r}\n")
    os.makedirs(f"{root}/03-10/somethingElse")
    with open(f"{root}/03-10/somethingElse/part-00000", "w") as fh:
        fh.write("03-10\n1.0\n")
    got = sorted(tuple(x) for x in gather_forecasts(spark, root).collect())
    assert got == sorted((r.month_day, r.population, r.forecast) for r in fc)
    assert sorted(tuple(x) for x in gather_forecasts(spark, root).collect()) == got


def test_land_archives_rerun(spark, data_dir, tmp_dir):
    import duckdb
    p = os.path.join(data_dir, "sf0.001", "ontime_archives.parquet")
    landing = os.path.join(tmp_dir, "landing")
    for path, mtime, content in duckdb.connect().execute(
            f"SELECT path, modificationTime, content FROM read_parquet('{p}')").fetchall():
        full = os.path.join(landing, os.path.basename(path))
        os.makedirs(landing, exist_ok=True)
        with open(full, "wb") as fh:
            fh.write(content)
        os.utime(full, (mtime.timestamp(), mtime.timestamp()))
    table, quarantine, registry = (os.path.join(tmp_dir, n) for n in ("t", "q", "r"))
    jobs.land_archives(spark, landing, table, quarantine, registry)
    n = spark.read.parquet(table).count()
    jobs.land_archives(spark, landing, table, quarantine, registry)
    assert spark.read.parquet(table).count() == n > 0
    assert spark.read.parquet(table).select("Year", "Month").distinct().count() >= 3


def test_box_plot_reports_one_file_each(spark, data_dir, tmp_dir):
    base = os.path.join(data_dir, "sf0.01")
    out = os.path.join(tmp_dir, "box")
    jobs.box_plot_reports(spark, os.path.join(base, "flights.parquet"),
                          os.path.join(base, "airports.parquet"), out)
    for report in ("route_all", "route_delayed", "destination_all", "destination_delayed"):
        files = glob.glob(f"{out}/{report}/part-*")
        assert len(files) == 1
        lines = open(files[0]).read().splitlines()
        assert lines and all(l.startswith("(") and l.endswith("))") for l in lines)
    route_days = [l[1:11] for l in open(glob.glob(f"{out}/route_all/part-*")[0])]
    assert route_days == sorted(route_days)


def test_box_plot_command_takes_route_and_csv_lookup(spark, tmp_dir):
    flight = {"FlightDate": "2017-05-04", "Year": 2017, "OriginAirportID": 1, "DestAirportID": 2,
              "DepTime": "0900", "DepDelayMinutes": 7.0}
    flight_rows(spark, [flight, flight | {"FlightDate": "2018-11-20", "Year": 2018}]) \
        .write.parquet(f"{tmp_dir}/flights.parquet")
    with open(f"{tmp_dir}/airports.csv", "w") as f:
        f.write('Code,Description\n2,"Town, ST: Field"\n')
    jobs.main(["boxplots", f"{tmp_dir}/fl*.parquet", f"{tmp_dir}/airports.csv", f"{tmp_dir}/box",
               "--origin", "1", "--dest", "2", "--year", "2017", "--date", "2017-05-04"])
    lines = {name: "".join(open(p).read() for p in glob.glob(f"{tmp_dir}/box/{name}/part-*"))
             for name in ("route_all", "destination_all")}
    assert lines["route_all"].startswith("(2017-05-04") and lines["route_all"].count("\n") == 1
    assert "Town, ST: Field" in lines["destination_all"]


def test_refresh_dedup_validate_upsert(spark, data_dir, tmp_dir):
    base = os.path.join(data_dir, "sf0.001")
    flights_path = os.path.join(base, "flights.parquet")
    flights = spark.read.parquet(flights_path)
    # refresh: land the archives, then replace the landed months
    import duckdb
    landing = os.path.join(tmp_dir, "landing")
    os.makedirs(landing)
    p = os.path.join(base, "ontime_archives.parquet")
    for path, content in duckdb.connect().execute(
            f"SELECT path, content FROM read_parquet('{p}')").fetchall():
        with open(os.path.join(landing, os.path.basename(path)), "wb") as fh:
            fh.write(content)
    landed = os.path.join(tmp_dir, "landed")
    jobs.land_archives(spark, landing, landed, os.path.join(tmp_dir, "q"), os.path.join(tmp_dir, "r"))
    refreshed = os.path.join(tmp_dir, "refreshed")
    jobs.refresh_history(spark, flights_path, landed, refreshed, report=os.path.join(tmp_dir, "rep"))
    months = {(r.Year, r.Month) for r in spark.read.parquet(landed).select("Year", "Month").distinct().collect()}
    table = spark.read.parquet(refreshed)
    kept = flights.filter(~F.struct("Year", "Month").isin([F.struct(F.lit(y), F.lit(m)) for y, m in months]))
    assert table.count() == kept.count() + spark.read.parquet(landed).count()
    assert glob.glob(os.path.join(tmp_dir, "rep", "part-*"))
    # dedup
    distinct = os.path.join(tmp_dir, "distinct")
    jobs.distinct_flights(spark, flights_path, distinct)
    assert spark.read.parquet(distinct).count() == flights.dropDuplicates().count()
    # validation quarantine
    bad = os.path.join(tmp_dir, "bad")
    jobs.validate(spark, flights_path, os.path.join(base, "airports.parquet"), bad)
    rules = spark.read.parquet(bad).select(F.explode("broken_rules").alias("r")).groupBy("r").count()
    counts = {r.r: r["count"] for r in rules.collect()}
    from tarmac.plans import quality
    want = {r.rule: r.failed for r in quality.validate_flight_records(
        flights, spark.read.parquet(os.path.join(base, "airports.parquet"))).collect() if r.failed}
    assert counts == want
    # upsert into a current table twice: same result, keys kept
    current = os.path.join(tmp_dir, "cur1")
    jobs.upsert_current(spark, flights_path, os.path.join(tmp_dir, "none"), current)
    again = os.path.join(tmp_dir, "cur2")
    jobs.upsert_current(spark, flights_path, current, again)
    assert sorted(map(tuple, spark.read.parquet(again).collect()), key=str) == \
        sorted(map(tuple, spark.read.parquet(current).collect()), key=str)


def test_command_line_help():
    import subprocess
    import sys
    out = subprocess.run([sys.executable, "-m", "tarmac.jobs", "--help"], capture_output=True,
                         text=True, timeout=120)
    assert out.returncode == 0 and "profile" in out.stdout


def test_apply_landed_months_in_place(spark, data_dir, tmp_dir):
    import duckdb
    base = os.path.join(data_dir, "sf0.001")
    flights = spark.read.parquet(os.path.join(base, "flights.parquet"))
    history = os.path.join(tmp_dir, "history")
    flights.write.partitionBy("Year", "Month").parquet(history)
    landing = os.path.join(tmp_dir, "landing")
    os.makedirs(landing)
    p = os.path.join(base, "ontime_archives.parquet")
    for path, content in duckdb.connect().execute(
            f"SELECT path, content FROM read_parquet('{p}')").fetchall():
        with open(os.path.join(landing, os.path.basename(path)), "wb") as fh:
            fh.write(content)
    landed = os.path.join(tmp_dir, "landed")
    jobs.land_archives(spark, landing, landed, os.path.join(tmp_dir, "q"), os.path.join(tmp_dir, "r"))
    months = {(r.Year, r.Month) for r in spark.read.parquet(landed).select("Year", "Month").distinct().collect()}
    untouched = {f: os.path.getmtime(f) for f in glob.glob(f"{history}/Year=2018/Month=*/*.parquet")}
    jobs.apply_landed_months(spark, landed, history)
    jobs.apply_landed_months(spark, landed, history)
    assert {f: os.path.getmtime(f) for f in glob.glob(f"{history}/Year=2018/Month=*/*.parquet")} == untouched
    table = spark.read.parquet(history)
    for year, month in months:
        got = table.filter((F.col("Year") == year) & (F.col("Month") == month)).count()
        want = spark.read.parquet(landed).filter((F.col("Year") == year) & (F.col("Month") == month)).count()
        assert got == want
    assert table.count() == spark.read.parquet(landed).count() + flights.filter(
        ~F.struct("Year", "Month").isin([F.struct(F.lit(y), F.lit(m)) for y, m in months])).count()


def test_stream_job_from_command_line_entry(spark, data_dir, tmp_dir):
    flights = spark.read.parquet(os.path.join(data_dir, "sf0.001", "flights.parquet"))
    loads = os.path.join(tmp_dir, "loads")
    flights.coalesce(1).write.parquet(loads)
    out = os.path.join(tmp_dir, "current")
    jobs.run_stream(spark, "upsert", loads, [out], os.path.join(tmp_dir, "ckpt"))
    from tarmac.plans import quality
    from tarmac.streaming import upsert
    assert upsert.current_flights(spark, out).count() == quality.latest_versions(flights).count()


def test_command_line_profile_end_to_end(data_dir, tmp_dir):
    import subprocess
    import sys
    out = os.path.join(tmp_dir, "cli_report")
    flights = os.path.join(data_dir, "sf0.001", "flights.parquet")
    env = dict(os.environ, PYTHONPATH=os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    done = subprocess.run([sys.executable, "-m", "tarmac", "--master", "local[2]", "profile",
                           flights, out], capture_output=True, text=True, timeout=600, env=env)
    assert done.returncode == 0, done.stderr[-2000:]
    lines = [l for f in sorted(glob.glob(f"{out}/part-*")) for l in open(f)]
    assert lines and all(l.startswith("((") for l in lines)


def test_monthly_files_with_columns_in_another_order(spark, data_dir, tmp_dir):
    from tarmac.plans.boxplots import destination_box_plot_by_year
    table = os.path.join(data_dir, "sf0.01")
    flights = spark.read.parquet(f"{table}/flights.parquet").filter("FlightDate BETWEEN '2018-10-01' AND '2018-11-30'")
    for month, names in ((10, flights.columns), (11, flights.columns[::-1])):
        rows = flights.filter(F.month("FlightDate") == month).select(*names, F.lit(None).cast("string").alias(" "))
        rows.coalesce(2).write.options(header=True, escape='"').csv(f"{tmp_dir}/csv/{month}")
    airports = spark.read.parquet(f"{table}/airports.parquet").select("airport_id", "airport_name")
    airports.write.options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(f"{tmp_dir}/names")
    jobs.main(["destinations", f"{tmp_dir}/csv/*/*.csv", f"{tmp_dir}/names/*.csv", f"{tmp_dir}/out", "--origin", "11292", "--k", "3"])
    found = sorted(map(tuple, spark.read.parquet(f"{tmp_dir}/out").collect()))
    assert found == sorted(map(tuple, destination_box_plot_by_year(flights, airports, 3, 11292).collect())) and found


def test_published_forecasts_are_replaced(spark, data_dir, tmp_dir):
    table, root = os.path.join(data_dir, "sf0.001"), f"{tmp_dir}/published"
    for _ in range(2):
        jobs.main(["publish-forecasts", f"{table}/flights.parquet", f"{table}/forecast_requests.parquet", root])
        jobs.main(["gather-forecasts", root, f"{tmp_dir}/gathered"])
        files = sorted(os.path.relpath(f, root) for f in glob.glob(f"{root}/**", recursive=True) if os.path.isfile(f))
        rows = spark.read.parquet(f"{tmp_dir}/gathered").collect()
        assert files == sorted(f"{r.folder}/part-00000" for r in rows) and rows
    calendar = forecasts.forecast_calendar(*(spark.read.parquet(f"{table}/{t}.parquet") for t in ("flights", "forecast_requests")))
    assert sorted(r.forecast for r in rows) == sorted(r.forecast for r in calendar.collect())
