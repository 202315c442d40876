"""Monthly CSV files read by header name, a one-year read, strict number
parsing, the airport lookup by position, and text reports."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from tarmac.jobs import read_flights
from tarmac.schema import CSV_HEADER
from tarmac.sources.reports import write_lines
from tarmac.sources.tables import read_airports_csv


def _line(values: dict[str, str]) -> str:
    quoted = {"FlightDate", "OriginCityName", "DepTime", "CRSDepTime", "Reporting_Airline"}
    return ",".join(f'"{values.get(c, "")}"' if c in quoted else values.get(c, "")
                    for c in CSV_HEADER) + ","


def _write_month(folder: str, year: int, rows: list[dict[str, str]]) -> None:
    os.makedirs(folder, exist_ok=True)
    header = ",".join(f'"{c}"' for c in CSV_HEADER) + ","
    with open(os.path.join(folder, f"ontime_{year}_11.csv"), "w", newline="") as fh:
        fh.write("\r\n".join([header] + [_line(r) for r in rows]) + "\r\n")


def _row(year: int, delay: str) -> dict[str, str]:
    # Made-up flight for the test.
    return {"Year": str(year), "Month": "11", "DayofMonth": "20", "FlightDate": f"{year}-11-20",
            "Reporting_Airline": "ZZ", "OriginAirportID": "11292", "DestAirportID": "13930",
            "OriginCityName": "Denver, CO", "DepTime": "0005", "DepDelayMinutes": delay,
            "DepDel15": "1.00" if delay.replace(".", "").isdigit() and float(delay) >= 15 else "0.00"}


def test_monthly_csv_by_header(spark, tmp_dir):
    folder = os.path.join(tmp_dir, "csv")
    _write_month(folder, 2017, [_row(2017, "12.00"), _row(2017, "")])
    _write_month(folder, 2018, [_row(2018, "30.00")])
    flights = read_flights(spark, os.path.join(folder, "*.csv"))
    got = sorted((r.Year, r.OriginCityName, r.DepTime, r.DepDelayMinutes is None)
                 for r in flights.collect())
    assert got == [(2017, "Denver, CO", "0005", False), (2017, "Denver, CO", "0005", True),
                   (2018, "Denver, CO", "0005", False)]
    assert "_c109" not in flights.columns
    assert read_flights(spark, os.path.join(folder, "*.csv"), year=2018).count() == 1


def test_malformed_number_fails(spark, tmp_dir):
    folder = os.path.join(tmp_dir, "bad")
    _write_month(folder, 2018, [_row(2018, "NA")])
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_flights(spark, os.path.join(folder, "*.csv")).collect()


def test_airport_lookup_by_position(spark, tmp_dir):
    path = os.path.join(tmp_dir, "airports.csv")
    with open(path, "w") as fh:
        fh.write('Code,Description\n10001,"Somewhere, ST: Field"\n10002,Elsewhere\n')
    got = sorted(tuple(r) for r in read_airports_csv(spark, path).collect())
    assert got == [(10001, "Somewhere, ST: Field"), (10002, "Elsewhere")]


def test_single_file_report_in_order(spark, tmp_dir):
    lines = spark.createDataFrame([(3, "c"), (1, "a"), (2, "b")], "line_no long, line string")
    out = os.path.join(tmp_dir, "report")
    write_lines(lines.repartition(3), out, ["line_no"], single_file=True)
    files = glob.glob(f"{out}/part-*")
    assert len(files) == 1 and open(files[0]).read().split() == ["a", "b", "c"]


def _well_formed(line: str) -> bool:
    """110 fields, and every numeric flights column empty or a number."""
    import csv
    from tarmac.schema import NUMERIC_FLIGHT_COLUMNS
    fields = next(csv.reader([line]))
    if len(fields) != len(CSV_HEADER) + 1:
        return False
    record = dict(zip(CSV_HEADER, fields))
    for name in NUMERIC_FLIGHT_COLUMNS:
        value = record.get(name, "").strip()
        if value:
            try:
                float(value)
            except ValueError:
                return False
    return True


def test_landed_archives_and_plain_csv_give_one_profile(spark, data_dir, tmp_dir):
    import hashlib
    import io
    import zipfile

    import duckdb
    from tarmac import jobs
    from tarmac.plans import profile
    from tests.compare import rows
    p = os.path.join(data_dir, "sf0.001", "ontime_archives.parquet")
    records = duckdb.connect().execute(
        f"SELECT path, modificationTime, content FROM read_parquet('{p}') ORDER BY modificationTime, path"
    ).fetchall()
    landing, plain = os.path.join(tmp_dir, "landing"), os.path.join(tmp_dir, "plain")
    os.makedirs(landing)
    os.makedirs(plain)
    seen = set()
    for path, _, content in records:
        with open(os.path.join(landing, os.path.basename(path)), "wb") as fh:
            fh.write(content)
        digest = hashlib.sha256(content).hexdigest()
        if digest in seen:
            continue
        seen.add(digest)
        try:
            z = zipfile.ZipFile(io.BytesIO(content))
        except zipfile.BadZipFile:
            continue
        for name in z.namelist():
            if name.endswith(".csv"):
                text = z.read(name).decode("utf-8")
                lines = [l for l in text.split("\r\n") if l]
                header, body = lines[0], lines[1:]
                good = [line for line in body if _well_formed(line)]
                with open(os.path.join(plain, f"{digest[:8]}_{name}"), "w") as fh:
                    fh.write("\r\n".join([header] + good) + "\r\n")
    table = os.path.join(tmp_dir, "landed")
    jobs.land_archives(spark, landing, table, os.path.join(tmp_dir, "q"), os.path.join(tmp_dir, "r"))
    from_landing = profile.seasonal_delay_profile(spark.read.parquet(table))
    from_csv = profile.seasonal_delay_profile(read_flights(spark, os.path.join(plain, "*.csv")))
    assert rows(from_landing.collect()) == rows(from_csv.collect())
