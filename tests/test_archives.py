"""Archive landing checked against a plain-Python reading of the same
archives, plus a hand-made archive with malformed lines."""

from __future__ import annotations

import csv
import datetime as dt
import hashlib
import io
import os
import zipfile

import duckdb
import pandas as pd
import pytest

from tarmac.plans import ingest
from tarmac.schema import CSV_HEADER, NUMERIC_FLIGHT_COLUMNS
from tarmac.sources.archives import _one_by_one, _unzip_lines, archive_lines, classified_lines


def _python_landing(records):
    """(rows, problems, inventory) computed directly with zipfile and csv."""
    firsts = {}
    for path, mtime, content in sorted(records, key=lambda r: (r[1], r[0])):
        firsts.setdefault(hashlib.sha256(content).hexdigest(), path)
    rows, problems, inventory = [], [], {}
    for path, mtime, content in records:
        digest = hashlib.sha256(content).hexdigest()
        dup = firsts[digest] if firsts[digest] != path else None
        try:
            z = zipfile.ZipFile(io.BytesIO(content))
        except zipfile.BadZipFile:
            inventory[path] = (False, 0, 0, 0, 0, dup)
            if dup is None:
                problems.append((path, None, "unreadable_archive", None))
            continue
        data = good = 0
        for name in z.namelist():
            if not name.endswith(".csv"):
                continue
            lines = z.read(name).decode("utf-8").split("\n")
            if lines and lines[-1] == "":
                lines.pop()
            lines = [l[:-1] if l.endswith("\r") else l for l in lines]
            header = next(csv.reader([lines[0]]))
            for no, line in enumerate(lines[1:], start=2):
                if line == "":
                    continue
                data += 1
                fields = next(csv.reader([line]))
                rec = dict(zip(header, fields))
                reason = None
                if len(fields) != len(CSV_HEADER) + 1:
                    reason = "field_count"
                else:
                    for c in NUMERIC_FLIGHT_COLUMNS:
                        v = rec.get(c, "")
                        try:
                            float(v) if v.strip() else None
                        except ValueError:
                            reason = "bad_number"
                            break
                if reason is None:
                    good += 1
                    if dup is None:
                        rows.append((path, rec["FlightDate"], rec["DepDelayMinutes"] or None))
                elif dup is None:
                    problems.append((path, no, reason, line))
        inventory[path] = (True, len(z.namelist()), data, good, data - good, dup)
    return rows, problems, inventory


@pytest.fixture(scope="module")
def archives_dir(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_landing_matches_python_reading(spark, archives_dir):
    p = os.path.join(archives_dir, "ontime_archives.parquet")
    records = duckdb.connect().execute(
        f"SELECT path, modificationTime, content FROM read_parquet('{p}')").fetchall()
    want_rows, want_problems, want_inventory = _python_landing(records)
    archives = spark.read.parquet(p)
    got_rows = ingest.ingest_monthly_archives(archives).collect()
    def key(t):
        return (t[0], t[1], -1.0 if t[2] is None else float(t[2]))
    assert sorted((key((r.path, r.FlightDate.isoformat(), r.DepDelayMinutes)) for r in got_rows)) \
        == sorted(key(t) for t in want_rows)
    got_problems = sorted((r.path, r.line_number, r.reason, r.raw_line)
                          for r in ingest.quarantine_malformed_lines(archives).collect())
    assert got_problems == sorted(want_problems, key=lambda r: (r[0], r[1] or 0))
    got_inv = {r.path: (r.readable, r.members, r.data_lines, r.good_lines, r.bad_lines,
                        r.duplicate_of) for r in ingest.archive_inventory(archives).collect()}
    assert got_inv == want_inventory


def _zip(members: dict[str, str]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, text in members.items():
            z.writestr(name, text)
    return buf.getvalue()


def test_hand_made_archive(spark):
    # Made-up rows for the test: one good line, one with NA in a measure,
    # one cut short, a blank line, and a quoted city name holding a comma.
    header = ",".join(f'"{c}"' for c in CSV_HEADER) + ","
    values = {c: "" for c in CSV_HEADER}
    values.update({"Year": "2019", "Month": "7", "FlightDate": "2019-07-01",
                   "OriginAirportID": "11292", "DestAirportID": "13930", "DepTime": "0005",
                   "DepDelayMinutes": "12.00", "OriginCityName": "Denver, CO",
                   "Reporting_Airline": "ZZ", "Flight_Number_Reporting_Airline": "7"})

    def line(v):
        return ",".join(f'"{v[c]}"' if c in ("OriginCityName", "FlightDate", "DepTime") else v[c]
                        for c in CSV_HEADER) + ","
    good = line(values)
    bad = line({**values, "DepDelayMinutes": "NA"})
    short = good[: len(good) // 2]
    text = "\r\n".join([header, good, bad, "", short, good]) + "\r\n"
    content = _zip({"ontime_2019_07.csv": text, "readme.html": "<html></html>"})
    import datetime as dt
    archives = spark.createDataFrame(
        [("a.zip", dt.datetime(2019, 8, 1), len(content), content),
         ("b.zip", dt.datetime(2019, 8, 2), len(content), content),
         ("c.zip", dt.datetime(2019, 8, 3), 3, b"PK\x03")],
        "path string, modificationTime timestamp, length bigint, content binary")
    rows = ingest.ingest_monthly_archives(archives).collect()
    assert len(rows) == 2 and {r.path for r in rows} == {"a.zip"}
    r = rows[0]
    assert (r.DepTime, r.DepDelayMinutes, r.OriginAirportID, r.Year) == ("0005", 12.0, 11292, 2019)
    problems = sorted((p.path, p.line_number or 0, p.reason)
                      for p in ingest.quarantine_malformed_lines(archives).collect())
    assert problems == [("a.zip", 3, "bad_number"), ("a.zip", 5, "field_count"),
                        ("c.zip", 0, "unreadable_archive")]
    inv = {i.path: i for i in ingest.archive_inventory(archives).collect()}
    assert (inv["a.zip"].data_lines, inv["a.zip"].good_lines, inv["a.zip"].members) == (4, 2, 2)
    assert inv["b.zip"].duplicate_of == "a.zip" and inv["c.zip"].readable is False


def test_damaged_archives_land_nothing(spark):
    # Deliberately corrupted archives and values, made up for the test.
    header = ",".join(f'"{n}"' for n in CSV_HEADER) + ",\r\n"

    def line(delay):
        return ",".join(delay if n == "DepDelayMinutes" else "" for n in CSV_HEADER) + ",\r\n"

    good = _zip({"ontime_2019_07.csv": header + line("5.00") + line("NaN") + line("12D") + line('"' + "x" * 200_000 + '"')})
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("ontime_2019_08.csv", header + "".join(line(f"{k}.00") for k in range(2000)))
    packed = buf.getvalue()
    middle = len(packed) // 3
    broken = packed[:middle] + bytes(64) + packed[middle + 64:]
    wrong_sum = bytearray(good)
    wrong_sum[good.index(b"5.00")] = ord("6")
    files = [("good.zip", good), ("broken.zip", broken), ("sum.zip", bytes(wrong_sum))]
    archives = spark.createDataFrame([(p, dt.datetime(2019, 9, 1), len(c), c) for p, c in files],
                                     "path string, modificationTime timestamp, length bigint, content binary")
    lines = archive_lines(archives)
    landed = classified_lines(lines).groupBy("path", "reason").count().collect()
    assert {(r["path"], r["reason"], r["count"]) for r in landed} == {("good.zip", None, 1), ("good.zip", "bad_number", 2),
                                                                      ("good.zip", "field_count", 1)}
    assert {r.path for r in lines.where("not readable").collect()} == {"broken.zip", "sum.zip"}


def test_lines_leave_in_small_groups():
    text = ",".join(CSV_HEADER) + ",\n" + ("," * len(CSV_HEADER) + "\n") * 5000
    archives = pd.DataFrame({"path": ["a.zip", "b.zip"], "content": [_zip({"a.csv": text}), _zip({"b.csv": text})]})
    sizes = [len(group) for group in _unzip_lines(iter([archives]))]
    assert sum(sizes) == 2 * 5001 and max(sizes) <= 1000


def test_archives_of_a_batch_are_copied_one_by_one():
    import pyarrow as pa
    batch = pa.record_batch({"path": ["a", "b", "c"], "content": [b"1", None, b"3"]})
    assert [(len(x), x["path"][0], x["content"][0]) for x in _one_by_one(iter([batch]))] == [(1, "a", b"1"), (1, "b", None), (1, "c", b"3")]
