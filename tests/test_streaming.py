"""Streaming jobs over flight loads written as files in load order: the
final tables equal their batch counterparts, also across a stop and restart
from the checkpoint."""

from __future__ import annotations

import glob
import os
import time

import pytest
from pyspark.sql import functions as F

from tarmac.plans import profile, quality
from tarmac.streaming import daily_totals, dedup, delay_profile, flights_stream, upsert
from tests.compare import rows


@pytest.fixture(scope="module")
def flights(spark, data_dir):
    return spark.read.parquet(os.path.join(data_dir, "sf0.001", "flights.parquet"))


def _write_loads(flights, folder, parts):
    """Writes ``parts`` consecutive LoadedAt ranges as files with increasing
    modification times; returns the edges used."""
    stamps = sorted(r[0] for r in flights.select("LoadedAt").distinct().collect())
    edges = [stamps[i * len(stamps) // parts] for i in range(parts)] + [None]
    return edges


def _append(flights, folder, lo, hi, stamp):
    part = flights.filter(F.col("LoadedAt") >= lo)
    if hi is not None:
        part = part.filter(F.col("LoadedAt") < hi)
    before = set(os.listdir(folder)) if os.path.exists(folder) else set()
    part.coalesce(1).write.mode("append").parquet(folder)
    for name in set(os.listdir(folder)) - before:
        if name.endswith(".parquet"):
            os.utime(os.path.join(folder, name), (stamp, stamp))


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_profile_stream_with_restart(spark, flights, tmp_dir):
    loads = os.path.join(tmp_dir, "loads")
    edges = _write_loads(flights, loads, 4)
    base = time.time() - 1000
    days, prof, ckpt = (os.path.join(tmp_dir, n) for n in ("days", "prof", "ckpt"))
    for i in range(2):
        _append(flights, loads, edges[i], edges[i + 1], base + i)
    _run(delay_profile.start(flights_stream.read_flight_loads(spark, loads), days, prof, ckpt))
    for i in range(2, 4):
        _append(flights, loads, edges[i], edges[i + 1], base + i)
    _run(delay_profile.start(flights_stream.read_flight_loads(spark, loads), days, prof, ckpt))
    got = delay_profile.current_profile(spark, prof)
    assert rows(got.collect()) == rows(profile.seasonal_delay_profile(flights).collect())


def test_upsert_dedup_and_cutoff_streams(spark, flights, tmp_dir):
    loads = os.path.join(tmp_dir, "loads")
    edges = _write_loads(flights, loads, 3)
    base = time.time() - 1000
    for i in range(3):
        _append(flights, loads, edges[i], edges[i + 1], base + i)
    stream = flights_stream.read_flight_loads(spark, loads)
    cur, c1 = os.path.join(tmp_dir, "cur"), os.path.join(tmp_dir, "c1")
    _run(upsert.start(stream, cur, c1))
    _run(upsert.start(flights_stream.read_flight_loads(spark, loads), cur, c1))
    assert rows(upsert.current_flights(spark, cur).collect()) == \
        rows(quality.latest_versions(flights).collect())
    out, c2 = os.path.join(tmp_dir, "dedup"), os.path.join(tmp_dir, "c2")
    _run(dedup.start(flights_stream.read_flight_loads(spark, loads), out, c2))
    assert dedup.read_table(spark, out).count() == flights.dropDuplicates().count()
    tot, c3 = os.path.join(tmp_dir, "tot"), os.path.join(tmp_dir, "c3")
    _run(daily_totals.start(flights_stream.read_flight_loads(spark, loads), tot, c3))
    kept = daily_totals.kept_rows(flights)
    want = kept.groupBy("OriginAirportID", "FlightDate").count().count()
    assert daily_totals.current_totals(spark, tot).count() == want


def test_archive_landing_stream_restart(spark, data_dir, tmp_dir):
    import duckdb
    from tarmac.plans import ingest
    from tarmac.sources.archives import LANDED_REPORT_COLUMNS
    from tarmac.streaming import archive_landing
    p = os.path.join(data_dir, "sf0.001", "ontime_archives.parquet")
    records = sorted(duckdb.connect().execute(
        f"SELECT path, modificationTime, content FROM read_parquet('{p}')").fetchall(),
        key=lambda r: r[1])
    landing = os.path.join(tmp_dir, "landing")
    os.makedirs(landing)
    table, quarantine, registry, ckpt = (os.path.join(tmp_dir, n) for n in ("t", "q", "r", "c"))
    prefix = "file:" + landing + "/"

    def drop(batch):
        for path, mtime, content in batch:
            full = os.path.join(landing, path.replace("/", "__"))
            with open(full, "wb") as fh:
                fh.write(content)
            os.utime(full, (mtime.timestamp(), mtime.timestamp()))

    def run():
        stream = archive_landing.read_landing(spark, landing, files_per_batch=2)
        stream = stream.withColumn(
            "path", F.regexp_replace(F.substring("path", len(prefix) + 1, 10_000), "__", "/"))
        _run(archive_landing.start(stream, table, quarantine, registry, ckpt))

    drop(records[:3])
    run()
    drop(records[3:])
    run()
    got = archive_landing.landed_rows(spark, table).select(*LANDED_REPORT_COLUMNS)
    want = ingest.ingest_monthly_archives(spark.read.parquet(p))
    assert rows(got.collect()) == rows(want.collect())


def test_compacted_logs_give_the_same_tables(spark, flights, tmp_dir):
    loads = os.path.join(tmp_dir, "loads")
    edges = _write_loads(flights, loads, 5)
    base = time.time() - 1000
    for i in range(5):
        _append(flights, loads, edges[i], edges[i + 1], base + i)
    days, prof, ckpt = (os.path.join(tmp_dir, n) for n in ("days", "prof", "ckpt"))
    _run(delay_profile.start(flights_stream.read_flight_loads(spark, loads), days, prof, ckpt,
                             compact_every=2))
    assert glob.glob(os.path.join(prof + ".base", "upto=*"))
    got = delay_profile.current_profile(spark, prof)
    assert rows(got.collect()) == rows(profile.seasonal_delay_profile(flights).collect())
    cur, c1 = os.path.join(tmp_dir, "cur"), os.path.join(tmp_dir, "c1")
    _run(upsert.start(flights_stream.read_flight_loads(spark, loads), cur, c1, compact_every=2))
    assert rows(upsert.current_flights(spark, cur).collect()) == \
        rows(quality.latest_versions(flights).collect())


def test_cutoff_totals_stream_with_restart(spark, flights, tmp_dir):
    loads = os.path.join(tmp_dir, "loads")
    edges = _write_loads(flights, loads, 4)
    base = time.time() - 1000
    tot, ckpt = os.path.join(tmp_dir, "tot"), os.path.join(tmp_dir, "ckpt")
    for i in range(2):
        _append(flights, loads, edges[i], edges[i + 1], base + i)
    _run(daily_totals.start(flights_stream.read_flight_loads(spark, loads), tot, ckpt))
    for i in range(2, 4):
        _append(flights, loads, edges[i], edges[i + 1], base + i)
    _run(daily_totals.start(flights_stream.read_flight_loads(spark, loads), tot, ckpt))
    kept = daily_totals.kept_rows(flights)
    d = F.col("DepDelayMinutes")
    want = kept.groupBy(F.col("OriginAirportID").alias("origin_id"),
                        F.col("FlightDate").alias("flight_date")).agg(
        F.count(F.lit(1)).alias("flights"), F.count(F.when(d > 0, F.lit(1))).alias("delayed_flights"),
        F.sum(F.when(d > 0, d).otherwise(F.lit(0.0))).alias("delay_minutes"))
    assert rows(daily_totals.current_totals(spark, tot).collect()) == rows(want.collect())


def test_upsert_batches_hold_only_the_columns_it_merges(spark, flights, tmp_dir, monkeypatch):
    loads = os.path.join(tmp_dir, "loads")
    flights.limit(50).coalesce(1).write.parquet(loads)
    seen = []

    def latest(batch):
        seen.append(set(batch.columns))
        return quality.latest_versions(batch)

    monkeypatch.setattr(upsert, "latest_versions", latest)
    _run(upsert.start(flights_stream.read_flight_loads(spark, loads), os.path.join(tmp_dir, "cur"), os.path.join(tmp_dir, "ckpt")))
    assert seen == [set(quality.FLIGHT_KEY) | set(quality.VERSION_COLUMNS)]
