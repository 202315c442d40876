"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from tarmac.schema import FLIGHTS_SCHEMA


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (SparkSession.builder.master("local[4]").appName("tarmac-tests")
               .config("spark.sql.shuffle.partitions", "4")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tarmac-test-ckpt-"))
    return session


@pytest.fixture()
def tmp_dir() -> str:
    return tempfile.mkdtemp(prefix="tarmac-test-")


def flight_rows(spark: SparkSession, rows: list[dict]):
    """A flights DataFrame from partial rows (absent columns are null)."""
    names = [f.name for f in FLIGHTS_SCHEMA.fields]
    full = []
    for r in rows:
        r = dict(r)
        if isinstance(r.get("FlightDate"), str):
            r["FlightDate"] = dt.date.fromisoformat(r["FlightDate"])
        full.append(tuple(r.get(n) for n in names))
    return spark.createDataFrame(full, FLIGHTS_SCHEMA)
