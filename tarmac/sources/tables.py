"""Reading the Parquet tables of a data folder (flights, airports, carriers, ...)."""

from __future__ import annotations

import csv
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tarmac.schema import FLIGHT_TYPES, FLIGHTS_SCHEMA


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` inside data folder ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One Parquet table of a data folder. Filters and projections applied
    later are pushed into the scan by Catalyst."""
    return spark.read.parquet(table_path(base, name))


def read_flights(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "flights")


def read_airports(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "airports")


def _first_lines(spark: SparkSession, files: list[str]) -> list[str]:
    """First line of each file, compressed or not, by the session's own file
    systems. As many lines as the file listing that Spark keeps anyway."""
    jvm, conf = spark._jvm, spark._jsparkSession.sessionState().newHadoopConf()
    codecs = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf)

    def first_line(file: str) -> str:
        path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file))
        stream = path.getFileSystem(conf).open(path)
        codec = codecs.getCodec(path)
        lines = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8"))
        try:
            return lines.readLine() or ""
        finally:
            lines.close()

    with ThreadPoolExecutor(16) as pool:
        return list(pool.map(first_line, files))


def read_flights_csv(spark: SparkSession, path: str) -> DataFrame:
    """Monthly on-time CSV files, each with a header row of its own.

    Files may order their columns differently: those with equal headers are
    read together and fields are bound by name. Every field is read as text
    and cast once: numbers through double so ``1`` and ``1.00`` both read, and
    a malformed number fails the job; hh:mm times stay text. The unnamed
    column after a trailing comma is dropped; a column that a file lacks is
    null there, and one that all lack is left out."""
    files = spark.read.option("recursiveFileLookup", True).text(path).inputFiles()
    by_header = defaultdict(list)
    for file, header in zip(files, _first_lines(spark, files)):
        if header:
            by_header[header.removeprefix("\ufeff")].append(file)
    months = []
    for header, same in sorted(by_header.items()):
        names = [name.strip() or f"_unnamed{k}" for k, name in enumerate(next(csv.reader([header])))]
        schema = StructType([StructField(name, StringType()) for name in names])
        raw = spark.read.schema(schema).options(header=True, recursiveFileLookup=True).csv(same)
        months.append(raw.select(*(_typed(name, kind) for name, kind in FLIGHT_TYPES if name in names)))
    if not months:
        return spark.createDataFrame([], FLIGHTS_SCHEMA)
    flights = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), months)
    return flights.select(*(name for name, _ in FLIGHT_TYPES if name in flights.columns))


def _typed(name: str, kind: str) -> Column:
    c = F.col(f"`{name}`")
    if kind == "date":
        return F.to_date(c).alias(name)
    if kind in ("int", "bigint"):
        return c.cast("double").cast(kind).alias(name)
    return c.cast(kind).alias(name)


def read_airports_csv(spark: SparkSession, path: str) -> DataFrame:
    """An airport lookup CSV with a header row: the first column is the
    numeric airport id and the second its name, whatever their header names."""
    raw = spark.read.option("header", True).csv(path)
    first, second = raw.columns[0], raw.columns[1]
    return raw.select(F.col(f"`{first}`").cast("double").cast("bigint").alias("airport_id"),
                      F.col(f"`{second}`").alias("airport_name"))
