"""Monthly on-time ZIP archives: unpacking, CSV parsing by header,
validation, and typing into flight rows.

Input is a binary-file listing - ``path``, ``modificationTime``, ``length``,
``content`` - as ``spark.read.format("binaryFile")`` produces for a landing
folder. Spark has no ZIP reader, so one Python step (``mapInArrow``) opens
each archive, hashes its bytes and streams every line of its ``.csv``
members out in bounded chunks. Everything after that - CSV field splitting,
binding fields to header names, number checks, typing and de-duplicating
redeliveries - is built-in column expressions.
"""

from __future__ import annotations

import csv
import io
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.schema import CSV_FIELDS_PER_LINE, FLIGHT_TYPES, NUMERIC_FLIGHT_COLUMNS

LINES_SCHEMA = ("path string, readable boolean, members int, member string, "
                "line_number bigint, line string, n_fields int, values array<string>")

#: Lines go out in small groups: with its fields, one takes some ten kilobytes.
_CHUNK = 1_000

# Flights columns read from a monthly CSV (SourceFile and LoadedAt come from
# the member name and the archive's modification time).
BOUND_NAMES = [n for n, _ in FLIGHT_TYPES if n not in ("SourceFile", "LoadedAt")]


_LINES_TYPE = pa.schema([("path", pa.string()), ("readable", pa.bool_()), ("members", pa.int32()),
                         ("member", pa.string()), ("line_number", pa.int64()), ("line", pa.string()),
                         ("n_fields", pa.int32()), ("values", pa.list_(pa.string()))])


def _emit(rows: list[tuple]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(column, field.type) for column, field in zip(zip(*rows), _LINES_TYPE)],
                           schema=_LINES_TYPE)


def split_fields(line: str) -> list[str | None]:
    """CSV fields of one line: double quotes group text holding commas;
    an empty field is null. A line that is no CSV has no fields."""
    try:
        parsed = next(csv.reader([line]), [])
    except csv.Error:
        return []
    return [f if f != "" else None for f in parsed]


def _unzip_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pa.RecordBatch]:
    """One marker row per archive (member null) and one row per data line of
    each ``.csv`` member: its number (the header is line 1), the line without
    its line end, its field count, and the values of the flights columns
    picked by the member's header names (null where the header lacks one)."""
    rows: list[tuple] = []
    for pdf in batches:
        for path, content in zip(pdf["path"], pdf["content"]):
            try:
                archive = zipfile.ZipFile(io.BytesIO(content if content is not None else b""))
                names = archive.namelist()
                # Every member is read once before any line goes out, so a damaged
                # archive lands nothing and no member is held in memory.
                if damaged := archive.testzip():
                    raise zipfile.BadZipFile(damaged)
            except (zipfile.BadZipFile, zlib.error, OSError, EOFError, ValueError, RuntimeError):
                rows.append((path, False, 0, None, None, None, None, None))
                continue
            rows.append((path, True, len(names), None, None, None, None, None))
            for name in names:
                if not name.lower().endswith(".csv"):
                    continue
                with archive.open(name) as raw:
                    text = io.TextIOWrapper(raw, encoding="utf-8", errors="replace", newline="\n")
                    slots: list[int] = []
                    for number, line in enumerate(_physical_lines(text), start=1):
                        if number == 1:
                            slots = header_slots(split_fields(line))
                            continue
                        if line == "":
                            continue
                        fields = split_fields(line)
                        values = [fields[i] if 0 <= i < len(fields) else None for i in slots]
                        rows.append((path, True, len(names), name, number, line, len(fields),
                                     values))
                        if len(rows) >= _CHUNK:
                            yield _emit(rows)
                            rows = []
            if len(rows) >= _CHUNK:
                yield _emit(rows)
                rows = []
    if rows:
        yield _emit(rows)


def header_slots(header: list[str | None]) -> list[int]:
    """Position in the header of each flights column (-1 when absent)."""
    where = {name: i for i, name in enumerate(header) if name}
    return [where.get(name, -1) for name in BOUND_NAMES]


def _physical_lines(text: io.TextIOBase) -> Iterator[str]:
    """Lines split on LF, a trailing CR removed; no empty line after the last
    line end."""
    for line in text:
        if line.endswith("\n"):
            line = line[:-1]
        if line.endswith("\r"):
            line = line[:-1]
        yield line


def _one_by_one(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
    """Each archive alone, so that of a batch only one is copied at a time."""
    for batch in batches:
        for k in range(batch.num_rows):
            yield batch.slice(k, 1).to_pandas()


def archive_lines(archives: DataFrame) -> DataFrame:
    """Every archive's marker row and the data lines of its ``.csv`` members."""
    return archives.select("path", "content").mapInArrow(lambda batches: _unzip_lines(_one_by_one(batches)), LINES_SCHEMA)


def archive_digests(archives: DataFrame) -> DataFrame:
    """(path, modificationTime, digest): SHA-256 of each archive's bytes,
    computed in the scan."""
    return archives.select("path", "modificationTime", F.sha2(F.col("content"), 256).alias("digest"))


def delivery_status(digests: DataFrame) -> DataFrame:
    """Per archive: ``duplicate_of`` = path of the earliest other archive
    with identical bytes (earlier modificationTime, then smaller path), or
    null when the archive is the first delivery of its bytes. The window runs
    over one small row per archive."""
    w = Window.partitionBy("digest").orderBy("modificationTime", "path")
    first_path = F.first("path").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return digests.select(
        "path", "modificationTime", "digest",
        F.when(F.row_number().over(w) > 1, first_path).alias("duplicate_of"))


_NUMERIC_SLOTS = [i for i, n in enumerate(BOUND_NAMES) if n in NUMERIC_FLIGHT_COLUMNS]


def _is_number(text: Column) -> Column:
    return text.isNull() | F.trim(text).rlike(r"^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+))?$")


def classified_lines(lines: DataFrame) -> DataFrame:
    """Data lines with ``reason``: null for a well-formed line (exactly 110
    fields, numeric columns empty or numbers), else 'field_count' or
    'bad_number'."""
    data = lines.filter(F.col("member").isNotNull())
    numbers_ok = F.forall(F.array(*[F.lit(i) for i in _NUMERIC_SLOTS]),
                          lambda i: _is_number(F.get(F.col("values"), i)))
    reason = (F.when(F.col("n_fields") != CSV_FIELDS_PER_LINE, F.lit("field_count"))
               .when(~numbers_ok, F.lit("bad_number")))
    return data.withColumn("reason", reason)


def _typed(text: Column, kind: str) -> Column:
    if kind == "string":
        return text
    if kind == "date":
        return F.try_to_date(text, "yyyy-MM-dd")
    if kind == "timestamp":
        return F.try_to_timestamp(text)
    as_double = text.try_cast("double")
    return as_double if kind == "double" else as_double.cast(kind)


def typed_flight_rows(good: DataFrame) -> DataFrame:
    """Flights-typed columns of well-formed lines, plus ``path``. SourceFile
    is the CSV member's name and LoadedAt the archive's modification time;
    hhmm times stay text."""
    cols = []
    for name, kind in FLIGHT_TYPES:
        if name == "SourceFile":
            cols.append(F.regexp_extract(F.col("member"), r"([^/]+)$", 1).alias(name))
        elif name == "LoadedAt":
            cols.append(F.col("modificationTime").alias(name))
        else:
            cols.append(_typed(F.get(F.col("values"), BOUND_NAMES.index(name)), kind).alias(name))
    return good.select("path", *cols)


class LandingRun:
    """The pieces of one pass over a landing folder's archives.

    ``status`` has one row per archive: its digest and ``duplicate_of`` (the
    earliest other delivery of the same bytes). Only first deliveries not in
    ``seen_digests`` (digests landed earlier) are unpacked, once, into
    ``lines``; ``classified`` marks each data line's problem, ``rows`` types
    the well-formed ones, ``quarantine`` lists problems and ``inventory``
    reports every archive.
    """

    def __init__(self, archives: DataFrame, seen_digests: DataFrame | None = None):
        self.status = delivery_status(archive_digests(archives))
        firsts = self.status.filter(F.col("duplicate_of").isNull())
        if seen_digests is not None:
            firsts = firsts.join(seen_digests, "digest", "left_anti")
        self.unpacked = firsts.select("path", "modificationTime", "digest")
        # One row per archive file, as many as the file listing Spark's scan
        # already keeps on the driver: broadcast so the archive bytes are
        # never shuffled.
        chosen = archives.join(F.broadcast(self.unpacked.select("path")), "path", "left_semi")
        self.lines = archive_lines(chosen).join(F.broadcast(self.unpacked), "path")
        self.classified = classified_lines(self.lines)
        self.rows = typed_flight_rows(self.classified.filter(F.col("reason").isNull()))

    @property
    def quarantine(self) -> DataFrame:
        markers = self.lines.filter(F.col("member").isNull())
        unreadable = markers.filter(~F.col("readable")).select(
            "path", F.lit(None).cast("bigint").alias("line_number"),
            F.lit("unreadable_archive").alias("reason"), F.lit(None).cast("string").alias("raw_line"))
        bad = self.classified.filter(F.col("reason").isNotNull()).select(
            "path", "line_number", "reason", F.col("line").alias("raw_line"))
        return unreadable.unionByName(bad)

    @property
    def inventory(self) -> DataFrame:
        per_digest = self.lines.groupBy("digest").agg(
            F.min(F.when(F.col("member").isNull(), F.col("readable"))).alias("readable"),
            F.max(F.when(F.col("member").isNull(), F.col("members"))).alias("members"),
            F.count(F.col("member")).alias("data_lines"),
            F.count(F.when(F.col("member").isNotNull() & _line_ok(), F.lit(1))).alias("good_lines"))
        # One row per archive digest at most (bounded by the file listing).
        inv = self.status.join(F.broadcast(per_digest), "digest", "left")
        readable = F.coalesce(F.col("readable"), F.lit(False))
        zero = F.lit(0).cast("long")
        return inv.select(
            "path", readable.alias("readable"),
            F.when(readable, F.col("members")).otherwise(F.lit(0)).cast("int").alias("members"),
            F.when(readable, F.col("data_lines")).otherwise(zero).alias("data_lines"),
            F.when(readable, F.col("good_lines")).otherwise(zero).alias("good_lines"),
            F.when(readable, F.col("data_lines") - F.col("good_lines")).otherwise(zero)
             .alias("bad_lines"),
            "duplicate_of")


def _line_ok() -> Column:
    numbers_ok = F.forall(F.array(*[F.lit(i) for i in _NUMERIC_SLOTS]),
                          lambda i: _is_number(F.get(F.col("values"), i)))
    return (F.col("n_fields") == CSV_FIELDS_PER_LINE) & numbers_ok


# Columns of a landed row as reported by the ingest and landing queries.
LANDED_REPORT_COLUMNS = ["path", "Year", "Month", "FlightDate", "Reporting_Airline",
                         "Flight_Number_Reporting_Airline", "OriginAirportID", "DestAirportID",
                         "DepTime", "DepDelayMinutes", "ArrDelayMinutes", "DepDel15"]
