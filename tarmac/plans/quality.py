"""Data-quality checks of the flight history: null profile, rule
validation, unknown airports, repeated rows, late corrections, and the
current version of every flight.

All checks are single aggregations (or one shuffle on the row itself for
repeat detection); per-rule results are unpivoted from one aggregate row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.schema import FLIGHT_TYPES

FLIGHT_KEY = ["FlightDate", "Reporting_Airline", "Flight_Number_Reporting_Airline",
              "OriginAirportID"]


def column_null_profile(flights: DataFrame) -> DataFrame:
    """Null count and share for every column of the table, in one pass."""
    counts = flights.agg(F.count(F.lit(1)).alias("_rows"),
                         *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}")
                           for i, c in enumerate(flights.columns)])
    per_col = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("nulls"))
                                  for i, c in enumerate(flights.columns)]))
    return (counts.select(F.col("_rows").alias("rows"), per_col.alias("c"))
                  .select("c.column_name", "rows", "c.nulls",
                          (F.col("c.nulls") / F.col("rows")).alias("null_share")))


def unknown_airport_ids(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Airport ids used by flights with no lookup row, with their uses."""
    uses = flights.select(
        F.explode(F.array(F.struct(F.col("OriginAirportID").alias("airport_id"),
                                   F.lit(1).alias("o"), F.lit(0).alias("d")),
                          F.struct(F.col("DestAirportID").alias("airport_id"),
                                   F.lit(0).alias("o"), F.lit(1).alias("d")))).alias("u"))
    per_id = (uses.select("u.*").filter(F.col("airport_id").isNotNull())
                  .groupBy("airport_id").agg(F.sum("o").cast("long").alias("as_origin"),
                                             F.sum("d").cast("long").alias("as_dest")))
    return per_id.join(airports.select("airport_id"), "airport_id", "left_anti")


def _file_month(source_file: Column) -> Column:
    """First day of the month named in ``ontime_YYYY_MM.csv``."""
    ym = F.regexp_extract(source_file, r"(\d{4})_(\d{2})", 0)
    return F.to_date(F.concat(F.regexp_replace(ym, "_", "-"), F.lit("-01")))


def late_corrections_report(flights: DataFrame) -> DataFrame:
    """Per monthly file: rows, rows about flights of earlier months, and the
    earliest such flight date."""
    fm = _file_month(F.col("SourceFile"))
    late = F.col("FlightDate") < fm
    g = flights.groupBy("SourceFile").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(late, F.lit(1))).alias("late_rows"),
        F.min(F.when(late, F.col("FlightDate"))).alias("oldest_flight_date"))
    return g.select(F.col("SourceFile").alias("source_file"),
                    _file_month(F.col("SourceFile")).alias("file_month"),
                    "rows", "late_rows", "oldest_flight_date")


def distinct_rows(flights: DataFrame) -> DataFrame:
    """Each distinct full row once (null equals null)."""
    return flights.dropDuplicates()


def row_digest(df: DataFrame) -> Column:
    """128-bit digest of a whole row, as two 64-bit hashes. Nulls are marked per
    column so they cannot shift into another column, and -0.0 counts as 0.0, as
    in equal rows. The second hash starts from another value, so rows that
    collide in one hash do not in the other."""
    parts = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(c == 0, F.lit(0.0)).otherwise(c)
        parts.append(F.struct(c.isNull().alias("n"), c.alias("v")))
    row = F.struct(*parts)
    return F.struct(F.xxhash64(row).alias("first"), F.xxhash64(F.lit("second"), row).alias("second"))


def drop_duplicate_flight_rows(flights: DataFrame) -> DataFrame:
    """Per monthly file: rows, distinct full rows and repeated rows. Rows are
    told apart by their digest, so one scan shuffles only digests."""
    per_row = (flights.select("SourceFile", row_digest(flights).alias("digest"))
                      .groupBy("SourceFile", "digest").agg(F.count(F.lit(1)).alias("n")))
    return per_row.groupBy(F.col("SourceFile").alias("source_file")).agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
        (F.sum("n") - F.count(F.lit(1))).alias("repeated_rows"))


def _null_lowest(c: str) -> list[Column]:
    return [F.col(c).isNotNull().alias(f"_has_{c}"), F.col(c)]


def version_order(df: DataFrame) -> Column:
    """Sort key of a flight's reported versions: later LoadedAt, then the
    greater SourceFile, then the greater DepDelayMinutes (null lowest).
    Versions still tied are ordered by ArrDelayMinutes and Cancelled (null
    lowest) so the choice is repeatable."""
    return F.struct(F.col("LoadedAt"), F.col("SourceFile"), *_null_lowest("DepDelayMinutes"),
                    *_null_lowest("ArrDelayMinutes"), *_null_lowest("Cancelled"))


VERSION_COLUMNS = ["SourceFile", "LoadedAt", "DepDelayMinutes", "ArrDelayMinutes", "Cancelled"]


def latest_versions(flights: DataFrame) -> DataFrame:
    """The latest reported version of every flight key, chosen by
    :func:`version_order` with ``max_by`` (a partial aggregate, so a flight
    reported many times never needs its versions sorted)."""
    payload = F.struct(*[F.col(c) for c in VERSION_COLUMNS])
    g = flights.groupBy(*FLIGHT_KEY).agg(F.max_by(payload, version_order(flights)).alias("v"))
    return g.select(F.col("FlightDate").alias("flight_date"),
                    F.col("Reporting_Airline").alias("reporting_airline"),
                    F.col("Flight_Number_Reporting_Airline").alias("flight_number"),
                    F.col("OriginAirportID").alias("origin_id"),
                    F.col("v.SourceFile").alias("source_file"),
                    F.col("v.LoadedAt").alias("loaded_at"),
                    F.col("v.DepDelayMinutes").alias("dep_delay_minutes"),
                    F.col("v.ArrDelayMinutes").alias("arr_delay_minutes"),
                    F.col("v.Cancelled").alias("cancelled"))


def restated_delay_figures(flights: DataFrame) -> DataFrame:
    """Per origin, year and month: how far late corrections moved the mean
    departure delay from what was first reported. First and current version of
    a flight are the ends of its versions by load time, file and delay."""
    order = F.struct("LoadedAt", "SourceFile", *_null_lowest("DepDelayMinutes"))
    versions = flights.groupBy(*FLIGHT_KEY).agg(F.min_by("DepDelayMinutes", order).alias("first"),
                                                F.max_by("DepDelayMinutes", order).alias("current"))
    months = versions.groupBy(F.col("OriginAirportID").alias("origin_id"), F.year("FlightDate").alias("year"),
                              F.month("FlightDate").alias("month")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(~F.col("first").eqNullSafe(F.col("current"))).alias("restated"),
        F.avg("first").alias("first_mean"), F.avg("current").alias("current_mean"))
    return months.withColumn("change", F.col("current_mean") - F.col("first_mean"))


RESTATED_DELAY_FIGURES_SQL = """
WITH v AS (
  SELECT *, row_number() OVER (k ORDER BY LoadedAt NULLS FIRST, SourceFile NULLS FIRST,
                                          DepDelayMinutes NULLS FIRST) AS a,
         row_number() OVER (k ORDER BY LoadedAt DESC NULLS LAST, SourceFile DESC NULLS LAST,
                                       DepDelayMinutes DESC NULLS LAST) AS z
  FROM flights
  WINDOW k AS (PARTITION BY FlightDate, Reporting_Airline, Flight_Number_Reporting_Airline, OriginAirportID)),
f AS (SELECT OriginAirportID AS origin_id, FlightDate, max(DepDelayMinutes) FILTER (WHERE a = 1) AS d0,
             max(DepDelayMinutes) FILTER (WHERE z = 1) AS d1
      FROM v GROUP BY OriginAirportID, FlightDate, Reporting_Airline, Flight_Number_Reporting_Airline)
SELECT origin_id, year(FlightDate) AS year, month(FlightDate) AS month, count(*) AS flights,
       count(*) FILTER (WHERE d0 IS DISTINCT FROM d1) AS restated, avg(d0) AS first_mean,
       avg(d1) AS current_mean, avg(d1) - avg(d0) AS change
FROM f GROUP BY 1, 2, 3
"""

CURRENT_KEY = ["flight_date", "reporting_airline", "flight_number", "origin_id"]


def current_version_order() -> Column:
    """:func:`version_order` over the current-flights table's column names."""
    return F.struct(F.col("loaded_at"), F.col("source_file"),
                    *_null_lowest("dep_delay_minutes"), *_null_lowest("arr_delay_minutes"),
                    *_null_lowest("cancelled"))


def upsert_current(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Merges new versions into a current-flights table: a key's stored row
    is replaced only by a later version; new keys are inserted; nothing is
    deleted. Both inputs have the current-flights columns."""
    both = current.unionByName(updates)
    cols = [c for c in both.columns if c not in CURRENT_KEY]
    g = both.groupBy(*CURRENT_KEY).agg(
        F.max_by(F.struct(*cols), current_version_order()).alias("v"))
    return g.select(*CURRENT_KEY, *[F.col(f"v.{c}").alias(c) for c in cols])


def _is_hhmm(c: Column) -> Column:
    """Four digits, minutes below 60, value 0001 to 2400."""
    return (F.coalesce(c.rlike(r"^[0-9]{4}$"), F.lit(False))
            & (F.substring(c, 3, 2).try_cast("int") < 60)
            & (c.try_cast("int") >= 1) & (c.try_cast("int") <= 2400))


# Consistency rules of the data dictionary, in report order.
RULES = ["date_parts", "dep_minutes", "dep_flag", "time_text", "cancelled_departed",
         "cause_sum", "unknown_airport"]


def rule_failures(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Every flights row with one boolean column per rule (true = broken).
    The lookup is matched twice with left joins; Spark broadcasts it when
    its size estimate is under the broadcast threshold."""
    known_o = airports.select(F.col("airport_id").alias("_o_id"), F.lit(True).alias("_o_known"))
    known_d = airports.select(F.col("airport_id").alias("_d_id"), F.lit(True).alias("_d_known"))
    df = (flights.join(known_o, flights.OriginAirportID == known_o._o_id, "left")
                 .join(known_d, F.col("DestAirportID") == known_d._d_id, "left"))
    dd, dm = F.col("DepDelay"), F.col("DepDelayMinutes")
    causes = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in
                  ["CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay"]),
                 F.lit(0.0))
    flag = F.when(dm >= 15, F.lit(1.0)).otherwise(F.lit(0.0))
    checks = {
        "date_parts": ~F.coalesce((F.col("Year") == F.year("FlightDate"))
                                  & (F.col("Month") == F.month("FlightDate"))
                                  & (F.col("DayofMonth") == F.dayofmonth("FlightDate")), F.lit(False)),
        "dep_minutes": F.coalesce(dd.isNotNull() & dm.isNotNull()
                                  & (dm != F.greatest(dd, F.lit(0.0))), F.lit(False)),
        "dep_flag": dm.isNotNull() & (F.col("DepDel15").isNull()
                                      | F.coalesce(F.col("DepDel15") != flag, F.lit(True))),
        "time_text": ~_is_hhmm(F.col("CRSDepTime"))
                     | (F.col("DepTime").isNotNull() & ~_is_hhmm(F.col("DepTime"))),
        "cancelled_departed": F.coalesce((F.col("Cancelled") == 1) & dm.isNotNull(), F.lit(False)),
        "cause_sum": F.coalesce((F.col("ArrDel15") == 1)
                                & ~F.coalesce(causes == F.col("ArrDelayMinutes"), F.lit(False)),
                                F.lit(False)),
        "unknown_airport": F.col("_o_known").isNull() | F.col("_d_known").isNull(),
    }
    return df.select(*[F.col(f"`{c}`") for c in flights.columns],
                     *[F.coalesce(cond, F.lit(True)).alias(f"fails_{r}") if r == "time_text"
                       else cond.alias(f"fails_{r}") for r, cond in checks.items()])


def validate_flight_records(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Rows checked and failed for each of the seven rules (always 7 rows)."""
    marked = rule_failures(flights, airports)
    totals = marked.agg(F.count(F.lit(1)).alias("checked"),
                        *[F.count_if(F.col(f"fails_{r}")).alias(r) for r in RULES])
    per_rule = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).alias("failed"))
                                   for r in RULES]))
    return (totals.select("checked", per_rule.alias("x"))
                  .select("x.rule", "checked", "x.failed"))


def quarantined_rows(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Failing rows with the names of the rules they break."""
    marked = rule_failures(flights, airports)
    broken = F.filter(F.array(*[F.when(F.col(f"fails_{r}"), F.lit(r)) for r in RULES]),
                      lambda x: x.isNotNull())
    return (marked.withColumn("broken_rules", broken)
                  .filter(F.size("broken_rules") > 0)
                  .drop(*[f"fails_{r}" for r in RULES]))


COLUMN_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS column_name, count(*) AS rows, count(*) - count(\"{name}\") AS nulls, "
    f"(count(*) - count(\"{name}\")) / count(*) AS null_share FROM flights"
    for name, _ in FLIGHT_TYPES)

UNKNOWN_AIRPORT_IDS_SQL = """
WITH u AS (SELECT OriginAirportID AS airport_id, 1 AS o, 0 AS d FROM flights
           UNION ALL SELECT DestAirportID, 0, 1 FROM flights)
SELECT airport_id, CAST(sum(o) AS BIGINT) AS as_origin, CAST(sum(d) AS BIGINT) AS as_dest
FROM u WHERE airport_id IS NOT NULL AND airport_id NOT IN (SELECT airport_id FROM airports)
GROUP BY 1
"""

LATE_CORRECTIONS_REPORT_SQL = """
WITH f AS (SELECT *, CAST(replace(regexp_extract(SourceFile, '(\\d{4})_(\\d{2})', 0), '_', '-') || '-01' AS DATE) AS fm
           FROM flights)
SELECT SourceFile AS source_file, any_value(fm) AS file_month, count(*) AS rows,
       count(*) FILTER (WHERE FlightDate < fm) AS late_rows,
       min(FlightDate) FILTER (WHERE FlightDate < fm) AS oldest_flight_date
FROM f GROUP BY SourceFile
"""

DROP_DUPLICATE_FLIGHT_ROWS_SQL = """
WITH d AS (SELECT DISTINCT * FROM flights)
SELECT t.SourceFile AS source_file, t.rows, d2.distinct_rows, t.rows - d2.distinct_rows AS repeated_rows
FROM (SELECT SourceFile, count(*) AS rows FROM flights GROUP BY 1) AS t
JOIN (SELECT SourceFile, count(*) AS distinct_rows FROM d GROUP BY 1) AS d2
  ON t.SourceFile IS NOT DISTINCT FROM d2.SourceFile
"""

LATEST_FLIGHT_VERSIONS_SQL = """
SELECT FlightDate AS flight_date, Reporting_Airline AS reporting_airline,
       Flight_Number_Reporting_Airline AS flight_number, OriginAirportID AS origin_id,
       SourceFile AS source_file, LoadedAt AS loaded_at, DepDelayMinutes AS dep_delay_minutes,
       ArrDelayMinutes AS arr_delay_minutes, Cancelled AS cancelled
FROM (SELECT *, row_number() OVER (
        PARTITION BY FlightDate, Reporting_Airline, Flight_Number_Reporting_Airline, OriginAirportID
        ORDER BY LoadedAt DESC, SourceFile DESC, DepDelayMinutes DESC NULLS LAST,
                 ArrDelayMinutes DESC NULLS LAST, Cancelled DESC NULLS LAST) AS rn
      FROM flights) AS v
WHERE rn = 1
"""

VALIDATE_FLIGHT_RECORDS_SQL = """
WITH f AS (
  SELECT *,
    (CRSDepTime IS NULL OR NOT regexp_full_match(CRSDepTime, '[0-9]{4}')
       OR CAST(substr(CRSDepTime, 3, 2) AS INT) >= 60 OR CAST(CRSDepTime AS INT) NOT BETWEEN 1 AND 2400)
    OR (DepTime IS NOT NULL AND (NOT regexp_full_match(DepTime, '[0-9]{4}')
       OR CAST(substr(DepTime, 3, 2) AS INT) >= 60 OR CAST(DepTime AS INT) NOT BETWEEN 1 AND 2400))
      AS bad_time
  FROM flights),
c AS (
  SELECT count(*) AS checked,
    count(*) FILTER (WHERE NOT COALESCE(Year = year(FlightDate) AND Month = month(FlightDate)
                                        AND DayofMonth = day(FlightDate), false)) AS date_parts,
    count(*) FILTER (WHERE DepDelay IS NOT NULL AND DepDelayMinutes IS NOT NULL
                       AND DepDelayMinutes <> greatest(DepDelay, 0)) AS dep_minutes,
    count(*) FILTER (WHERE DepDelayMinutes IS NOT NULL AND (DepDel15 IS NULL OR
                       DepDel15 <> CASE WHEN DepDelayMinutes >= 15 THEN 1 ELSE 0 END)) AS dep_flag,
    count(*) FILTER (WHERE bad_time) AS time_text,
    count(*) FILTER (WHERE Cancelled = 1 AND DepDelayMinutes IS NOT NULL) AS cancelled_departed,
    count(*) FILTER (WHERE ArrDel15 = 1 AND NOT COALESCE(
        COALESCE(CarrierDelay, 0) + COALESCE(WeatherDelay, 0) + COALESCE(NASDelay, 0)
        + COALESCE(SecurityDelay, 0) + COALESCE(LateAircraftDelay, 0) = ArrDelayMinutes, false)) AS cause_sum,
    count(*) FILTER (WHERE OriginAirportID IS NULL OR DestAirportID IS NULL
        OR OriginAirportID NOT IN (SELECT airport_id FROM airports)
        OR DestAirportID NOT IN (SELECT airport_id FROM airports)) AS unknown_airport
  FROM f)
SELECT rule, checked, failed FROM c
UNPIVOT (failed FOR rule IN (date_parts, dep_minutes, dep_flag, time_text, cancelled_departed,
                             cause_sum, unknown_airport))
"""
