"""Departure-delay box plots: per date on a route, per named top-k
destination of an airport, and the same for every airport, route and date.

All variants share one shape: count rows per (group, delay value) with a
partial aggregate, rank values inside each group from those counts, and
expand only the outliers back into arrays (see tarmac.operators.boxplot).
Top-k destinations are chosen from the same counts, so flights are scanned
once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.columns import join_values
from tarmac.functions.filters import complete_rows, from_airport, in_year, on_route
from tarmac.operators.boxplot import SUMMARY_COLUMNS, box_plot, box_plot_counts
from tarmac.operators.ranks import COUNT, value_counts


def route_box_plot(flights: DataFrame, origin: int = 11292, dest: int = 13930,
                   year: int = 2018, delayed_only: bool = False) -> DataFrame:
    """Box plot of departure delay per date of ``year`` on one directed
    route. ``delayed_only`` keeps delays above 0 inside each date; a date
    with none gives a row of zeros."""
    rows = complete_rows(in_year(on_route(flights, origin, dest), year),
                         ["FlightDate", "DepDelayMinutes"])
    rows = rows.withColumnRenamed("FlightDate", "flight_date")
    return box_plot(rows, ["flight_date"], "DepDelayMinutes", delayed_only)


def _named(top: DataFrame, airports: DataFrame) -> DataFrame:
    """Inner match of ranked destinations with the airport lookup: an id
    without a lookup row drops out and is not replaced."""
    names = airports.select(F.col("airport_id").alias("dest_id"), "airport_name")
    return top.join(names, "dest_id")


def destination_box_plot(flights: DataFrame, airports: DataFrame, origin: int = 11292,
                         date: str = "2018-11-20", k: int = 50,
                         delayed_only: bool = False) -> DataFrame:
    """Box plots of departure delay to the ``k`` busiest destinations of
    ``origin`` on ``date`` (ranked by all their flights, ties to the smaller
    id), named from the lookup."""
    rows = complete_rows(from_airport(flights, origin, date), ["DestAirportID", "DepDelayMinutes"])
    counts = value_counts(rows.withColumnRenamed("DestAirportID", "dest_id"), ["dest_id"],
                          "DepDelayMinutes")
    per_dest = counts.groupBy("dest_id").agg(F.sum(COUNT).alias("flights"))
    top = per_dest.orderBy(F.desc("flights"), F.asc("dest_id")).limit(k)
    named = _named(top.select("dest_id"), airports)
    kept = counts.join(named.select("dest_id"), "dest_id", "left_semi")
    box = box_plot_counts(kept, ["dest_id"], delayed_only)
    return named.join(box, "dest_id").select("dest_id", "airport_name", *SUMMARY_COLUMNS)


def daily_box_plot_all_airports(flights: DataFrame) -> DataFrame:
    """Box plot per origin airport and date, every group whole."""
    rows = complete_rows(flights, ["OriginAirportID", "FlightDate", "DepDelayMinutes"])
    rows = rows.select(F.col("OriginAirportID").alias("origin_id"),
                       F.col("FlightDate").alias("flight_date"), "DepDelayMinutes")
    return box_plot(rows, ["origin_id", "flight_date"], "DepDelayMinutes")


def route_box_plot_all_routes(flights: DataFrame, year: int = 2018) -> DataFrame:
    """The route box plot for every directed route and date of ``year``."""
    rows = complete_rows(in_year(flights, year),
                         ["FlightDate", "OriginAirportID", "DestAirportID", "DepDelayMinutes"])
    rows = rows.select(F.col("OriginAirportID").alias("origin_id"),
                       F.col("DestAirportID").alias("dest_id"),
                       F.col("FlightDate").alias("flight_date"), "DepDelayMinutes")
    return box_plot(rows, ["origin_id", "dest_id", "flight_date"], "DepDelayMinutes")


def top_k_destination_counts(counts: DataFrame, group: list[str], k: int) -> DataFrame:
    """Value counts of the ``k`` busiest destinations of each ``group``
    (ranked by all their rows, ties to the smaller id), in one pass: a
    per-destination total and a dense rank over the group's destinations are
    windows over the already-reduced counts, partitioned by the group, so
    the box plot that follows needs no further shuffle."""
    per_dest = F.sum(COUNT).over(Window.partitionBy(*group, "dest_id"))
    ranked = counts.withColumn("_flights", per_dest)
    order = Window.partitionBy(*group).orderBy(F.desc("_flights"), F.asc("dest_id"))
    return (ranked.withColumn("_rank", F.dense_rank().over(order))
                  .filter(F.col("_rank") <= k).drop("_rank", "_flights"))


def destination_box_plot_every_origin(flights: DataFrame, airports: DataFrame,
                                      year: int = 2018, k: int = 50,
                                      delayed_only: bool = False) -> DataFrame:
    """Top-k destination box plots for every origin and date of ``year``."""
    rows = complete_rows(in_year(flights, year),
                         ["OriginAirportID", "FlightDate", "DestAirportID", "DepDelayMinutes"])
    rows = rows.select(F.col("OriginAirportID").alias("origin_id"),
                       F.col("FlightDate").alias("flight_date"),
                       F.col("DestAirportID").alias("dest_id"), "DepDelayMinutes")
    keys = ["origin_id", "flight_date", "dest_id"]
    kept = top_k_destination_counts(value_counts(rows, keys, "DepDelayMinutes"),
                                    ["origin_id", "flight_date"], k)
    names = airports.select(F.col("airport_id").alias("dest_id"), "airport_name")
    box = box_plot_counts(kept.join(names.select("dest_id"), "dest_id", "left_semi"), keys,
                          delayed_only)
    return box.join(names, "dest_id").select(*keys, "airport_name", *SUMMARY_COLUMNS)


def destination_box_plot_by_year(flights: DataFrame, airports: DataFrame, k: int = 50, origin: int | None = None,
                                 dest: int | None = None, year: int | None = None, date: str | None = None) -> DataFrame:
    """Box plots of departure delay to the ``k`` busiest destinations of every
    origin and whole year, named from the lookup.

    ``origin``, ``year`` and ``date`` restrict the flights that count; ``dest``
    keeps one destination of the ranked ones. A destination without a lookup
    row drops out and is not replaced."""
    if origin is not None:
        flights = from_airport(flights, origin)
    if year is not None:
        flights = in_year(flights, year)
    if date is not None:
        flights = flights.filter(F.col("FlightDate") == F.lit(date).cast("date"))
    rows = complete_rows(flights, ["OriginAirportID", "FlightDate", "DestAirportID", "DepDelayMinutes"])
    rows = rows.select(F.col("OriginAirportID").alias("origin_id"), F.year("FlightDate").alias("year"),
                       F.col("DestAirportID").alias("dest_id"), "DepDelayMinutes")
    keys = ["origin_id", "year", "dest_id"]
    kept = top_k_destination_counts(value_counts(rows, keys, "DepDelayMinutes"), keys[:2], k)
    if dest is not None:
        kept = kept.filter(F.col("dest_id") == dest)
    return _named(box_plot_counts(kept, keys), airports).select(*keys, "airport_name", *SUMMARY_COLUMNS)


def _double_text(c: str):
    """A double as the JVM prints it (10.0, 13.125)."""
    return F.col(c).cast("double").cast("string")


def box_plot_line(key_text, delayed_only_zero: bool = False):
    """``(KEY,(min,max,median,q1,q3,mean,n,fence,outliers))``; a delayed-only
    row with n = 0 prints its zeros as whole numbers."""
    stats = [_double_text(c) for c in ["min_delay", "max_delay", "median", "q1", "q3",
                                       "mean_delay"]]
    outliers = join_values("outliers")
    body = F.concat_ws(",", *stats, F.col("n").cast("string"), _double_text("fence"), outliers)
    if delayed_only_zero:
        body = F.when(F.col("n") == 0, F.lit("0,0,0,0,0,0,0,0,")).otherwise(body)
    return F.concat(F.lit("("), key_text, F.lit(",("), body, F.lit("))"))


def box_plot_report_text(flights: DataFrame, airports: DataFrame, origin: int = 11292,
                         dest: int = 13930, year: int = 2018, date: str = "2018-11-20",
                         k: int = 50) -> DataFrame:
    """The route and destination box plots as tuple text lines.

    Columns: report ('route_all', 'route_delayed', 'destination_all',
    'destination_delayed'), line_no (from 1 within a report) and line. Route
    lines are keyed by date, destination lines by airport name.
    """
    parts = []
    for delayed in (False, True):
        suffix = "delayed" if delayed else "all"
        route = route_box_plot(flights, origin, dest, year, delayed)
        parts.append(route.select(
            F.lit(f"route_{suffix}").alias("report"),
            F.col("flight_date").cast("string").alias("_k1"), F.lit(0).cast("long").alias("_k2"),
            box_plot_line(F.col("flight_date").cast("string"), delayed).alias("line")))
        dest_box = destination_box_plot(flights, airports, origin, date, k, delayed)
        parts.append(dest_box.select(
            F.lit(f"destination_{suffix}").alias("report"),
            F.col("airport_name").alias("_k1"), F.col("dest_id").alias("_k2"),
            box_plot_line(F.col("airport_name"), delayed).alias("line")))
    lines = parts[0]
    for p in parts[1:]:
        lines = lines.unionByName(p)
    w = Window.partitionBy("report").orderBy("_k1", "_k2")
    return lines.select("report", F.row_number().over(w).cast("long").alias("line_no"), "line")


def _box_sql(keys: str, source: str) -> str:
    """DuckDB box plot over ``source`` (columns keys..., v)."""
    return f"""
WITH s AS (SELECT {keys}, list_sort(list(v)) AS sample, count(*) AS n, avg(v) AS mean_delay
           FROM ({source}) AS src GROUP BY {keys}),
q AS (SELECT *, sample[CAST(floor(n * 0.25) AS BIGINT) + 1] AS q1,
             sample[CAST(floor(n * 0.5) AS BIGINT) + 1] AS median,
             sample[CAST(floor(n * 0.75) AS BIGINT) + 1] AS q3 FROM s),
f AS (SELECT *, q3 + 1.5 * (q3 - q1) AS fence FROM q)
SELECT {keys}, sample[1] AS min_delay, sample[n] AS max_delay, median, q1, q3, mean_delay, n,
       fence, list_filter(sample, lambda x: x > fence) AS outliers
FROM f
"""


def _box_delayed_sql(keys: str, source: str) -> str:
    """Delayed-only DuckDB box plot: the same groups, zeros when emptied."""
    groups = f"SELECT DISTINCT {keys} FROM ({source}) AS g"
    positive = f"SELECT * FROM ({source}) AS p WHERE v > 0"
    join = " AND ".join(f"gr.{k.strip()} = b.{k.strip()}" for k in keys.split(","))
    cols = ", ".join(f"gr.{k.strip()}" for k in keys.split(","))
    return f"""
WITH b AS ({_box_sql(keys, positive)})
SELECT {cols},
  COALESCE(b.min_delay, 0) AS min_delay, COALESCE(b.max_delay, 0) AS max_delay,
  COALESCE(b.median, 0) AS median, COALESCE(b.q1, 0) AS q1, COALESCE(b.q3, 0) AS q3,
  COALESCE(b.mean_delay, 0) AS mean_delay, COALESCE(b.n, 0) AS n, COALESCE(b.fence, 0) AS fence,
  COALESCE(b.outliers, []::DOUBLE[]) AS outliers
FROM ({groups}) AS gr LEFT JOIN b ON {join}
"""


_ROUTE_SOURCE = """SELECT FlightDate AS flight_date, DepDelayMinutes AS v FROM flights
WHERE OriginAirportID = 11292 AND DestAirportID = 13930 AND year(FlightDate) = 2018
  AND FlightDate IS NOT NULL AND DepDelayMinutes IS NOT NULL"""

ROUTE_BOX_PLOT_SQL = _box_sql("flight_date", _ROUTE_SOURCE)
ROUTE_BOX_PLOT_DELAYED_SQL = _box_delayed_sql("flight_date", _ROUTE_SOURCE)

_DEST_ROWS = """SELECT DestAirportID AS dest_id, DepDelayMinutes AS v FROM flights
WHERE OriginAirportID = 11292 AND FlightDate = DATE '2018-11-20'
  AND DestAirportID IS NOT NULL AND DepDelayMinutes IS NOT NULL"""
_DEST_KEPT = f"""SELECT r.dest_id, r.v FROM ({_DEST_ROWS}) AS r
WHERE r.dest_id IN (SELECT dest_id FROM (SELECT dest_id, count(*) AS c FROM ({_DEST_ROWS}) AS x
                    GROUP BY dest_id ORDER BY c DESC, dest_id ASC LIMIT 50) AS t)
  AND r.dest_id IN (SELECT airport_id FROM airports)"""


def _with_names(box_sql: str) -> str:
    return f"""SELECT b.dest_id, a.airport_name, b.min_delay, b.max_delay, b.median, b.q1, b.q3,
       b.mean_delay, b.n, b.fence, b.outliers
FROM ({box_sql}) AS b JOIN airports AS a ON a.airport_id = b.dest_id"""


DESTINATION_BOX_PLOT_SQL = _with_names(_box_sql("dest_id", _DEST_KEPT))
DESTINATION_BOX_PLOT_DELAYED_SQL = _with_names(_box_delayed_sql("dest_id", _DEST_KEPT))

DAILY_BOX_PLOT_ALL_AIRPORTS_SQL = _box_sql("origin_id, flight_date", """
SELECT OriginAirportID AS origin_id, FlightDate AS flight_date, DepDelayMinutes AS v FROM flights
WHERE OriginAirportID IS NOT NULL AND FlightDate IS NOT NULL AND DepDelayMinutes IS NOT NULL""")

ROUTE_BOX_PLOT_ALL_ROUTES_SQL = _box_sql("origin_id, dest_id, flight_date", """
SELECT OriginAirportID AS origin_id, DestAirportID AS dest_id, FlightDate AS flight_date,
       DepDelayMinutes AS v FROM flights
WHERE year(FlightDate) = 2018 AND OriginAirportID IS NOT NULL AND DestAirportID IS NOT NULL
  AND DepDelayMinutes IS NOT NULL""")

_EVERY_ROWS = """SELECT OriginAirportID AS origin_id, FlightDate AS flight_date,
       DestAirportID AS dest_id, DepDelayMinutes AS v FROM flights
WHERE year(FlightDate) = 2018 AND OriginAirportID IS NOT NULL AND DestAirportID IS NOT NULL
  AND DepDelayMinutes IS NOT NULL"""
_EVERY_KEPT = f"""SELECT r.* FROM ({_EVERY_ROWS}) AS r
JOIN (SELECT origin_id, flight_date, dest_id FROM (
        SELECT origin_id, flight_date, dest_id, row_number() OVER (
          PARTITION BY origin_id, flight_date ORDER BY count(*) DESC, dest_id) AS rk
        FROM ({_EVERY_ROWS}) AS x GROUP BY origin_id, flight_date, dest_id) AS t
      WHERE rk <= 50) AS top
  ON top.origin_id = r.origin_id AND top.flight_date = r.flight_date AND top.dest_id = r.dest_id
WHERE r.dest_id IN (SELECT airport_id FROM airports)"""
DESTINATION_BOX_PLOT_EVERY_ORIGIN_SQL = f"""
SELECT b.origin_id, b.flight_date, b.dest_id, a.airport_name, b.min_delay, b.max_delay, b.median,
       b.q1, b.q3, b.mean_delay, b.n, b.fence, b.outliers
FROM ({_box_sql("origin_id, flight_date, dest_id", _EVERY_KEPT)}) AS b
JOIN airports AS a ON a.airport_id = b.dest_id
"""

_YEAR_ROWS = """SELECT OriginAirportID AS origin_id, year(FlightDate)::INT AS year, DestAirportID AS dest_id, DepDelayMinutes AS v
FROM flights WHERE DestAirportID IS NOT NULL AND DepDelayMinutes IS NOT NULL"""
_YEAR_KEPT = f"""SELECT r.* FROM ({_YEAR_ROWS}) AS r
JOIN (SELECT origin_id, year, dest_id FROM ({_YEAR_ROWS}) AS x GROUP BY origin_id, year, dest_id
      QUALIFY row_number() OVER (PARTITION BY origin_id, year ORDER BY count(*) DESC, dest_id) <= 50) AS top
  USING (origin_id, year, dest_id)"""
DESTINATION_BOX_PLOT_BY_YEAR_SQL = f"""
SELECT b.origin_id, b.year, b.dest_id, a.airport_name, b.min_delay, b.max_delay, b.median, b.q1, b.q3, b.mean_delay, b.n,
       b.fence, b.outliers
FROM ({_box_sql("origin_id, year, dest_id", _YEAR_KEPT)}) AS b JOIN airports AS a ON a.airport_id = b.dest_id
"""
