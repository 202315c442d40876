"""Operational analytics over the flight history: rankings, hour-of-day and
day-of-week patterns, taxi times, delay causes, cancellations and monthly
scorecards.

Every analysis aggregates first (partial aggregation on the map side, so a
busy airport never lands whole in one task) and ranks or windows only the
aggregated rows, whose count is bounded by airports, carriers, routes or
calendar days rather than by flights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.columns import percent, ratio_or_null
from tarmac.functions.filters import non_null

def _delay():
    return F.col("DepDelayMinutes")


def _late_count():
    return F.count(F.when(_delay() > 0, F.lit(1)))


def taxi_time_by_airport(flights: DataFrame) -> DataFrame:
    """Mean taxi-out time as origin and taxi-in time as destination, for every
    airport id seen on either side. Each flight is viewed once from each end
    and one aggregation per airport covers both, so flights are scanned and
    shuffled once."""
    ends = flights.select(F.explode(F.array(
        F.struct(F.col("OriginAirportID").alias("airport_id"), F.col("TaxiOut").alias("taxi_out"),
                 F.lit(None).cast("double").alias("taxi_in")),
        F.struct(F.col("DestAirportID").alias("airport_id"), F.lit(None).cast("double").alias("taxi_out"),
                 F.col("TaxiIn").alias("taxi_in")))).alias("e")).select("e.*")
    return (ends.filter(F.col("airport_id").isNotNull())
                .groupBy("airport_id")
                .agg(F.count("taxi_out").alias("taxi_out_flights"), F.avg("taxi_out").alias("taxi_out_mean"),
                     F.count("taxi_in").alias("taxi_in_flights"), F.avg("taxi_in").alias("taxi_in_mean")))


def taxi_out_trend(flights: DataFrame) -> DataFrame:
    """Per origin and year: flights with a taxi-out time, their mean, and
    the change from the same origin's mean a year earlier (null when it has
    no taxi-out times that year) - congestion building up or easing."""
    rows = non_null(flights, ["OriginAirportID", "Year", "TaxiOut"])
    g = rows.groupBy(F.col("OriginAirportID").alias("origin_id"),
                     F.col("Year").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("flights"), F.avg("TaxiOut").alias("mean_taxi_out"))
    prev = F.max("mean_taxi_out").over(
        Window.partitionBy("origin_id").orderBy("year").rangeBetween(-1, -1))
    return g.select("origin_id", "year", "flights", "mean_taxi_out",
                    (F.col("mean_taxi_out") - prev).alias("change"))


def city_market_profile(flights: DataFrame) -> DataFrame:
    """Departure delay per origin city market and month of year."""
    rows = non_null(flights, ["OriginCityMarketID", "FlightDate", "DepDelayMinutes"])
    g = rows.groupBy(F.col("OriginCityMarketID").alias("market_id"),
                     F.month("FlightDate").alias("month")).agg(
        F.count_distinct("OriginAirportID").alias("airports"),
        F.count(F.lit(1)).alias("flights"), _late_count().alias("delayed_flights"),
        F.avg(_delay()).alias("mean_delay"))
    return g.select("market_id", "month", "airports", "flights", "delayed_flights",
                    percent("delayed_flights", "flights").alias("pct_delayed"), "mean_delay")


def busiest_routes(flights: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` busiest directed routes with their mean departure delay.
    The cut is a per-partition top-k merged once (no full sort)."""
    rows = non_null(flights, ["OriginAirportID", "DestAirportID"])
    routes = rows.groupBy(F.col("OriginAirportID").alias("origin_id"),
                          F.col("DestAirportID").alias("dest_id")).agg(
        F.count(F.lit(1)).alias("flights"), F.avg(_delay()).alias("mean_dep_delay"))
    order = [F.desc("flights"), F.asc("origin_id"), F.asc("dest_id")]
    top = routes.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "origin_id", "dest_id", "flights", "mean_dep_delay")


def delay_group_histogram(flights: DataFrame) -> DataFrame:
    """Departures per 15-minute delay band for every origin airport."""
    rows = non_null(flights, ["OriginAirportID", "DepartureDelayGroups"])
    g = rows.groupBy(F.col("OriginAirportID").alias("origin_id"),
                     F.col("DepartureDelayGroups").alias("delay_group")).agg(
        F.count(F.lit(1)).alias("flights"))
    total = F.sum("flights").over(Window.partitionBy("origin_id"))
    return g.select("origin_id", F.col("delay_group").cast("int"), "flights",
                    (F.col("flights") / total).alias("share"))


def year_over_year_delay_change(flights: DataFrame) -> DataFrame:
    """Mean departure delay per origin and year, and its change from the
    year before (null when the origin has no rows that year)."""
    rows = non_null(flights, ["OriginAirportID", "Year", "DepDelayMinutes"])
    g = rows.groupBy(F.col("OriginAirportID").alias("origin_id"),
                     F.col("Year").alias("year")).agg(
        F.count(F.lit(1)).alias("flights"), F.avg(_delay()).alias("mean_delay"),
        _late_count().alias("late"))
    prev_year = Window.partitionBy("origin_id").orderBy("year").rangeBetween(-1, -1)
    prev = F.max("mean_delay").over(prev_year)
    return g.select("origin_id", F.col("year").cast("int"), "flights", "mean_delay",
                    percent("late", "flights").alias("pct_delayed"),
                    prev.alias("prev_mean_delay"), (F.col("mean_delay") - prev).alias("change"))


def day_of_week_delay(flights: DataFrame) -> DataFrame:
    """Mean departure delay by day of week and scheduled hour block."""
    rows = non_null(flights, ["DayOfWeek", "DepTimeBlk", "DepDelayMinutes"])
    g = rows.groupBy(F.col("DayOfWeek").alias("day_of_week"),
                     F.col("DepTimeBlk").alias("dep_time_blk")).agg(
        F.count(F.lit(1)).alias("flights"), F.avg(_delay()).alias("mean_delay"),
        _late_count().alias("late"))
    return g.select(F.col("day_of_week").cast("int"), "dep_time_blk", "flights", "mean_delay",
                    percent("late", "flights").alias("pct_delayed"))


def air_time_recovery(flights: DataFrame) -> DataFrame:
    """Per directed route: mean minutes made up in the air, and the share of
    late departures (over 15 minutes) that arrived less late than they left."""
    rows = non_null(flights, ["OriginAirportID", "DestAirportID", "DepDelay", "ArrDelay"])
    dep, arr = F.col("DepDelay"), F.col("ArrDelay")
    g = rows.groupBy(F.col("OriginAirportID").alias("origin_id"),
                     F.col("DestAirportID").alias("dest_id")).agg(
        F.count(F.lit(1)).alias("flights"), F.avg(dep - arr).alias("mean_recovered"),
        F.count(F.when(dep > 15, F.lit(1))).alias("late_departures"),
        F.count(F.when((dep > 15) & (arr < dep), F.lit(1))).alias("recovered"))
    return g.select("origin_id", "dest_id", "flights", "mean_recovered", "late_departures",
                    ratio_or_null("recovered", "late_departures").alias("recovered_share"))


def diverted_flight_summary(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Diverted flights per route and first diversion airport, named."""
    rows = non_null(flights.filter(F.col("Diverted") == 1), ["OriginAirportID", "DestAirportID"])
    g = rows.groupBy(F.col("OriginAirportID").alias("origin_id"),
                     F.col("DestAirportID").alias("dest_id"),
                     F.col("Div1AirportID").alias("div_airport_id")).agg(
        F.count(F.lit(1)).alias("diversions"))
    names = airports.select(F.col("airport_id").alias("div_airport_id"),
                            F.col("airport_name").alias("div_airport_name"))
    return g.join(names, "div_airport_id", "left").select(
        "origin_id", "dest_id", "div_airport_id", "diversions", "div_airport_name")


def rolling_30_day_delay(flights: DataFrame, days: int = 30) -> DataFrame:
    """Trailing ``days``-day departure-delay level per origin and flight date.

    Daily totals come first; the window then slides over at most one row per
    calendar day of an airport, never over its flights.
    """
    rows = non_null(flights, ["OriginAirportID", "FlightDate", "DepDelayMinutes"])
    daily = rows.groupBy(F.col("OriginAirportID").alias("origin_id"),
                         F.col("FlightDate").alias("flight_date")).agg(
        F.count(F.lit(1)).alias("f"), F.sum(_delay()).alias("m"), _late_count().alias("d"))
    day_no = F.unix_date("flight_date")
    w = Window.partitionBy("origin_id").orderBy(day_no).rangeBetween(-(days - 1), 0)
    f30, m30, d30 = F.sum("f").over(w), F.sum("m").over(w), F.sum("d").over(w)
    return daily.select("origin_id", "flight_date", f30.alias("flights_30d"),
                        (m30 / f30).alias("mean_delay_30d"),
                        (F.lit(100.0) * d30 / f30).alias("pct_delayed_30d"))


def carrier_share_by_airport(flights: DataFrame) -> DataFrame:
    """Each carrier's share of departures per origin and year, ranked."""
    rows = non_null(flights, ["OriginAirportID", "Reporting_Airline", "Year"])
    g = rows.groupBy(F.col("OriginAirportID").alias("origin_id"), F.col("Year").alias("year"),
                     F.col("Reporting_Airline").alias("carrier")).agg(
        F.count(F.lit(1)).alias("flights"))
    grp = Window.partitionBy("origin_id", "year")
    return g.select("origin_id", F.col("year").cast("int"), "carrier", "flights",
                    (F.col("flights") / F.sum("flights").over(grp)).alias("share"),
                    F.rank().over(grp.orderBy(F.desc("flights"))).cast("int").alias("rank"))


def least_delayed_airports(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Origins ranked by delayed share of departures, least delayed first.
    The rank is taken over one row per airport."""
    rows = non_null(flights, ["OriginAirportID", "DepDelayMinutes"])
    g = rows.groupBy(F.col("OriginAirportID").alias("origin_id")).agg(
        F.count(F.lit(1)).alias("flights"), _late_count().alias("delayed_flights"))
    g = g.withColumn("pct_delayed", percent("delayed_flights", "flights"))
    names = airports.select(F.col("airport_id").alias("origin_id"), "airport_name")
    ranked = g.withColumn("rank", F.rank().over(Window.orderBy("pct_delayed")).cast("int"))
    return ranked.join(names, "origin_id", "left").select(
        "origin_id", "airport_name", "flights", "delayed_flights", "pct_delayed", "rank")


def _block_means(rows: DataFrame, key: str, key_alias: str) -> DataFrame:
    return rows.groupBy(F.col(key).alias(key_alias), F.col("DepTimeBlk").alias("block")).agg(
        F.count(F.lit(1)).alias("flights"), F.avg(_delay()).alias("mean"))


def best_departure_hour_by_airport(flights: DataFrame) -> DataFrame:
    """Per origin: the scheduled hour block with the lowest and the highest
    mean departure delay (ties to the block whose text sorts first)."""
    rows = non_null(flights, ["OriginAirportID", "DepTimeBlk", "DepDelayMinutes"])
    blocks = _block_means(rows, "OriginAirportID", "origin_id")
    ends = blocks.groupBy("origin_id").agg(
        F.min(F.struct("mean", "block", "flights")).alias("b"),
        F.min(F.struct((-F.col("mean")).alias("less"), "block", "mean")).alias("w"))
    return ends.select("origin_id", F.col("b.block").alias("best_block"),
                       F.col("b.mean").alias("best_mean_delay"), F.col("b.flights").alias("best_flights"),
                       F.col("w.block").alias("worst_block"), F.col("w.mean").alias("worst_mean_delay"))


def best_departure_hour_by_airline(flights: DataFrame, start: str = "2018-06-01",
                                   end: str = "2018-08-31") -> DataFrame:
    """Per carrier, within [start, end]: the hour block with the lowest mean
    departure delay (ties to the block whose text sorts first)."""
    import datetime as dt
    window = (F.col("FlightDate") >= F.lit(dt.date.fromisoformat(start))) & \
             (F.col("FlightDate") <= F.lit(dt.date.fromisoformat(end)))
    rows = non_null(flights.filter(window), ["Reporting_Airline", "DepTimeBlk", "DepDelayMinutes"])
    blocks = _block_means(rows, "Reporting_Airline", "carrier")
    best = blocks.groupBy("carrier").agg(
        F.min(F.struct(F.col("mean"), F.col("block"), F.col("flights"))).alias("b"))
    return best.select("carrier", F.col("b.block").alias("best_block"),
                       F.col("b.mean").alias("mean_delay"), F.col("b.flights").alias("flights"))


def route_best_time_to_fly(flights: DataFrame) -> DataFrame:
    """Per directed route, the day of week and scheduled hour block with the
    lowest mean departure delay and how many flights that mean rests on (ties
    to the earlier day, then the block whose text sorts first)."""
    rows = non_null(flights, ["OriginAirportID", "DestAirportID", "DayOfWeek", "DepTimeBlk",
                              "DepDelayMinutes"])
    slots = rows.groupBy(F.col("OriginAirportID").alias("origin_id"),
                         F.col("DestAirportID").alias("dest_id"),
                         F.col("DayOfWeek").alias("day_of_week"),
                         F.col("DepTimeBlk").alias("dep_time_blk")).agg(
        F.count(F.lit(1)).alias("flights"), F.avg(_delay()).alias("mean_delay"))
    best = (slots.groupBy("origin_id", "dest_id")
                 .agg(F.min(F.struct("mean_delay", "day_of_week", "dep_time_blk", "flights"))
                      .alias("b")))
    return best.select("origin_id", "dest_id", F.col("b.day_of_week").cast("int").alias("day_of_week"),
                       F.col("b.dep_time_blk").alias("dep_time_blk"),
                       F.col("b.mean_delay").alias("mean_delay"), F.col("b.flights").alias("flights"))


# Reported delay causes, in report order: cause name and source column.
DELAY_CAUSES = [("carrier", "CarrierDelay"), ("weather", "WeatherDelay"), ("nas", "NASDelay"),
                ("security", "SecurityDelay"), ("late_aircraft", "LateAircraftDelay")]


def delay_cause_breakdown(flights: DataFrame) -> DataFrame:
    """Minutes and share of arrival delay by reported cause, per origin."""
    rows = flights.filter(F.col("OriginAirportID").isNotNull() & (F.col("ArrDel15") == 1))
    sums = rows.groupBy(F.col("OriginAirportID").alias("origin_id")).agg(
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(name) for name, c in DELAY_CAUSES])
    total = sum((F.col(name) for name, _ in DELAY_CAUSES), F.lit(0.0))
    per_cause = F.explode(F.array(*[F.struct(F.lit(name).alias("cause"), F.col(name).alias("minutes"))
                                    for name, _ in DELAY_CAUSES]))
    return (sums.select("origin_id", total.alias("_total"), per_cause.alias("c"))
                .select("origin_id", "c.cause", "c.minutes",
                        ratio_or_null(F.col("c.minutes"), "_total").alias("share")))


def delay_cause_trend(flights: DataFrame) -> DataFrame:
    """Per origin, year and reported cause: arrival-delay minutes (flights
    with ArrDel15 = 1), the cause's share of the year's minutes, and the
    change in minutes from the same origin and cause a year earlier (null
    when the origin has no such flights that year)."""
    rows = flights.filter(F.col("OriginAirportID").isNotNull() & F.col("Year").isNotNull()
                          & (F.col("ArrDel15") == 1))
    sums = rows.groupBy(F.col("OriginAirportID").alias("origin_id"),
                        F.col("Year").cast("int").alias("year")).agg(
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(name) for name, c in DELAY_CAUSES])
    total = sum((F.col(name) for name, _ in DELAY_CAUSES), F.lit(0.0))
    per_cause = F.explode(F.array(*[F.struct(F.lit(name).alias("cause"), F.col(name).alias("minutes"))
                                    for name, _ in DELAY_CAUSES]))
    long = (sums.select("origin_id", "year", total.alias("_total"), per_cause.alias("c"))
                .select("origin_id", "year", "c.cause", "c.minutes",
                        ratio_or_null(F.col("c.minutes"), "_total").alias("share")))
    prev = Window.partitionBy("origin_id", "cause").orderBy("year").rangeBetween(-1, -1)
    return long.withColumn("change", F.col("minutes") - F.max("minutes").over(prev))


def airline_on_time_ranking(flights: DataFrame) -> DataFrame:
    """Carriers ranked each year by on-time arrival share (ArrDel15 = 0)."""
    rows = non_null(flights, ["Reporting_Airline", "Year", "ArrDel15"])
    g = rows.groupBy(F.col("Reporting_Airline").alias("carrier"), F.col("Year").alias("year")).agg(
        F.count(F.lit(1)).alias("flights"),
        F.count(F.when(F.col("ArrDel15") == 0, F.lit(1))).alias("on_time"))
    g = g.withColumn("pct_on_time", percent("on_time", "flights"))
    rank = F.rank().over(Window.partitionBy("year").orderBy(F.desc("pct_on_time")))
    return g.select("carrier", F.col("year").cast("int"), "flights", "on_time", "pct_on_time",
                    rank.cast("int").alias("rank"))


def monthly_airport_scorecard(flights: DataFrame) -> DataFrame:
    """Per origin, year and month: scheduled, cancelled, diverted, arrived,
    on-time arrivals, on-time percentage and mean arrival delay."""
    rows = flights.filter(F.col("OriginAirportID").isNotNull())
    g = rows.groupBy(F.col("OriginAirportID").alias("origin_id"), F.col("Year").alias("year"),
                     F.col("Month").alias("month")).agg(
        F.count(F.lit(1)).alias("scheduled"),
        F.count(F.when(F.col("Cancelled") == 1, F.lit(1))).alias("cancelled"),
        F.count(F.when(F.col("Diverted") == 1, F.lit(1))).alias("diverted"),
        F.count("ArrDel15").alias("arrived"),
        F.count(F.when(F.col("ArrDel15") == 0, F.lit(1))).alias("on_time_arrivals"),
        F.avg("ArrDelayMinutes").alias("mean_arr_delay"))
    return g.select("origin_id", F.col("year").cast("int"), F.col("month").cast("int"),
                    "scheduled", "cancelled", "diverted", "arrived", "on_time_arrivals",
                    percent("on_time_arrivals", "arrived").alias("pct_on_time"), "mean_arr_delay")


def cancellation_rates(flights: DataFrame) -> DataFrame:
    """Cancellation rate per carrier and year: overall ('all') and per
    cancellation code occurring on a cancelled flight."""
    rows = non_null(flights, ["Reporting_Airline", "Year"])
    cancelled = F.col("Cancelled") == 1
    per_code = rows.groupBy("Reporting_Airline", "Year",
                            F.when(cancelled, F.col("CancellationCode")).alias("code")).agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(cancelled, F.lit(1))).alias("cancelled"))
    # At most one entry for each cancellation code.
    codes = F.collect_list(F.when(F.col("code").isNotNull(), F.struct("code", "cancelled")))
    totals = per_code.groupBy("Reporting_Airline", "Year").agg(
        F.sum("n").alias("scheduled"), F.sum("cancelled").alias("cancelled"), codes.alias("codes"))
    overall = F.array(F.struct(F.lit("all").alias("code"), F.col("cancelled")))
    return (totals.withColumn("c", F.explode(F.concat(overall, "codes")))
                  .select(F.col("Reporting_Airline").alias("carrier"),
                          F.col("Year").cast("int").alias("year"), "c.code", "c.cancelled", "scheduled",
                          (F.col("c.cancelled") / F.col("scheduled")).alias("rate")))


def airport_delay_guide(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Per origin and month of the year, for travellers: the share of late
    departures and the airport's rank by it, the scheduled hour block with the
    lowest mean delay, and the cause behind most minutes of late arrivals.
    Ties go to the block whose text sorts first and the cause reported first."""
    rows = non_null(flights, ["OriginAirportID", "FlightDate"])
    blocks = rows.groupBy(F.col("OriginAirportID").alias("origin_id"), F.month("FlightDate").alias("month"),
                          "DepTimeBlk").agg(
        F.count(_delay()).alias("n"), _late_count().alias("late"), F.avg(_delay()).alias("mean"),
        *[F.sum(F.when(F.col("ArrDel15") == 1, F.col(c))).alias(name) for name, c in DELAY_CAUSES])
    usable = F.col("DepTimeBlk").isNotNull() & F.col("mean").isNotNull()
    months = blocks.groupBy("origin_id", "month").agg(
        F.sum("n").alias("flights"), F.sum("late").alias("late"),
        F.min(F.when(usable, F.struct("mean", "DepTimeBlk"))).alias("best"),
        *[F.coalesce(F.sum(name), F.lit(0.0)).alias(name) for name, _ in DELAY_CAUSES]).filter("flights > 0")
    total = sum((F.col(name) for name, _ in DELAY_CAUSES), F.lit(0.0))
    main = F.array_min(F.array(*[F.struct((-F.col(name)).alias("less"), F.lit(i).alias("place"),
                                          F.lit(name).alias("cause"), F.col(name).alias("minutes"))
                                 for i, (name, _) in enumerate(DELAY_CAUSES)]))
    months = (months.withColumn("pct_delayed", percent("late", "flights")).withColumn("total", total)
                    .withColumn("main", F.when(F.col("total") != 0, main)))
    rank = F.rank().over(Window.partitionBy("month").orderBy("pct_delayed"))
    names = airports.select(F.col("airport_id").alias("origin_id"), "airport_name")
    return months.withColumn("rank", rank).join(names, "origin_id", "left").select(
        "origin_id", "month", "airport_name", "flights", "pct_delayed", "rank",
        F.col("best.DepTimeBlk").alias("best_block"), F.col("best.mean").alias("best_mean_delay"),
        F.col("main.cause").alias("main_cause"),
        ratio_or_null(F.col("main.minutes"), "total").alias("main_cause_share"))


AIRPORT_DELAY_GUIDE_SQL = """
WITH f AS (SELECT *, OriginAirportID AS o, month(FlightDate) AS m FROM flights
           WHERE OriginAirportID IS NOT NULL AND FlightDate IS NOT NULL),
g AS (SELECT o, m, count(DepDelayMinutes) AS n,
             100.0 * count(*) FILTER (WHERE DepDelayMinutes > 0) / count(DepDelayMinutes) AS pct
      FROM f WHERE DepDelayMinutes IS NOT NULL GROUP BY o, m),
b AS (SELECT o, m, DepTimeBlk AS block, avg(DepDelayMinutes) AS mean,
             row_number() OVER (PARTITION BY o, m ORDER BY avg(DepDelayMinutes), DepTimeBlk) AS place
      FROM f WHERE DepTimeBlk IS NOT NULL AND DepDelayMinutes IS NOT NULL GROUP BY o, m, DepTimeBlk),
c AS (SELECT o, m, 1 AS k, 'carrier' AS cause, sum(CarrierDelay) AS s FROM f WHERE ArrDel15 = 1 GROUP BY o, m
      UNION ALL SELECT o, m, 2, 'weather', sum(WeatherDelay) FROM f WHERE ArrDel15 = 1 GROUP BY o, m
      UNION ALL SELECT o, m, 3, 'nas', sum(NASDelay) FROM f WHERE ArrDel15 = 1 GROUP BY o, m
      UNION ALL SELECT o, m, 4, 'security', sum(SecurityDelay) FROM f WHERE ArrDel15 = 1 GROUP BY o, m
      UNION ALL SELECT o, m, 5, 'late_aircraft', sum(LateAircraftDelay) FROM f WHERE ArrDel15 = 1 GROUP BY o, m),
s AS (SELECT *, sum(s) OVER (PARTITION BY o, m) AS total,
             row_number() OVER (PARTITION BY o, m ORDER BY s DESC NULLS LAST, k) AS place FROM c)
SELECT g.o AS origin_id, g.m AS month, a.airport_name, g.n AS flights, g.pct AS pct_delayed,
       rank() OVER (PARTITION BY g.m ORDER BY g.pct) AS rank, b.block AS best_block,
       b.mean AS best_mean_delay, s.cause AS main_cause, s.s / s.total AS main_cause_share
FROM g LEFT JOIN b ON b.o = g.o AND b.m = g.m AND b.place = 1
LEFT JOIN s ON s.o = g.o AND s.m = g.m AND s.place = 1 AND s.total <> 0
LEFT JOIN airports AS a ON a.airport_id = g.o
"""

TAXI_TIME_BY_AIRPORT_SQL = """
WITH o AS (SELECT OriginAirportID AS airport_id, count(TaxiOut) AS n, avg(TaxiOut) AS m
           FROM flights WHERE OriginAirportID IS NOT NULL GROUP BY 1),
i AS (SELECT DestAirportID AS airport_id, count(TaxiIn) AS n, avg(TaxiIn) AS m
      FROM flights WHERE DestAirportID IS NOT NULL GROUP BY 1)
SELECT COALESCE(o.airport_id, i.airport_id) AS airport_id, COALESCE(o.n, 0) AS taxi_out_flights,
       o.m AS taxi_out_mean, COALESCE(i.n, 0) AS taxi_in_flights, i.m AS taxi_in_mean
FROM o FULL OUTER JOIN i ON o.airport_id = i.airport_id
"""

CITY_MARKET_PROFILE_SQL = """
SELECT OriginCityMarketID AS market_id, CAST(month(FlightDate) AS INTEGER) AS month,
       count(DISTINCT OriginAirportID) AS airports, count(*) AS flights,
       count(*) FILTER (WHERE DepDelayMinutes > 0) AS delayed_flights,
       100.0 * count(*) FILTER (WHERE DepDelayMinutes > 0) / count(*) AS pct_delayed,
       avg(DepDelayMinutes) AS mean_delay
FROM flights
WHERE OriginCityMarketID IS NOT NULL AND FlightDate IS NOT NULL AND DepDelayMinutes IS NOT NULL
GROUP BY 1, 2
"""

BUSIEST_ROUTES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY flights DESC, origin_id, dest_id) AS INTEGER) AS rank,
       origin_id, dest_id, flights, mean_dep_delay
FROM (SELECT OriginAirportID AS origin_id, DestAirportID AS dest_id, count(*) AS flights,
             avg(DepDelayMinutes) AS mean_dep_delay
      FROM flights WHERE OriginAirportID IS NOT NULL AND DestAirportID IS NOT NULL GROUP BY 1, 2) AS r
ORDER BY flights DESC, origin_id, dest_id LIMIT 100
"""

DELAY_GROUP_HISTOGRAM_SQL = """
SELECT OriginAirportID AS origin_id, CAST(DepartureDelayGroups AS INTEGER) AS delay_group,
       count(*) AS flights,
       count(*) / sum(count(*)) OVER (PARTITION BY OriginAirportID) AS share
FROM flights WHERE OriginAirportID IS NOT NULL AND DepartureDelayGroups IS NOT NULL
GROUP BY 1, 2
"""

YEAR_OVER_YEAR_DELAY_CHANGE_SQL = """
WITH g AS (SELECT OriginAirportID AS origin_id, CAST(Year AS INTEGER) AS year, count(*) AS flights,
                  avg(DepDelayMinutes) AS mean_delay,
                  100.0 * count(*) FILTER (WHERE DepDelayMinutes > 0) / count(*) AS pct_delayed
           FROM flights
           WHERE OriginAirportID IS NOT NULL AND Year IS NOT NULL AND DepDelayMinutes IS NOT NULL
           GROUP BY 1, 2)
SELECT g.origin_id, g.year, g.flights, g.mean_delay, g.pct_delayed, p.mean_delay AS prev_mean_delay,
       g.mean_delay - p.mean_delay AS change
FROM g LEFT JOIN g AS p ON p.origin_id = g.origin_id AND p.year = g.year - 1
"""

DAY_OF_WEEK_DELAY_SQL = """
SELECT CAST(DayOfWeek AS INTEGER) AS day_of_week, DepTimeBlk AS dep_time_blk, count(*) AS flights,
       avg(DepDelayMinutes) AS mean_delay,
       100.0 * count(*) FILTER (WHERE DepDelayMinutes > 0) / count(*) AS pct_delayed
FROM flights WHERE DayOfWeek IS NOT NULL AND DepTimeBlk IS NOT NULL AND DepDelayMinutes IS NOT NULL
GROUP BY 1, 2
"""

AIR_TIME_RECOVERY_SQL = """
SELECT OriginAirportID AS origin_id, DestAirportID AS dest_id, count(*) AS flights,
       avg(DepDelay - ArrDelay) AS mean_recovered,
       count(*) FILTER (WHERE DepDelay > 15) AS late_departures,
       CASE WHEN count(*) FILTER (WHERE DepDelay > 15) = 0 THEN NULL
            ELSE count(*) FILTER (WHERE DepDelay > 15 AND ArrDelay < DepDelay)
                 / count(*) FILTER (WHERE DepDelay > 15) END AS recovered_share
FROM flights
WHERE OriginAirportID IS NOT NULL AND DestAirportID IS NOT NULL AND DepDelay IS NOT NULL
  AND ArrDelay IS NOT NULL
GROUP BY 1, 2
"""

DIVERTED_FLIGHT_SUMMARY_SQL = """
SELECT f.origin_id, f.dest_id, f.div_airport_id, f.diversions, a.airport_name AS div_airport_name
FROM (SELECT OriginAirportID AS origin_id, DestAirportID AS dest_id, Div1AirportID AS div_airport_id,
             count(*) AS diversions
      FROM flights WHERE Diverted = 1 AND OriginAirportID IS NOT NULL AND DestAirportID IS NOT NULL
      GROUP BY 1, 2, 3) AS f
LEFT JOIN airports AS a ON a.airport_id = f.div_airport_id
"""

ROLLING_30_DAY_DELAY_SQL = """
WITH d AS (SELECT OriginAirportID AS origin_id, FlightDate AS flight_date, count(*) AS f,
                  sum(DepDelayMinutes) AS m, count(*) FILTER (WHERE DepDelayMinutes > 0) AS dl
           FROM flights
           WHERE OriginAirportID IS NOT NULL AND FlightDate IS NOT NULL AND DepDelayMinutes IS NOT NULL
           GROUP BY 1, 2)
SELECT a.origin_id, a.flight_date, sum(b.f) AS flights_30d, sum(b.m) / sum(b.f) AS mean_delay_30d,
       100.0 * sum(b.dl) / sum(b.f) AS pct_delayed_30d
FROM d AS a JOIN d AS b ON b.origin_id = a.origin_id
  AND b.flight_date BETWEEN a.flight_date - INTERVAL 29 DAY AND a.flight_date
GROUP BY 1, 2
"""

CARRIER_SHARE_BY_AIRPORT_SQL = """
SELECT origin_id, year, carrier, flights,
       flights / sum(flights) OVER (PARTITION BY origin_id, year) AS share,
       CAST(rank() OVER (PARTITION BY origin_id, year ORDER BY flights DESC) AS INTEGER) AS rank
FROM (SELECT OriginAirportID AS origin_id, CAST(Year AS INTEGER) AS year, Reporting_Airline AS carrier,
             count(*) AS flights
      FROM flights
      WHERE OriginAirportID IS NOT NULL AND Reporting_Airline IS NOT NULL AND Year IS NOT NULL
      GROUP BY 1, 2, 3) AS g
"""

LEAST_DELAYED_AIRPORTS_SQL = """
WITH g AS (SELECT OriginAirportID AS origin_id, count(*) AS flights,
                  count(*) FILTER (WHERE DepDelayMinutes > 0) AS delayed_flights
           FROM flights WHERE OriginAirportID IS NOT NULL AND DepDelayMinutes IS NOT NULL GROUP BY 1)
SELECT g.origin_id, a.airport_name, g.flights, g.delayed_flights,
       100.0 * g.delayed_flights / g.flights AS pct_delayed,
       CAST(rank() OVER (ORDER BY 100.0 * g.delayed_flights / g.flights) AS INTEGER) AS rank
FROM g LEFT JOIN airports AS a ON a.airport_id = g.origin_id
"""

BEST_DEPARTURE_HOUR_BY_AIRPORT_SQL = """
WITH b AS (SELECT OriginAirportID AS origin_id, DepTimeBlk AS block, count(*) AS flights,
                  avg(DepDelayMinutes) AS mean
           FROM flights
           WHERE OriginAirportID IS NOT NULL AND DepTimeBlk IS NOT NULL AND DepDelayMinutes IS NOT NULL
           GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY origin_id ORDER BY mean, block) AS lo,
                row_number() OVER (PARTITION BY origin_id ORDER BY mean DESC, block) AS hi FROM b)
SELECT l.origin_id, l.block AS best_block, l.mean AS best_mean_delay, l.flights AS best_flights,
       h.block AS worst_block, h.mean AS worst_mean_delay
FROM r AS l JOIN r AS h ON h.origin_id = l.origin_id AND h.hi = 1 WHERE l.lo = 1
"""

BEST_DEPARTURE_HOUR_BY_AIRLINE_SQL = """
WITH b AS (SELECT Reporting_Airline AS carrier, DepTimeBlk AS block, count(*) AS flights,
                  avg(DepDelayMinutes) AS mean
           FROM flights
           WHERE FlightDate BETWEEN DATE '2018-06-01' AND DATE '2018-08-31'
             AND Reporting_Airline IS NOT NULL AND DepTimeBlk IS NOT NULL AND DepDelayMinutes IS NOT NULL
           GROUP BY 1, 2)
SELECT carrier, block AS best_block, mean AS mean_delay, flights FROM (
  SELECT *, row_number() OVER (PARTITION BY carrier ORDER BY mean, block) AS lo FROM b) AS r
WHERE lo = 1
"""

DELAY_CAUSE_BREAKDOWN_SQL = """
WITH s AS (SELECT OriginAirportID AS origin_id,
                  COALESCE(sum(CarrierDelay), 0) AS carrier, COALESCE(sum(WeatherDelay), 0) AS weather,
                  COALESCE(sum(NASDelay), 0) AS nas, COALESCE(sum(SecurityDelay), 0) AS security,
                  COALESCE(sum(LateAircraftDelay), 0) AS late_aircraft
           FROM flights WHERE OriginAirportID IS NOT NULL AND ArrDel15 = 1 GROUP BY 1),
u AS (UNPIVOT s ON carrier, weather, nas, security, late_aircraft INTO NAME cause VALUE minutes)
SELECT u.origin_id, u.cause, CAST(u.minutes AS DOUBLE) AS minutes,
       CASE WHEN sum(u.minutes) OVER (PARTITION BY u.origin_id) = 0 THEN NULL
            ELSE u.minutes / sum(u.minutes) OVER (PARTITION BY u.origin_id) END AS share
FROM u
"""

AIRLINE_ON_TIME_RANKING_SQL = """
WITH g AS (SELECT Reporting_Airline AS carrier, CAST(Year AS INTEGER) AS year, count(*) AS flights,
                  count(*) FILTER (WHERE ArrDel15 = 0) AS on_time
           FROM flights WHERE Reporting_Airline IS NOT NULL AND Year IS NOT NULL AND ArrDel15 IS NOT NULL
           GROUP BY 1, 2)
SELECT carrier, year, flights, on_time, 100.0 * on_time / flights AS pct_on_time,
       CAST(rank() OVER (PARTITION BY year ORDER BY 100.0 * on_time / flights DESC) AS INTEGER) AS rank
FROM g
"""

MONTHLY_AIRPORT_SCORECARD_SQL = """
SELECT OriginAirportID AS origin_id, CAST(Year AS INTEGER) AS year, CAST(Month AS INTEGER) AS month,
       count(*) AS scheduled, count(*) FILTER (WHERE Cancelled = 1) AS cancelled,
       count(*) FILTER (WHERE Diverted = 1) AS diverted, count(ArrDel15) AS arrived,
       count(*) FILTER (WHERE ArrDel15 = 0) AS on_time_arrivals,
       CASE WHEN count(ArrDel15) = 0 THEN NULL
            ELSE 100.0 * count(*) FILTER (WHERE ArrDel15 = 0) / count(ArrDel15) END AS pct_on_time,
       avg(ArrDelayMinutes) AS mean_arr_delay
FROM flights WHERE OriginAirportID IS NOT NULL GROUP BY 1, 2, 3
"""

CANCELLATION_RATES_SQL = """
WITH base AS (SELECT * FROM flights WHERE Reporting_Airline IS NOT NULL AND Year IS NOT NULL),
tot AS (SELECT Reporting_Airline AS carrier, CAST(Year AS INTEGER) AS year, count(*) AS scheduled,
               count(*) FILTER (WHERE Cancelled = 1) AS cancelled FROM base GROUP BY 1, 2),
codes AS (SELECT Reporting_Airline AS carrier, CAST(Year AS INTEGER) AS year,
                 CancellationCode AS code, count(*) AS cancelled
          FROM base WHERE Cancelled = 1 AND CancellationCode IS NOT NULL GROUP BY 1, 2, 3)
SELECT carrier, year, 'all' AS code, cancelled, scheduled, cancelled / scheduled AS rate FROM tot
UNION ALL
SELECT c.carrier, c.year, c.code, c.cancelled, t.scheduled, c.cancelled / t.scheduled AS rate
FROM codes AS c JOIN tot AS t ON t.carrier = c.carrier AND t.year = c.year
"""

ROUTE_BEST_TIME_TO_FLY_SQL = """
WITH s AS (SELECT OriginAirportID AS origin_id, DestAirportID AS dest_id, DayOfWeek AS day_of_week,
                  DepTimeBlk AS dep_time_blk, count(*) AS flights, avg(DepDelayMinutes) AS mean_delay
           FROM flights
           WHERE OriginAirportID IS NOT NULL AND DestAirportID IS NOT NULL AND DayOfWeek IS NOT NULL
             AND DepTimeBlk IS NOT NULL AND DepDelayMinutes IS NOT NULL
           GROUP BY 1, 2, 3, 4)
SELECT origin_id, dest_id, CAST(day_of_week AS INTEGER) AS day_of_week, dep_time_blk, mean_delay, flights
FROM (SELECT *, row_number() OVER (PARTITION BY origin_id, dest_id
                                   ORDER BY mean_delay, day_of_week, dep_time_blk) AS rn FROM s) AS r
WHERE rn = 1
"""

DELAY_CAUSE_TREND_SQL = """
WITH s AS (SELECT OriginAirportID AS origin_id, CAST(Year AS INTEGER) AS year,
                  COALESCE(sum(CarrierDelay), 0) AS carrier, COALESCE(sum(WeatherDelay), 0) AS weather,
                  COALESCE(sum(NASDelay), 0) AS nas, COALESCE(sum(SecurityDelay), 0) AS security,
                  COALESCE(sum(LateAircraftDelay), 0) AS late_aircraft
           FROM flights WHERE OriginAirportID IS NOT NULL AND Year IS NOT NULL AND ArrDel15 = 1
           GROUP BY 1, 2),
u AS (UNPIVOT s ON carrier, weather, nas, security, late_aircraft INTO NAME cause VALUE minutes),
t AS (SELECT u.origin_id, u.year, u.cause, CAST(u.minutes AS DOUBLE) AS minutes,
             CASE WHEN sum(u.minutes) OVER (PARTITION BY u.origin_id, u.year) = 0 THEN NULL
                  ELSE u.minutes / sum(u.minutes) OVER (PARTITION BY u.origin_id, u.year) END AS share
      FROM u)
SELECT t.*, t.minutes - p.minutes AS change
FROM t LEFT JOIN t AS p ON p.origin_id = t.origin_id AND p.cause = t.cause AND p.year = t.year - 1
"""

TAXI_OUT_TREND_SQL = """
WITH g AS (SELECT OriginAirportID AS origin_id, CAST(Year AS INTEGER) AS year, count(*) AS flights,
                  avg(TaxiOut) AS mean_taxi_out
           FROM flights WHERE OriginAirportID IS NOT NULL AND Year IS NOT NULL AND TaxiOut IS NOT NULL
           GROUP BY 1, 2)
SELECT g.origin_id, g.year, g.flights, g.mean_taxi_out, g.mean_taxi_out - p.mean_taxi_out AS change
FROM g LEFT JOIN g AS p ON p.origin_id = g.origin_id AND p.year = g.year - 1
"""
