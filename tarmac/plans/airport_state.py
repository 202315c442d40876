"""What was known about delays at an airport when a flight was due to leave.

An as-of join without a join: landings and departures are reduced to one row
for each airport and minute, laid on one time line, and windows look back from
each departure. A time line is bounded by the calendar, however many flights
share its minutes, and later landings never lie in a window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.functions.columns import minute_of_day

#: Landings of so many minutes count as recent.
RECENT = 120


def _instant(date: str, minute: Column) -> Column:
    return F.datediff(date, F.lit("2000-01-01")).cast("double") * 1440 + minute


def delay_state_at_departure(flights: DataFrame) -> DataFrame:
    """Per airport, date and scheduled departure time: the flights due to leave
    then with their mean delay, and what the arrivals landed by then told:
    minutes since the last landing, its delay, and number and mean delay of
    those landed less than two hours before."""
    leaves, lands = minute_of_day("CRSDepTime"), minute_of_day("CRSArrTime")
    delay = F.col("ArrDelay")
    landings = (flights.select(F.col("DestAirportID").alias("origin_id"), delay,
                               (_instant("FlightDate", lands + F.when(lands < leaves, 1440).otherwise(0)) + delay).alias("at"))
                .na.drop().groupBy("origin_id", "at")
                .agg(F.count("*").alias("landed"), F.sum("ArrDelay").alias("delays"), F.max("ArrDelay").alias("most")))
    departures = (flights.groupBy(F.col("OriginAirportID").alias("origin_id"), F.col("FlightDate").alias("flight_date"), F.col("CRSDepTime").alias("dep_time"))
                  .agg(F.count("*").alias("departures"), F.avg("DepDelayMinutes").alias("mean_dep_delay"))
                  .withColumn("at", _instant("flight_date", minute_of_day("dep_time"))))
    line = Window.partitionBy("origin_id").orderBy("at")
    so_far = line.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    last = F.max(F.when(F.col("landed").isNotNull(), F.struct("at", "most"))).over(so_far)

    def recent(column: str) -> Column:
        within = F.coalesce(F.sum(column).over(line.rangeBetween(-RECENT, 0)), F.lit(0))
        return within - F.coalesce(F.sum(column).over(line.rangeBetween(-RECENT, -RECENT)), F.lit(0))

    seen = (departures.unionByName(landings, allowMissingColumns=True)
            .withColumns({"last": last, "arrivals_2h": recent("landed"), "delays_2h": recent("delays")}))
    return seen.filter("departures IS NOT NULL").select(
        "origin_id", "flight_date", "dep_time", "departures", "mean_dep_delay", (F.col("at") - F.col("last.at")).alias("minutes_since"),
        F.col("last.most").alias("last_arr_delay"), "arrivals_2h", F.try_divide("delays_2h", "arrivals_2h").alias("mean_arr_delay_2h"))


DELAY_STATE_AT_DEPARTURE_SQL = """
WITH f AS (SELECT *, (FlightDate - DATE '2000-01-01') * 1440 AS day, CRSDepTime[1:2]::INT * 60 + CRSDepTime[3:4]::INT AS leaves,
                  CRSArrTime[1:2]::INT * 60 + CRSArrTime[3:4]::INT AS lands FROM flights),
a AS (SELECT DestAirportID AS origin_id, ArrDelay, day + lands + CASE WHEN lands < leaves THEN 1440 ELSE 0 END + ArrDelay AS landed
      FROM f WHERE CRSArrTime IS NOT NULL AND ArrDelay IS NOT NULL),
d AS (SELECT OriginAirportID AS origin_id, FlightDate AS flight_date, CRSDepTime AS dep_time, any_value(day + leaves)::DOUBLE AS due,
             count(*) AS departures, avg(DepDelayMinutes) AS mean_dep_delay FROM f GROUP BY ALL),
l AS (SELECT origin_id, landed, max(ArrDelay) AS last_arr_delay FROM a GROUP BY ALL),
r AS (SELECT d.origin_id, flight_date, dep_time, count(*) AS n, avg(ArrDelay) AS delay
      FROM d JOIN a ON a.origin_id = d.origin_id AND landed <= due AND landed > due - 120 GROUP BY ALL)
SELECT d.origin_id, d.flight_date, d.dep_time, departures, mean_dep_delay, due - l.landed AS minutes_since, last_arr_delay,
       coalesce(r.n, 0) AS arrivals_2h, r.delay AS mean_arr_delay_2h
FROM d ASOF LEFT JOIN l ON l.origin_id = d.origin_id AND l.landed <= d.due
LEFT JOIN r ON r.origin_id = d.origin_id AND r.flight_date = d.flight_date AND r.dep_time = d.dep_time
"""
