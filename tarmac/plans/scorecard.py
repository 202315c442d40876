"""The operations scorecard at every level, from one scan."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Counted columns of the scorecard and the flights that count.
_COUNTS = {"scheduled": "true", "cancelled": "Cancelled = 1", "diverted": "Diverted = 1", "arrived": "ArrDel15 IS NOT NULL",
           "on_time_arrivals": "ArrDel15 = 0", "measured": "ArrDelayMinutes IS NOT NULL"}


def scorecard_at_all_levels(flights: DataFrame) -> DataFrame:
    """Scheduled, cancelled, diverted and on-time flights and the mean arrival
    delay: everywhere, per city market and per airport, each by carrier and year
    or over all of them (null).

    Flights are first summed at the finest level; the other levels are grouping
    sets over those few rows. Flights without a market are left out at that
    level only."""
    keys = [F.col("OriginCityMarketID").alias("market"), F.col("OriginAirportID").alias("airport"), F.col("Reporting_Airline").alias("carrier"),
            F.col("Year").alias("year")]
    finest = flights.groupBy(*keys).agg(*(F.count_if(F.expr(test)).alias(name) for name, test in _COUNTS.items()), F.sum("ArrDelayMinutes").alias("minutes"))
    sets = [[F.col(c) for c in place + carrier + year] for place, carrier, year in product(([], ["market"], ["airport"]), ([], ["carrier"]), ([], ["year"]))]
    sums = finest.groupingSets(sets, *map(F.col, ["market", "airport", "carrier", "year"])).agg(
        *(F.sum(name).alias(name) for name in [*_COUNTS, "minutes"]), F.grouping("market").alias("no_market"), F.grouping("airport").alias("no_airport"))
    level = F.when(F.col("no_airport") == 0, "airport").when(F.col("no_market") == 0, "market").otherwise("all")
    return (sums.filter("no_market = 1 OR market IS NOT NULL").filter("scheduled > 0")
            .select(level.alias("place_level"), F.coalesce("airport", "market").alias("place_id"), "carrier", "year", *list(_COUNTS)[:5],
                    F.try_divide(100 * F.col("on_time_arrivals"), "arrived").alias("pct_on_time"),
                    F.try_divide("minutes", "measured").alias("mean_arr_delay")))


SCORECARD_AT_ALL_LEVELS_SQL = """
SELECT CASE WHEN grouping(OriginAirportID) = 0 THEN 'airport' WHEN grouping(OriginCityMarketID) = 0 THEN 'market' ELSE 'all' END AS place_level,
       coalesce(OriginAirportID, OriginCityMarketID) AS place_id, Reporting_Airline AS carrier, Year AS year, count(*) AS scheduled,
       count(*) FILTER (Cancelled = 1) AS cancelled, count(*) FILTER (Diverted = 1) AS diverted, count(ArrDel15) AS arrived,
       count(*) FILTER (ArrDel15 = 0) AS on_time_arrivals, 100 * count(*) FILTER (ArrDel15 = 0) / nullif(count(ArrDel15), 0) AS pct_on_time,
       avg(ArrDelayMinutes) AS mean_arr_delay
FROM flights
GROUP BY GROUPING SETS ((), (OriginCityMarketID), (OriginAirportID)), GROUPING SETS ((), (Reporting_Airline)), GROUPING SETS ((), (Year))
HAVING grouping(OriginCityMarketID) = 1 OR OriginCityMarketID IS NOT NULL
"""
