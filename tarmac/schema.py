"""Column names and types of the on-time flight records.

``FLIGHT_TYPES`` lists the typed flights table (the landed Parquet form).
``CSV_HEADER`` is the 109-column header of the monthly on-time CSV files, in
file order; the published data dictionary fixes both the names and the order.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Typed columns of the landed flights table, in table order.
FLIGHT_TYPES: list[tuple[str, str]] = [
    ("Year", "int"), ("Quarter", "int"), ("Month", "int"), ("DayofMonth", "int"),
    ("DayOfWeek", "int"), ("FlightDate", "date"), ("Reporting_Airline", "string"),
    ("DOT_ID_Reporting_Airline", "bigint"), ("IATA_CODE_Reporting_Airline", "string"),
    ("Tail_Number", "string"), ("Flight_Number_Reporting_Airline", "bigint"),
    ("OriginAirportID", "bigint"), ("OriginAirportSeqID", "bigint"),
    ("OriginCityMarketID", "bigint"), ("Origin", "string"), ("OriginCityName", "string"),
    ("OriginState", "string"), ("DestAirportID", "bigint"), ("DestAirportSeqID", "bigint"),
    ("DestCityMarketID", "bigint"), ("Dest", "string"), ("DestCityName", "string"),
    ("DestState", "string"), ("CRSDepTime", "string"), ("DepTime", "string"),
    ("DepDelay", "double"), ("DepDelayMinutes", "double"), ("DepDel15", "double"),
    ("DepartureDelayGroups", "int"), ("DepTimeBlk", "string"), ("TaxiOut", "double"),
    ("WheelsOff", "string"), ("WheelsOn", "string"), ("TaxiIn", "double"),
    ("CRSArrTime", "string"), ("ArrTime", "string"), ("ArrDelay", "double"),
    ("ArrDelayMinutes", "double"), ("ArrDel15", "double"), ("ArrTimeBlk", "string"),
    ("Cancelled", "double"), ("CancellationCode", "string"), ("Diverted", "double"),
    ("CRSElapsedTime", "double"), ("ActualElapsedTime", "double"), ("AirTime", "double"),
    ("Flights", "double"), ("Distance", "double"), ("DistanceGroup", "int"),
    ("CarrierDelay", "double"), ("WeatherDelay", "double"), ("NASDelay", "double"),
    ("SecurityDelay", "double"), ("LateAircraftDelay", "double"),
    ("DivAirportLandings", "int"), ("Div1AirportID", "bigint"),
    ("SourceFile", "string"), ("LoadedAt", "timestamp"),
]

NUMERIC_TYPES = {"int", "bigint", "double"}

# Columns of the monthly CSV that the flights table types as numbers.
NUMERIC_FLIGHT_COLUMNS = [name for name, kind in FLIGHT_TYPES if kind in NUMERIC_TYPES]

# The 109 column names of the monthly on-time CSV header, in file order.
CSV_HEADER: list[str] = [
    "Year", "Quarter", "Month", "DayofMonth", "DayOfWeek", "FlightDate",
    "Reporting_Airline", "DOT_ID_Reporting_Airline", "IATA_CODE_Reporting_Airline",
    "Tail_Number", "Flight_Number_Reporting_Airline",
    "OriginAirportID", "OriginAirportSeqID", "OriginCityMarketID", "Origin",
    "OriginCityName", "OriginState", "OriginStateFips", "OriginStateName", "OriginWac",
    "DestAirportID", "DestAirportSeqID", "DestCityMarketID", "Dest",
    "DestCityName", "DestState", "DestStateFips", "DestStateName", "DestWac",
    "CRSDepTime", "DepTime", "DepDelay", "DepDelayMinutes", "DepDel15",
    "DepartureDelayGroups", "DepTimeBlk", "TaxiOut", "WheelsOff",
    "WheelsOn", "TaxiIn", "CRSArrTime", "ArrTime", "ArrDelay", "ArrDelayMinutes",
    "ArrDel15", "ArrivalDelayGroups", "ArrTimeBlk",
    "Cancelled", "CancellationCode", "Diverted", "CRSElapsedTime", "ActualElapsedTime",
    "AirTime", "Flights", "Distance", "DistanceGroup",
    "CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay",
    "FirstDepTime", "TotalAddGTime", "LongestAddGTime", "DivAirportLandings",
    "DivReachedDest", "DivActualElapsedTime", "DivArrDelay", "DivDistance",
    "Div1Airport", "Div1AirportID", "Div1AirportSeqID", "Div1WheelsOn",
    "Div1TotalGTime", "Div1LongestGTime", "Div1WheelsOff", "Div1TailNum",
    "Div2Airport", "Div2AirportID", "Div2AirportSeqID", "Div2WheelsOn",
    "Div2TotalGTime", "Div2LongestGTime", "Div2WheelsOff", "Div2TailNum",
    "Div3Airport", "Div3AirportID", "Div3AirportSeqID", "Div3WheelsOn",
    "Div3TotalGTime", "Div3LongestGTime", "Div3WheelsOff", "Div3TailNum",
    "Div4Airport", "Div4AirportID", "Div4AirportSeqID", "Div4WheelsOn",
    "Div4TotalGTime", "Div4LongestGTime", "Div4WheelsOff", "Div4TailNum",
    "Div5Airport", "Div5AirportID", "Div5AirportSeqID", "Div5WheelsOn",
    "Div5TotalGTime", "Div5LongestGTime", "Div5WheelsOff", "Div5TailNum",
]

# A complete CSV line has one field per header name plus the empty field
# after its trailing comma.
CSV_FIELDS_PER_LINE = len(CSV_HEADER) + 1

_SPARK_TYPES = {"int": T.IntegerType(), "bigint": T.LongType(), "double": T.DoubleType(),
                "string": T.StringType(), "date": T.DateType(), "timestamp": T.TimestampType()}

FLIGHTS_SCHEMA = T.StructType([T.StructField(n, _SPARK_TYPES[k], True) for n, k in FLIGHT_TYPES])

# The seven measures and keys the core delay analyses read.
CORE_COLUMNS = ["FlightDate", "OriginAirportID", "DestAirportID", "DepTime",
                "DepDelayMinutes", "DepDel15", "ArrDelayMinutes"]
