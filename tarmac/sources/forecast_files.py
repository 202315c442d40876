"""Forecast files in the per-day folder layout, written and gathered.

Layout: ``<root>/<MM-DD>/withZerosStats`` holds the all-flights forecast and
``<root>/<MM-DD>/withoutZerosStats`` the delayed-only one; each folder has
text part files whose lines are the day and then the forecast. Forecasts of
several airports lie one level deeper, in ``<root>/<ORIGIN>/<MM-DD>/...``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.sources.text_folders import write_text_folders

# Folder name of each population in the per-day layout.
POPULATION_FOLDERS = {"withZerosStats": "all", "withoutZerosStats": "delayed"}


def publish_forecasts(forecasts: DataFrame, root: str, by_airport: bool = True) -> None:
    """Writes one folder for each row of ``forecasts`` (origin_id, month_day,
    population, forecast) from the executors, in one job. A rerun replaces
    each folder's file, so nothing is appended."""
    leaf = F.create_map(*(F.lit(x) for pair in POPULATION_FOLDERS.items() for x in pair[::-1]))[F.col("population")]
    folder = F.concat_ws("/", *[F.col("origin_id").cast("string")] * by_airport, "month_day", leaf)
    write_text_folders(forecasts.select(folder, F.format_string("%s\n%s\n", "month_day", F.col("forecast").cast("string"))), root)


def _second_lines(spark: SparkSession, root: str, depth: int) -> DataFrame:
    """``folder`` (relative, ``depth`` names long) and the number in the second
    line of its part files, for every forecast folder below ``root``."""
    path = f"{root.rstrip('/')}/{'*/' * depth}part-*"
    try:
        files = spark.read.text(path, wholetext=True).select(F.col("_metadata.file_path").alias("file"), "value")
    except AnalysisException as error:  # no forecast folder at all
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], "folder string, forecast double")
    leaf = f"/({'[^/]+/' * (depth - 1)}(?:{'|'.join(POPULATION_FOLDERS)}))/[^/]+$"
    folders = (files.withColumn("folder", F.regexp_extract("file", leaf, 1)).filter("folder <> ''")
               .groupBy("folder").agg(F.sort_array(F.collect_list(F.struct("file", "value"))).alias("parts")))
    lines = F.filter(F.flatten(F.transform("parts", lambda p: F.split(p["value"], "\r?\n"))), lambda s: F.trim(s) != "")
    return folders.select("folder", F.trim(F.get(lines, 1)).cast("double").alias("forecast"))


def gather_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """One row per forecast folder found under ``root``: month_day (parent
    folder name), population (from the folder name) and the forecast parsed
    from the folder's second line. Folders of other names are ignored; the
    gather only reads, so running it again gives the same rows."""
    population = F.create_map(*(F.lit(x) for pair in POPULATION_FOLDERS.items() for x in pair))[F.split_part("folder", F.lit("/"), F.lit(2))]
    return _second_lines(spark, root, 2).select(F.split_part("folder", F.lit("/"), F.lit(1)).alias("month_day"),
                                                population.alias("population"), "forecast")


def gather_airport_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """The forecasts of all airports published under ``root``: ``folder`` (its
    path below ``root``), ``month_day`` and ``forecast``."""
    return _second_lines(spark, root, 3).select("folder", F.split_part("folder", F.lit("/"), F.lit(2)).alias("month_day"), "forecast")


def write_forecasts(forecasts: DataFrame, root: str) -> None:
    """Stores forecasts partitioned by month_day and population, adding only
    (month_day, population) pairs not yet stored, so a rerun after a stop
    completes the missing days and leaves written days unchanged."""
    spark = forecasts.sparkSession
    keys = ["origin_id", "month_day", "population"]
    try:
        done = spark.read.parquet(root).select(*keys).distinct()
        forecasts = forecasts.join(done, keys, "left_anti")
    except Exception as err:  # nothing stored yet
        if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
            raise
    forecasts.write.mode("append").partitionBy("month_day", "population").parquet(root)


GATHER_FORECASTS_COLUMNS = ["month_day", "population", "forecast"]
