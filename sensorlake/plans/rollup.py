"""Daily station means, kept up to date as readings arrive.

The rollup is stored by date. A run looks for readings received since the last
one, which file statistics confine to recent files and those with late
arrivals, and computes the dates that these fall on again. All other dates are
neither read nor written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.network import Network, ts_lit
from sensorlake.plans.dated import read_dates, replace_dates
from sensorlake.session import job_dir
from sensorlake.sources.tables import load_network, read_store, store_network, stored_readings

SINCE = "2024-03-25 00:00:00"
KEYS = ["station_id", "date", "dimension"]
ROLLUP_SCHEMA = "station_id long, dimension int, value double, value_count long, date date"


def daily_means(readings: DataFrame) -> DataFrame:
    """Mean and number of the values (null ones left out) per station, UTC date and dimension."""
    placed = readings.filter(F.col("station_id").isNotNull() & F.col("date").isNotNull())
    return placed.groupBy(*KEYS).agg(F.avg("value").alias("value"), F.count("value").alias("value_count"))


def update_daily_rollup(nested: DataFrame, path: str, since=SINCE) -> DataFrame:
    """Bring the rollup at ``path`` up to date; one row per rollup row with a reading received from ``since`` on.

    Readings without a time of receipt are new. Whole dates are computed from
    all their readings, so that a repeated run stores the same rollup.
    ``previous_count`` counts the values received before ``since``.
    """
    spark = nested.sparkSession
    new = F.col("time_received").isNull() | (F.col("time_received") >= ts_lit(since))
    regular = nested.filter(~F.col("is_calibration") & F.col("date").isNotNull())
    dates = [r["date"] for r in regular.filter(new).select("date").distinct().collect()]  # at most one for each day of the calendar
    readings = stored_readings(read_dates(regular, dates)).filter("station_id is not null")
    found = readings.groupBy(*KEYS).agg(
        F.avg("value").alias("value"), F.count("value").alias("value_count"),
        F.count(F.when(~new, F.col("value"))).alias("previous_count"), F.max(new).alias("changed"))
    staged = job_dir(spark, "daily_rollup_changes")
    found.write.parquet(staged)
    found = spark.read.schema(found.schema).parquet(staged)
    replace_dates(found.select("station_id", "dimension", "value", "value_count", "date"), path)
    return found.filter("changed").select("station_id", "date", "dimension", "value", "value_count", "previous_count")


def read_daily_rollup(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ROLLUP_SCHEMA).parquet(path)


def run_update_daily_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Store the network by date and the rollup as it was, then bring the rollup up to date."""
    folder = job_dir(spark, "update_daily_rollup")
    store_network(load_network(Network.read(spark, root)), f"{folder}/network")
    nested = read_store(spark, f"{folder}/network")
    known = nested.filter(F.col("time_received") < ts_lit(SINCE))
    replace_dates(daily_means(stored_readings(known)), f"{folder}/rollup")
    return update_daily_rollup(nested, f"{folder}/rollup")


UPDATE_DAILY_ROLLUP_SQL = """
SELECT m.station_id, CAST(m.time_measured AS DATE) AS date, v.dimension, avg(v.value) AS value, count(v.value) AS value_count,
       count(v.value) FILTER (WHERE m.time_received < TIMESTAMPTZ '2024-03-25 00:00:00+00') AS previous_count
FROM measurement_values v JOIN measurements m ON v.measurement_id = m.measurement_id AND NOT m.is_calibration
WHERE m.station_id IS NOT NULL AND m.time_measured IS NOT NULL
GROUP BY 1, 2, 3
HAVING bool_or(m.time_received IS NULL OR m.time_received >= TIMESTAMPTZ '2024-03-25 00:00:00+00')
"""
