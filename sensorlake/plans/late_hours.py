"""Repair of stored hourly means: hours that late readings touch are computed again, all others stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.network import read_table
from sensorlake.plans.dated import read_dates, replace_dates
from sensorlake.session import job_dir
from sensorlake.sources.packets import read_station_packets

LATENESS = "1 hour"
KEYS = ["device", "hour", "dimension"]
HOURS_SCHEMA = "device string, hour timestamp, dimension int, value double, value_count long, date date"


def packet_readings(packets: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """One row per value of regular packets, with its UTC ``hour``, and ``late`` if received long after the hour's end."""
    rows = read_station_packets(packets).filter(~F.col("calibration_mode")).select(
        "device", "received_at", F.date_trunc("hour", "time_measured").alias("hour"), F.inline("values"))
    late = F.col("received_at") > F.col("hour") + F.expr("INTERVAL 1 HOUR") + F.expr(f"INTERVAL {lateness}")
    return rows.select(*KEYS, "value", late.alias("late"), F.to_date("hour").alias("date"))


def hourly_means(readings: DataFrame) -> DataFrame:
    return readings.groupBy(*KEYS, "date").agg(F.avg("value").alias("value"), F.count("value").alias("value_count"))


def repair_late_hours(readings: DataFrame, path: str) -> DataFrame:
    """Bring the hourly means at ``path`` up to date with late readings; one row per repaired hour.

    ``readings`` are those of ``packet_readings``. Only dates with a late
    reading are read and written, and their other hours are written back as they were.
    """
    spark = readings.sparkSession
    touched = readings.filter("late").select(*KEYS).distinct()
    found = readings.join(touched, KEYS, "left_semi").groupBy(*KEYS, "date").agg(
        F.avg("value").alias("value"), F.count(F.lit(1)).alias("value_count"), F.count_if("late").alias("late_count"))
    folder = job_dir(spark, "repaired_hours")
    found.write.parquet(f"{folder}/hours")
    found = spark.read.schema(found.schema).parquet(f"{folder}/hours")
    dates = [r["date"] for r in found.select("date").distinct().collect()]  # at most one for each day of the calendar
    stored = read_dates(read_hours(spark, path), dates)
    whole = stored.join(found, KEYS, "left_anti").unionByName(found.drop("late_count"))
    whole.write.parquet(f"{folder}/dates")
    replace_dates(spark.read.schema(whole.schema).parquet(f"{folder}/dates"), path)
    return found.select(*KEYS, "value", "value_count", "late_count")


def read_hours(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(HOURS_SCHEMA).parquet(path)


def run_repair_late_hours(spark: SparkSession, root: str) -> DataFrame:
    """Store the hourly means without late readings, as the stream leaves them, and repair them."""
    folder = job_dir(spark, "repair_late_hours")
    readings = packet_readings(read_table(spark, root, "packets"))
    readings.write.parquet(f"{folder}/readings")
    readings = spark.read.schema(readings.schema).parquet(f"{folder}/readings")
    replace_dates(hourly_means(readings.filter("not late")), f"{folder}/hours")
    return repair_late_hours(readings, f"{folder}/hours")
