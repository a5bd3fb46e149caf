"""Data-quality views over the stored facts: repeated natural keys, late arrivals, daily coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.network import Network


def duplicate_measurement_keys(net: Network) -> DataFrame:
    """Natural keys (station, time, model, channel) held by two or more measurement rows.

    Grouping treats null models as equal. One grouped aggregate with map-side
    combining, so a busy station's rows are pre-aggregated before the shuffle.
    """
    keys = ["station_id", "time_measured", "sensor_model", "is_calibration"]
    return net.measurements.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"), F.min("measurement_id").alias("first_id"),
        F.min("time_received").alias("first_received"), F.max("time_received").alias("last_received"),
    ).filter(F.col("rows") >= 2)


def run_duplicate_measurement_keys(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_measurement_keys(Network.read(spark, root))


def late_measurements(net: Network, threshold: str = "1 hour") -> DataFrame:
    """Per station, measurements received more than ``threshold`` after measuring, and the longest delay."""
    delay = (F.unix_micros("time_received") - F.unix_micros("time_measured")) / F.lit(1e6)
    limit = F.expr(f"INTERVAL {threshold}")
    m = net.measurements.filter(F.col("time_received").isNotNull() & F.col("time_measured").isNotNull()) \
        .filter(F.col("time_received") - F.col("time_measured") > limit)
    per = m.groupBy("station_id").agg(F.count(F.lit(1)).alias("late_rows"), F.max(delay).alias("max_delay_s"))
    return per.join(net.stations.select("station_id", "device"), "station_id").select(
        "device", "late_rows", "max_delay_s")


def run_late_measurements(spark: SparkSession, root: str) -> DataFrame:
    return late_measurements(Network.read(spark, root))


def station_daily_coverage(net: Network) -> DataFrame:
    """Per station and UTC day: regular measurements, first and last time, and the longest gap.

    The gap is the longest time between consecutive measurement times within
    the day (null with a single measurement), found with a lag over
    (station, day) windows, so one window never holds more than one
    station-day. Days without measurements give no row; a silent sensor shows
    as a missing day or a long gap.
    """
    m = net.channel(False).filter(F.col("time_measured").isNotNull()) \
        .select("station_id", "time_measured", F.to_date("time_measured").alias("date"))
    w = Window.partitionBy("station_id", "date").orderBy("time_measured")
    gaps = m.withColumn("_gap", (F.unix_micros("time_measured") - F.unix_micros(F.lag("time_measured").over(w)))
                        / F.lit(1e6))
    per = gaps.groupBy("station_id", "date").agg(
        F.count(F.lit(1)).alias("measurements"), F.min("time_measured").alias("first_measured"),
        F.max("time_measured").alias("last_measured"), F.max("_gap").alias("longest_gap_s"))
    return per.join(net.stations.select("station_id", "device"), "station_id").select(
        "device", "date", "measurements", "first_measured", "last_measured", "longest_gap_s")


def run_station_daily_coverage(spark: SparkSession, root: str) -> DataFrame:
    return station_daily_coverage(Network.read(spark, root))


STATION_DAILY_COVERAGE_SQL = """
WITH m AS (
  SELECT station_id, time_measured, CAST(time_measured AS DATE) AS date,
         (epoch_us(time_measured) - epoch_us(lag(time_measured) OVER (
            PARTITION BY station_id, CAST(time_measured AS DATE) ORDER BY time_measured))) / 1e6 AS gap
  FROM measurements WHERE NOT is_calibration AND time_measured IS NOT NULL
)
SELECT s.device, m.date, count(*) AS measurements, min(m.time_measured) AS first_measured,
       max(m.time_measured) AS last_measured, max(m.gap) AS longest_gap_s
FROM m JOIN stations s ON m.station_id = s.station_id
GROUP BY s.device, m.date
"""

DUPLICATE_MEASUREMENT_KEYS_SQL = """
SELECT station_id, time_measured, sensor_model, is_calibration, count(*) AS rows,
       min(measurement_id) AS first_id, min(time_received) AS first_received,
       max(time_received) AS last_received
FROM measurements GROUP BY 1, 2, 3, 4 HAVING count(*) >= 2
"""

LATE_MEASUREMENTS_SQL = """
SELECT s.device, count(*) AS late_rows,
       max(epoch_us(m.time_received) - epoch_us(m.time_measured)) / 1e6 AS max_delay_s
FROM measurements m JOIN stations s ON m.station_id = s.station_id
WHERE m.time_received - m.time_measured > INTERVAL 1 HOUR
GROUP BY s.device
"""
