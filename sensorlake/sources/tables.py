"""The nested measurement store: values nested under their measurement, both channels in one table.

Nesting removes the fact-to-fact join from every later read. The store is
partitioned by channel and UTC date, so time-bounded reads prune to the
partitions they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.network import Network

VALUES_TYPE = "array<struct<dimension:int,value:double>>"
STORE_SCHEMA = ("measurement_id long, station_id long, device string, location_id long, time_measured timestamp, time_received timestamp, "
                f"sensor_model int, values {VALUES_TYPE}, is_calibration boolean, date date")


def load_network(net: Network) -> DataFrame:
    """One row per measurement with its values nested (empty array if none).

    Values are grouped per parent (regular or calibration) in one aggregate
    whose groups are single measurements, then joined to the measurements on
    the same key, so the shuffle of the values is reused by the join.
    """
    parents = F.filter(F.array(
        F.struct(F.col("measurement_id").alias("pid"), F.lit(False).alias("cal")),
        F.struct(F.col("calibration_measurement_id").alias("pid"), F.lit(True).alias("cal")),
    ), lambda p: p["pid"].isNotNull())
    nested = net.values.select("dimension", "value", F.explode(parents).alias("p")) \
        .groupBy(F.col("p.pid").alias("measurement_id"), F.col("p.cal").alias("is_calibration")) \
        .agg(F.collect_list(F.struct("dimension", "value")).alias("values"))
    m = net.measurements.join(nested, ["measurement_id", "is_calibration"], "left") \
        .join(net.stations.select("station_id", "device"), "station_id", "left")
    return m.select(
        "measurement_id", "station_id", "device", "location_id", "time_measured", "time_received",
        "sensor_model", F.coalesce("values", F.array().cast(VALUES_TYPE)).alias("values"),
        "is_calibration", F.to_date("time_measured").alias("date"))


def store_network(nested: DataFrame, path: str) -> None:
    """Write the nested measurements partitioned by channel and date, sorted by station and time.

    Range partitioning on (channel, date, station, time) splits a large day
    over several tasks and files while keeping each file sorted for min/max
    skipping on station and time.
    """
    keys = ["is_calibration", "date", "station_id", "time_measured"]
    nested.repartitionByRange(*keys).sortWithinPartitions(*keys) \
        .write.mode("overwrite").partitionBy("is_calibration", "date").parquet(path)


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """The nested measurements stored at ``path``."""
    return spark.read.schema(STORE_SCHEMA).parquet(path)


def stored_readings(nested: DataFrame, calibration: bool = False, start=None) -> DataFrame:
    """One row per value of one channel, with its measurement; from ``start`` on, if given.

    Channel and start are conditions on the partition columns too, so that older dates are not read.
    """
    rows = nested.filter(F.col("is_calibration") == F.lit(calibration))
    if start is not None:
        rows = rows.filter((F.col("date") >= F.to_date(start)) & (F.col("time_measured") >= start))
    return rows.select(*[c for c in nested.columns if c != "values"], F.inline("values"))


def run_load_network(spark: SparkSession, root: str) -> DataFrame:
    from sensorlake.session import job_dir
    out = job_dir(spark, "load_network")
    nested = load_network(Network.read(spark, root))
    store_network(nested, out)
    return spark.read.schema(nested.schema).parquet(out).select(
        "measurement_id", "station_id", "device", "location_id", "time_measured", "time_received",
        "sensor_model", "values", "is_calibration", "date")
