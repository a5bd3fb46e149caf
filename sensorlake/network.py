"""The stored network and the reading views every operator builds on.

The store keeps seven normalized tables. Measurements of both channels live in
one table with ``is_calibration``; a value row points to its regular parent
through ``measurement_id`` or to its calibration parent through
``calibration_measurement_id``.

Joins between the two fact tables (measurements and values) are shuffle joins
on the measurement id, which is unique, so they never skew. Joins from facts to
the station or location dimension are left to the planner: Catalyst broadcasts
a side whose scanned size is under ``spark.sql.autoBroadcastJoinThreshold`` and
otherwise plans a sort-merge join, which adaptive execution splits when one
station holds a large share of the rows.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, replace
from typing import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Default evaluation instant of time-relative queries (the wall clock in a
# live service; a parameter here so results are reproducible).
AS_OF = _dt.datetime(2024, 4, 1, 0, 0, 0)

NETWORK_TABLES = ("countries", "cities", "locations", "stations", "measurements",
                  "measurement_values", "station_status")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def ts_lit(value) -> Column:
    """A UTC timestamp literal from a datetime or an ISO text."""
    if isinstance(value, str):
        return F.to_timestamp(F.lit(value))
    if isinstance(value, _dt.datetime):
        return F.to_timestamp(F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")))
    return F.lit(value)


def clean_list(items: Iterable[str] | None) -> list[str] | None:
    """Trim entries and drop blanks; ``None`` stays ``None`` (no list given)."""
    if items is None:
        return None
    return [s.strip() for s in items if s is not None and s.strip()]


@dataclass(frozen=True)
class Network:
    """The seven stored tables as DataFrames.

    ``nested`` may hold the measurements once more as ``sources.tables`` stores
    them, by channel and date with their values inside; time-bounded queries
    then read only the partitions they need.
    """

    countries: DataFrame
    cities: DataFrame
    locations: DataFrame
    stations: DataFrame
    measurements: DataFrame
    values: DataFrame
    status: DataFrame
    nested: DataFrame | None = None

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> "Network":
        """Read the network from ``<root>/<table>.parquet`` files."""
        t = {name: read_table(spark, root, name) for name in NETWORK_TABLES}
        return cls(t["countries"], t["cities"], t["locations"], t["stations"],
                   t["measurements"], t["measurement_values"], t["station_status"])

    @property
    def spark(self) -> SparkSession:
        return self.stations.sparkSession

    # -- blacklist ---------------------------------------------------------------
    def without_devices(self, blacklist) -> "Network":
        """Remove blacklisted stations with their measurements, values and status rows.

        ``blacklist`` is an iterable of device strings or a one-column DataFrame
        ``device``; devices compare exactly. Geography is untouched. Values
        whose parent measurement is removed go with it; values pointing to no
        stored measurement are kept here and dropped by the reading views.
        """
        if blacklist is None:
            return self
        if not isinstance(blacklist, DataFrame):
            devices = sorted({d for d in blacklist if d is not None})
            if not devices:
                return self
            blacklist = self.spark.createDataFrame([(d,) for d in devices], "device string")
        banned = self.stations.join(blacklist.select("device").distinct(), "device", "left_semi") \
            .select("station_id")
        stations = self.stations.join(banned, "station_id", "left_anti")
        dropped = self.measurements.join(banned, "station_id", "left_semi") \
            .select("measurement_id", "is_calibration")
        measurements = self.measurements.join(banned, "station_id", "left_anti")
        reg = dropped.filter(~F.col("is_calibration")).select(F.col("measurement_id").alias("_rid"))
        cal = dropped.filter(F.col("is_calibration")).select(F.col("measurement_id").alias("_cid"))
        values = (self.values
                  .join(reg, F.col("measurement_id") == F.col("_rid"), "left_anti")
                  .join(cal, F.col("calibration_measurement_id") == F.col("_cid"), "left_anti"))
        status = self.status.join(banned, "station_id", "left_anti")
        nested = None if self.nested is None else self.nested.join(banned, "station_id", "left_anti")
        return replace(self, stations=stations, measurements=measurements, values=values,
                       status=status, nested=nested)

    # -- reading views -----------------------------------------------------------
    def channel(self, calibration: bool = False) -> DataFrame:
        """Measurements of one channel."""
        flag = F.col("is_calibration") if calibration else ~F.col("is_calibration")
        return self.measurements.filter(flag)

    def readings(self, calibration: bool = False, measurements: DataFrame | None = None) -> DataFrame:
        """One row per value with its parent measurement, for one channel.

        Columns: value_id, dimension, value, and every measurement column.
        ``measurements`` may be a pre-filtered subset of that channel.
        """
        parent = "calibration_measurement_id" if calibration else "measurement_id"
        m = measurements if measurements is not None else self.channel(calibration)
        v = self.values.filter(F.col(parent).isNotNull()).select(
            "value_id", "dimension", "value", F.col(parent).alias("measurement_id"))
        return v.join(m, "measurement_id")

    def all_readings(self, measurements: DataFrame | None = None) -> DataFrame:
        """Readings of both channels: each value joined to every parent it names."""
        parents = F.filter(F.array(
            F.struct(F.col("measurement_id").alias("pid"), F.lit(False).alias("cal")),
            F.struct(F.col("calibration_measurement_id").alias("pid"), F.lit(True).alias("cal")),
        ), lambda p: p["pid"].isNotNull())
        v = self.values.select("value_id", "dimension", "value", F.explode(parents).alias("p")) \
            .select("value_id", "dimension", "value", F.col("p.pid").alias("measurement_id"),
                    F.col("p.cal").alias("is_calibration"))
        m = measurements if measurements is not None else self.measurements
        return v.join(m, ["measurement_id", "is_calibration"])

    def with_device(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Add ``device`` to rows carrying ``station_id``."""
        return df.join(self.stations.select("station_id", "device"), "station_id", how)
