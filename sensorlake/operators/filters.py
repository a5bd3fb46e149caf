"""Row filters over measurements and readings: blacklist, scope, recency, validity."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.codes import PLAUSIBLE_BOUNDS
from sensorlake.network import AS_OF, Network, clean_list, read_table, ts_lit


def since(df: DataFrame, time_col: str, as_of=AS_OF, lookback: str = "1 hour") -> DataFrame:
    """Rows with ``time_col >= as_of - lookback``; no upper bound, null times drop.

    The bound is a literal, so it reaches the Parquet scan as a pushed filter.
    """
    return df.filter(F.col(time_col) >= ts_lit(as_of) - F.expr(f"INTERVAL {lookback}"))


# Ranges of dates in one condition; beyond them the narrowest gaps are read too.
MOST_RANGES = 64


def on_dates_of(batch: DataFrame, time_col: str, stored_col: str = "time_measured") -> Column:
    """Condition on ``stored_col`` for the UTC dates on which ``batch`` has rows; never true for an empty batch.

    Neighbouring dates form one range. A single row with a wrong old date adds
    its own day only, so the scan is not widened to everything in between.
    """
    day = dt.timedelta(days=1)
    found = batch.filter(F.col(time_col).isNotNull()).select(F.to_date(time_col).alias("date")).distinct().collect()
    ranges = []
    for date in sorted(r["date"] for r in found):
        if ranges and date <= ranges[-1][1]:
            ranges[-1][1] = date + day
        else:
            ranges.append([date, date + day])
    while len(ranges) > MOST_RANGES:
        k = min(range(len(ranges) - 1), key=lambda i: ranges[i + 1][0] - ranges[i][1])
        ranges[k:k + 2] = [[ranges[k][0], ranges[k + 1][1]]]
    stored = F.col(stored_col)
    return reduce(or_, [(stored >= F.lit(low).cast("timestamp")) & (stored < F.lit(high).cast("timestamp")) for low, high in ranges], F.lit(False))


def recent_rows(net: Network, as_of=AS_OF, lookback: str = "1 hour") -> DataFrame:
    """Regular measurements measured at or after ``as_of - lookback``."""
    return since(net.channel(False), "time_measured", as_of, lookback) \
        .select("measurement_id", "time_measured")


def run_recent_rows(spark: SparkSession, root: str) -> DataFrame:
    return recent_rows(Network.read(spark, root))


def exclude_devices(df: DataFrame, stations: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Remove rows whose station's device is blacklisted; rows without a station stay."""
    banned = stations.join(blacklist.select("device").distinct(), "device", "left_semi") \
        .select("station_id")
    return df.join(banned, "station_id", "left_anti")


def exclude_blacklisted(net: Network, blacklist: DataFrame) -> DataFrame:
    """Measurements of both channels whose station is not blacklisted, with device."""
    kept = exclude_devices(net.measurements, net.stations, blacklist)
    return kept.join(net.stations.select("station_id", "device"), "station_id", "left") \
        .select("measurement_id", "device")


def run_exclude_blacklisted(spark: SparkSession, root: str) -> DataFrame:
    from sensorlake.sources.blacklist import read_blacklist
    files = read_table(spark, root, "landed_files")
    return exclude_blacklisted(Network.read(spark, root), read_blacklist(files))


def select_scope(net: Network, devices=None, city_slugs=None) -> DataFrame:
    """Regular measurements of listed devices and of listed cities (own location).

    Without a city list every measurement stays, city or not; with one, only
    measurements whose own location lies in a listed city.
    """
    devices, city_slugs = clean_list(devices), clean_list(city_slugs)
    m = net.with_device(net.channel(False), "left")
    if devices is not None:
        m = m.filter(F.col("device").isin(devices))
    loc_city = net.locations.select("location_id", "city_id") \
        .join(net.cities.select("city_id", F.col("slug").alias("city_slug")), "city_id")
    m = m.join(loc_city, "location_id", "left")
    if city_slugs is not None:
        m = m.filter(F.col("city_slug").isin(city_slugs))
    return m.select("measurement_id", "device", "city_slug")


def run_select_scope(spark: SparkSession, root: str) -> DataFrame:
    return select_scope(Network.read(spark, root))


def bounds_frame(spark: SparkSession, bounds: dict | None = None) -> DataFrame:
    """Per-dimension exclusive plausibility bounds as a small DataFrame; ``bounds`` replaces the default of the dimensions it names."""
    b = PLAUSIBLE_BOUNDS | (bounds or {})
    return spark.createDataFrame([(int(k), float(lo), float(hi)) for k, (lo, hi) in b.items()],
                                 "dimension int, low double, high double")


def plausible(readings: DataFrame, bounds: dict | None = None) -> DataFrame:
    """Keep ``low < value < high`` per dimension; other dimensions use (-inf, inf).

    The bounds table has one row per bounded dimension, so it is broadcast.
    The open infinite interval still removes null, NaN and the infinities.
    """
    b = F.broadcast(bounds_frame(readings.sparkSession, bounds))
    r = readings.join(b, "dimension", "left")
    low = F.coalesce(F.col("low"), F.lit(float("-inf")))
    high = F.coalesce(F.col("high"), F.lit(float("inf")))
    v = F.col("value")
    return r.filter(v.isNotNull() & ~F.isnan(v) & (v > low) & (v < high)).drop("low", "high")


def plausible_readings(net: Network, bounds: dict | None = None) -> DataFrame:
    """Regular readings inside the plausibility bounds."""
    return plausible(net.readings(False), bounds).select("value_id", "dimension", "value")


def run_plausible_readings(spark: SparkSession, root: str) -> DataFrame:
    return plausible_readings(Network.read(spark, root))


def valid(df: DataFrame, col: str = "value") -> DataFrame:
    """Drop null and NaN values; infinities stay."""
    v = F.col(col)
    return df.filter(v.isNotNull() & ~F.isnan(v))


def valid_values(net: Network) -> DataFrame:
    """Value rows of either channel that hold a number; the parent need not exist."""
    return valid(net.values).select("value_id", "dimension", "value")


def run_valid_values(spark: SparkSession, root: str) -> DataFrame:
    return valid_values(Network.read(spark, root))


RECENT_ROWS_SQL = """
SELECT measurement_id, time_measured FROM measurements
WHERE NOT is_calibration AND time_measured >= TIMESTAMPTZ '2024-03-31 23:00:00+00'
"""

VALID_VALUES_SQL = """
SELECT value_id, dimension, value FROM measurement_values
WHERE value IS NOT NULL AND NOT isnan(value)
"""

PLAUSIBLE_READINGS_SQL = """
SELECT v.value_id, v.dimension, v.value
FROM measurement_values v JOIN measurements m
  ON v.measurement_id = m.measurement_id AND NOT m.is_calibration
WHERE v.value IS NOT NULL AND NOT isnan(v.value) AND isfinite(v.value)
  AND (v.dimension IS DISTINCT FROM 3 OR (v.value > 0 AND v.value < 999))
"""

SELECT_SCOPE_SQL = """
SELECT m.measurement_id, s.device, c.slug AS city_slug
FROM measurements m
LEFT JOIN stations s ON m.station_id = s.station_id
LEFT JOIN locations l ON m.location_id = l.location_id
LEFT JOIN cities c ON l.city_id = c.city_id
WHERE NOT m.is_calibration
"""
