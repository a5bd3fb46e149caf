"""Where stations stood, and how their readings compare, over their whole history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.network import Network, ts_lit
from sensorlake.operators.city import trimmed_mean

# Daily mean in µg/m³ that the guideline for PM2.5 (3) and PM10 (5) allows.
DAILY_LIMITS = {3: 15.0, 5: 45.0}
# PM2.5 values at or beyond these are error codes.
PM25_BOUNDS = (0.0, 999.0)


def station_location_history(net: Network) -> DataFrame:
    """One row per stay: the longest run of a station's measurements, in order of time, at one location.

    Runs are found within each day first, so that a busy station is split, and
    then joined where a day begins at the place at which the one before ended.
    """
    m = net.measurements.filter("station_id is not null and time_measured is not null and location_id is not null").select(
        "station_id", "location_id", "time_measured", "measurement_id", F.to_date("time_measured").alias("day"))

    def runs(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
        """``rows`` with ``run``, which counts the changes of location along ``order``."""
        along = Window.partitionBy(*keys).orderBy(*order)
        moved = rows.withColumn("_new", (F.lag("location_id").over(along) != F.col("location_id")).cast("int"))
        return moved.withColumn("run", F.coalesce(F.sum("_new").over(along.rowsBetween(Window.unboundedPreceding, 0)), F.lit(0)) + 1).drop("_new")

    daily = runs(m, ["station_id", "day"], ["time_measured", "measurement_id"]).groupBy("station_id", "day", "run", "location_id").agg(
        F.min("time_measured").alias("first_time"), F.max("time_measured").alias("last_time"), F.count(F.lit(1)).alias("measurements"))
    daily = daily.withColumnRenamed("run", "part")
    stays = runs(daily, ["station_id"], ["day", "part"]).groupBy("station_id", F.col("run").cast("int").alias("stay"), "location_id").agg(
        F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"), F.sum("measurements").alias("measurements"))
    places = net.locations.select("location_id", "lat", "lon", "city_id").join(
        net.cities.select("city_id", F.col("slug").alias("city_slug")), "city_id", "left")
    return stays.join(net.stations.select("station_id", "device"), "station_id").join(places, "location_id", "left").select(
        "station_id", "stay", "device", "location_id", "lat", "lon", "city_slug", "first_time", "last_time", "measurements")


def readings_in_cities(net: Network) -> DataFrame:
    """Regular readings with a time, a station id and a finite value, at an own location in an existing city."""
    m = net.channel(False).filter("station_id is not null and time_measured is not null") \
        .select("measurement_id", "station_id", "sensor_model", "location_id", "time_measured")
    places = net.locations.select("location_id", "city_id").join(net.cities.select("city_id", F.col("slug").alias("city_slug")), "city_id")
    finite = ~F.isnan("value") & (F.abs("value") != float("inf"))
    return net.readings(False, m).filter(finite).join(places, "location_id")


def city_hourly_series(net: Network, start=None, end=None, alpha: float = 0.1, city_slugs=None, blacklist=None) -> DataFrame:
    """Outlier-trimmed mean per city, UTC hour and dimension; ``start`` and ``end`` are compared with the hour's start."""
    net = net.without_devices(blacklist)
    r = readings_in_cities(net).join(net.stations.select("station_id"), "station_id", "left_semi") \
        .withColumn("hour", F.date_trunc("hour", "time_measured"))
    if start is not None:
        r = r.filter((F.col("time_measured") >= ts_lit(start)) & (F.col("hour") >= ts_lit(start)))
    if end is not None:
        r = r.filter((F.col("time_measured") < ts_lit(end) + F.expr("INTERVAL 1 HOUR")) & (F.col("hour") <= ts_lit(end)))
    if city_slugs is not None:
        r = r.filter(F.col("city_slug").isin(list(city_slugs)))
    return trimmed_mean(r, ["city_id", "city_slug", "hour", "dimension"], alpha).select(
        "city_id", "city_slug", "hour", "dimension", "value", "value_count", "station_count")


def limit_exceedance_days(net: Network, limits: dict[int, float] | None = None) -> DataFrame:
    """Per city and dimension: days with a daily mean, days above the limit, and the worst day.

    A city's daily mean is that of its stations' daily means, so that a station which sends more often weighs no more.
    """
    limits = limits or DAILY_LIMITS
    low, high = PM25_BOUNDS
    r = readings_in_cities(net).filter(F.col("dimension").isin(list(limits))) \
        .filter((F.col("dimension") != 3) | ((F.col("value") > low) & (F.col("value") < high)))
    keys = ["city_id", "city_slug", "dimension", F.to_date("time_measured").alias("day")]
    daily = r.groupBy(*keys, "station_id").agg(F.avg("value").alias("value")).groupBy("city_id", "city_slug", "dimension", "day").agg(
        F.avg("value").alias("value"))
    limit = F.element_at(F.create_map(*[F.lit(x) for pair in limits.items() for x in pair]), F.col("dimension"))
    return daily.groupBy("city_id", "city_slug", "dimension").agg(
        F.count(F.lit(1)).alias("days"), F.count_if(F.col("value") > limit).alias("exceeded"),
        F.max(F.struct("value", (-F.unix_date("day")).alias("early"))).alias("w")).select(
        "city_id", "city_slug", "dimension", "days", "exceeded", F.date_from_unix_date(-F.col("w.early")).alias("worst_day"), F.col("w.value").alias("worst_value"))


def sensor_deviation(net: Network, least: int = 3) -> DataFrame:
    """Mean distance of each sensor's daily means from the median of its city, over days with ``least`` sensors or more.

    The median runs over one value per sensor, not over readings.
    """
    place = ["city_id", "dimension", "day"]
    daily = readings_in_cities(net).filter("dimension is not null").groupBy(
        "station_id", "sensor_model", "city_id", "dimension", F.to_date("time_measured").alias("day")).agg(F.avg("value").alias("value"))
    middle = daily.groupBy(*place).agg(F.median("value").alias("median"), F.count(F.lit(1)).alias("sensors")).filter(F.col("sensors") >= least)
    return daily.join(middle, place).groupBy("station_id", "sensor_model", "dimension").agg(
        F.count(F.lit(1)).alias("days"), F.avg(F.col("value") - F.col("median")).alias("deviation"))


def run_station_location_history(spark: SparkSession, root: str) -> DataFrame:
    return station_location_history(Network.read(spark, root))


def run_city_hourly_series(spark: SparkSession, root: str) -> DataFrame:
    return city_hourly_series(Network.read(spark, root))


def run_limit_exceedance_days(spark: SparkSession, root: str) -> DataFrame:
    return limit_exceedance_days(Network.read(spark, root))


def run_sensor_deviation(spark: SparkSession, root: str) -> DataFrame:
    return sensor_deviation(Network.read(spark, root))


STATION_LOCATION_HISTORY_SQL = """
WITH m AS (
  SELECT station_id, location_id, time_measured, measurement_id,
         lag(location_id) OVER w IS DISTINCT FROM location_id AS starts
  FROM measurements WHERE time_measured IS NOT NULL AND location_id IS NOT NULL
  WINDOW w AS (PARTITION BY station_id ORDER BY time_measured, measurement_id)
), s AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY station_id ORDER BY time_measured, measurement_id
                                   ROWS UNBOUNDED PRECEDING) AS stay FROM m
)
SELECT s.station_id, s.stay, t.device, s.location_id, l.lat, l.lon, c.slug AS city_slug,
       min(s.time_measured) AS first_time, max(s.time_measured) AS last_time, count(*) AS measurements
FROM s JOIN stations t USING (station_id)
LEFT JOIN locations l ON s.location_id = l.location_id LEFT JOIN cities c ON l.city_id = c.city_id
GROUP BY ALL
"""

_CITY_READINGS = """
WITH r AS (
  SELECT m.station_id, m.sensor_model, m.time_measured, v.dimension, v.value, c.city_id, c.slug AS city_slug
  FROM measurement_values v JOIN measurements m ON v.measurement_id = m.measurement_id AND NOT m.is_calibration
  JOIN locations l ON m.location_id = l.location_id JOIN cities c ON l.city_id = c.city_id
  WHERE isfinite(v.value) AND m.station_id IS NOT NULL AND m.time_measured IS NOT NULL
)"""

CITY_HOURLY_SERIES_SQL = _CITY_READINGS + """, h AS (
  SELECT r.*, date_trunc('hour', time_measured) AS hour FROM r WHERE station_id IN (SELECT station_id FROM stations)
), b AS (
  SELECT city_id, hour, dimension, quantile_cont(value, 0.05) AS low, quantile_cont(value, 0.95) AS high,
         count(*) AS value_count, count(DISTINCT station_id) AS station_count
  FROM h GROUP BY ALL
)
SELECT h.city_id, h.city_slug, h.hour, h.dimension, avg(h.value) AS value, b.value_count, b.station_count
FROM h JOIN b ON h.city_id = b.city_id AND h.hour = b.hour AND h.dimension IS NOT DISTINCT FROM b.dimension
WHERE h.value BETWEEN b.low AND b.high GROUP BY ALL
"""

LIMIT_EXCEEDANCE_DAYS_SQL = _CITY_READINGS + """, s AS (
  SELECT city_id, city_slug, dimension, CAST(time_measured AS DATE) AS day, station_id, avg(value) AS value
  FROM r WHERE dimension = 5 OR (dimension = 3 AND value > 0 AND value < 999) GROUP BY ALL
), d AS (SELECT city_id, city_slug, dimension, day, avg(value) AS value FROM s GROUP BY ALL)
SELECT city_id, city_slug, dimension, count(*) AS days,
       count(*) FILTER (WHERE value > CASE dimension WHEN 3 THEN 15 ELSE 45 END) AS exceeded,
       first(day ORDER BY value DESC, day) AS worst_day, max(value) AS worst_value
FROM d GROUP BY ALL
"""

SENSOR_DEVIATION_SQL = _CITY_READINGS + """, d AS (
  SELECT station_id, sensor_model, city_id, dimension, CAST(time_measured AS DATE) AS day, avg(value) AS value
  FROM r WHERE dimension IS NOT NULL GROUP BY ALL
), b AS (SELECT city_id, dimension, day, median(value) AS middle FROM d GROUP BY ALL HAVING count(*) >= 3)
SELECT station_id, sensor_model, dimension, count(*) AS days, avg(value - middle) AS deviation
FROM d JOIN b USING (city_id, dimension, day) GROUP BY ALL
"""
