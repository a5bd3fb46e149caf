"""Repairs of what concurrent ingest leaves behind: places and measurements that are stored more than once."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.network import Network
from sensorlake.session import job_dir


def duplicate_locations(locations: DataFrame) -> DataFrame:
    """(location_id, kept_id, city_id, country_id) for every location that repeats an earlier one.

    Places are equal in latitude, longitude and height as numbers. City and
    country are those that the kept location gets: together from the smallest
    id with a city, else the country from the smallest id with one.
    """
    at, with_city, with_country = F.col("location_id"), F.col("city_id").isNotNull(), F.col("country_id").isNotNull()
    places = locations.filter("lat is not null and lon is not null").groupBy(*[F.col(c).alias(f"_{c}") for c in ("lat", "lon", "height")]).agg(
        F.min(at).alias("kept_id"), F.count(at).alias("n"), F.min(F.when(with_city, F.struct(at, "city_id", "country_id"))).alias("_c"),
        F.min(F.when(with_country, F.struct(at, "country_id"))).alias("_k")).filter("n > 1")
    same = (F.col("lat") == F.col("_lat")) & (F.col("lon") == F.col("_lon")) & F.col("height").eqNullSafe(F.col("_height"))
    return locations.select("location_id", "lat", "lon", "height").join(places, same).filter("location_id <> kept_id").select(
        "location_id", "kept_id", "_c.city_id",
        F.when(F.col("_c").isNotNull(), F.col("_c.country_id")).otherwise(F.col("_k.country_id")).alias("country_id"))


def merge_duplicate_locations(net: Network) -> tuple[DataFrame, Network]:
    """(one row per removed location, the repaired network).

    Stations and measurements keep all their rows and point to the kept location.
    """
    moves = duplicate_locations(net.locations).checkpoint(eager=True)

    def pointed(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("location_id").agg(F.count(F.lit(1)).alias(name))

    def repointed(rows: DataFrame) -> DataFrame:
        return rows.join(moves.select("location_id", "kept_id"), "location_id", "left").withColumn(
            "location_id", F.coalesce("kept_id", "location_id")).select(*rows.columns)

    report = moves.join(pointed(net.stations, "stations"), "location_id", "left").join(
        pointed(net.measurements, "measurements"), "location_id", "left").select(
        "location_id", "kept_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("stations", "measurements")], "city_id", "country_id")
    places = moves.select(F.col("kept_id").alias("location_id"), F.struct("city_id", "country_id").alias("_p")).distinct()
    placed = net.locations.join(moves, "location_id", "left_anti").join(places, "location_id", "left")
    locations = placed.withColumns({c: F.when(F.col("_p").isNull(), F.col(c)).otherwise(F.col(f"_p.{c}")) for c in ("city_id", "country_id")})
    return report, replace(net, locations=locations.select(*net.locations.columns), stations=repointed(net.stations),
                           measurements=repointed(net.measurements))


def remove_duplicate_measurements(net: Network) -> tuple[DataFrame, Network]:
    """(one row per removed measurement, the repaired network).

    Of measurements equal in station, time, model and channel the first to
    arrive stays, with its values; the others go with theirs. Rows without a
    station or a time of measurement stay.
    """
    keys = ["station_id", "time_measured", "is_calibration", "sensor_model"]
    arrival = F.struct(F.col("time_received").isNull().alias("unknown"), "time_received", "measurement_id")
    keyed = net.measurements.filter("station_id is not null and time_measured is not null")
    first = keyed.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(
        F.min(arrival).alias("_first"), F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    same = [F.col(k) == F.col(f"_{k}") for k in keys[:3]] + [F.col("sensor_model").eqNullSafe(F.col("_sensor_model"))]
    removed = keyed.join(first, same).select("measurement_id", F.col("_first.measurement_id").alias("kept_id"), "is_calibration") \
        .filter("measurement_id <> kept_id").checkpoint(eager=True)
    gone = removed.select(F.col("measurement_id").alias("_gone"), F.col("is_calibration").alias("_channel"))
    lost = net.values.join(gone.filter("not _channel"), F.col("measurement_id") == F.col("_gone")).unionByName(
        net.values.join(gone.filter("_channel"), F.col("calibration_measurement_id") == F.col("_gone")))
    lost = lost.select("value_id", "_gone").checkpoint(eager=True)
    counts = lost.groupBy(F.col("_gone").alias("measurement_id")).agg(F.count(F.lit(1)).alias("n"))
    report = removed.join(counts, "measurement_id", "left").select(
        "measurement_id", "kept_id", F.coalesce("n", F.lit(0)).cast("long").alias("removed_values"))
    return report, replace(net, measurements=net.measurements.join(removed, "measurement_id", "left_anti"),
                           values=net.values.join(lost, "value_id", "left_anti"))


def _store(tables: dict[str, DataFrame], folder: str) -> None:
    for name, rows in tables.items():
        rows.write.parquet(f"{folder}/{name}.parquet")


def run_merge_duplicate_locations(spark: SparkSession, root: str) -> DataFrame:
    report, net = merge_duplicate_locations(Network.read(spark, root))
    _store({"locations": net.locations, "stations": net.stations, "measurements": net.measurements}, job_dir(spark, "merge_duplicate_locations"))
    return report


def run_remove_duplicate_measurements(spark: SparkSession, root: str) -> DataFrame:
    report, net = remove_duplicate_measurements(Network.read(spark, root))
    _store({"measurements": net.measurements, "measurement_values": net.values}, job_dir(spark, "remove_duplicate_measurements"))
    return report


MERGE_DUPLICATE_LOCATIONS_SQL = """
WITH p AS (
  SELECT *, min(location_id) OVER w AS kept_id,
         first_value(CASE WHEN city_id IS NOT NULL THEN {'c': city_id, 'k': country_id} END IGNORE NULLS) OVER w AS placed,
         first_value(country_id IGNORE NULLS) OVER w AS country
  FROM locations WHERE lat IS NOT NULL AND lon IS NOT NULL
  WINDOW w AS (PARTITION BY lat, lon, height ORDER BY location_id ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)
SELECT location_id, kept_id,
       (SELECT count(*) FROM stations s WHERE s.location_id = p.location_id) AS stations,
       (SELECT count(*) FROM measurements m WHERE m.location_id = p.location_id) AS measurements,
       placed.c AS city_id, CASE WHEN placed IS NULL THEN country ELSE placed.k END AS country_id
FROM p WHERE location_id <> kept_id
"""

REMOVE_DUPLICATE_MEASUREMENTS_SQL = """
WITH m AS (
  SELECT *, first_value(measurement_id) OVER (PARTITION BY station_id, time_measured, sensor_model, is_calibration
                                              ORDER BY time_received NULLS LAST, measurement_id) AS kept_id
  FROM measurements WHERE station_id IS NOT NULL AND time_measured IS NOT NULL
)
SELECT measurement_id, kept_id,
       (SELECT count(*) FROM measurement_values v WHERE m.measurement_id =
          CASE WHEN m.is_calibration THEN v.calibration_measurement_id ELSE v.measurement_id END) AS removed_values
FROM m WHERE measurement_id <> kept_id
"""
