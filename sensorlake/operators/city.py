"""City-level views: trimmed current means, station counts, directory, features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.codes import CITY_TRIM_ALPHA
from sensorlake.network import AS_OF, Network, clean_list, read_table, ts_lit
from sensorlake.operators.filters import since, valid
from sensorlake.sources.tables import stored_readings


def city_readings(net: Network, as_of=AS_OF, lookback: str = "1 hour", city_slugs=None) -> DataFrame:
    """Recent valid regular readings whose own location lies in a city.

    Columns: city_id, city_slug, dimension, value, station_id.
    """
    if net.nested is not None:
        r = valid(stored_readings(net.nested, start=ts_lit(as_of) - F.expr(f"INTERVAL {lookback}")))
    else:
        m = since(net.channel(False), "time_measured", as_of, lookback) \
            .select("measurement_id", "station_id", "location_id")
        r = valid(net.readings(False, m))
    cities = net.cities.select("city_id", F.col("slug").alias("city_slug"))
    slugs = clean_list(city_slugs)
    if slugs is not None:
        cities = cities.filter(F.col("city_slug").isin(slugs))
    loc = net.locations.filter(F.col("city_id").isNotNull()).select("location_id", "city_id")
    return r.join(loc, "location_id").join(cities, "city_id") \
        .select("city_id", "city_slug", "dimension", "value", "station_id")


def trimmed_mean(readings: DataFrame, keys: list[str], alpha: float = CITY_TRIM_ALPHA) -> DataFrame:
    """Mean of values within the [alpha/2, 1 - alpha/2] percentiles, per group.

    Percentiles interpolate linearly between order statistics and the band is
    inclusive, so a single value survives and two different values both fall
    (the group then vanishes). ``value_count`` and ``station_count`` are taken
    before trimming.

    The first pass is a grouped aggregate with map-side partial aggregation:
    the exact percentile keeps a value-to-count map per group, so its memory
    grows with the distinct values of a group, not its rows. The bounds table
    has one row per group and is joined back to the readings for the second,
    ordinary grouped mean. The planner broadcasts the bounds where they are small.
    """
    lo, hi = alpha / 2.0, 1.0 - alpha / 2.0
    stats = readings.groupBy(*keys).agg(
        F.percentile(F.col("value"), F.array(F.lit(lo), F.lit(hi))).alias("_b"),
        F.count(F.lit(1)).alias("value_count"),
        F.count_distinct("station_id").alias("station_count"),
    ).select(*[F.col(k).alias(f"_of_{k}") for k in keys], F.col("_b")[0].alias("_lo"), F.col("_b")[1].alias("_hi"),
             "value_count", "station_count")
    kept = readings.join(stats, [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys]) \
        .filter((F.col("value") >= F.col("_lo")) & (F.col("value") <= F.col("_hi")))
    return kept.groupBy(*keys).agg(
        F.avg("value").alias("value"),
        F.first("value_count").alias("value_count"),
        F.first("station_count").alias("station_count"),
    )


def city_current(net: Network, as_of=AS_OF, city_slugs=None, lookback: str = "1 hour",
                 alpha: float = CITY_TRIM_ALPHA, blacklist=None) -> DataFrame:
    """Per city and dimension, the outlier-trimmed mean of recent values.

    Every city at once; blacklisted devices are removed first.
    """
    net = net.without_devices(blacklist)
    r = city_readings(net, as_of, lookback, city_slugs)
    return trimmed_mean(r, ["city_slug", "dimension"], alpha) \
        .select("city_slug", "dimension", "value", "value_count", "station_count")


def run_city_current(spark: SparkSession, root: str) -> DataFrame:
    return city_current(Network.read(spark, root))


def _stations_by_city(net: Network) -> DataFrame:
    return net.stations.select("location_id") \
        .join(net.locations.select("location_id", "city_id"), "location_id") \
        .groupBy("city_id").agg(F.count(F.lit(1)).alias("stations"))


def city_station_counts(net: Network, blacklist=None) -> DataFrame:
    """Stations whose current location lies in each city, 0 when none."""
    net = net.without_devices(blacklist)
    per_city = _stations_by_city(net)
    return net.cities.select("city_id", F.col("slug").alias("city_slug")) \
        .join(per_city, "city_id", "left") \
        .select("city_slug", F.coalesce("stations", F.lit(0)).cast("long").alias("stations"))


def run_city_station_counts(spark: SparkSession, root: str) -> DataFrame:
    return city_station_counts(Network.read(spark, root))


def city_directory(net: Network) -> DataFrame:
    """All cities with their country's name and slug; location only if both coordinates are set."""
    countries = net.countries.select("country_id", F.col("name").alias("country_name"),
                                     F.col("slug").alias("country_slug"))
    loc = F.when(F.col("lat").isNotNull() & F.col("lon").isNotNull(),
                 F.struct(F.col("lat").alias("lat"), F.col("lon").alias("lon")))
    return net.cities.join(countries, "country_id") \
        .select("name", "slug", "country_name", "country_slug", loc.alias("location"))


def run_city_directory(spark: SparkSession, root: str) -> DataFrame:
    return city_directory(Network.read(spark, root))


def fill_city_coordinates(cities: DataFrame, countries: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Give cities without both coordinates a centre from the gazetteer.

    The place must carry the city's exact name and its country's code (case
    ignored); among several, the smallest ``place_id``. Stored coordinates stay,
    even 0.
    """
    code = countries.select("country_id", F.upper("code").alias("_ccode"))
    places = gazetteer.filter(F.col("city").isNotNull()).groupBy(
        F.col("city").alias("_name"), F.upper("country_code").alias("_code")
    ).agg(F.min_by(F.struct("lat", "lon"), F.col("place_id")).alias("_p"))
    c = cities.join(code, "country_id", "left") \
        .join(places, (F.col("name") == F.col("_name")) & (F.col("_ccode") == F.col("_code")), "left")
    has = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    found = F.col("_p").isNotNull()
    return c.select(
        "city_id",
        F.when(has, F.col("lat")).otherwise(F.col("_p.lat")).alias("lat"),
        F.when(has, F.col("lon")).otherwise(F.col("_p.lon")).alias("lon"),
        (~has & found).alias("filled"),
    )


def run_fill_city_coordinates(spark: SparkSession, root: str) -> DataFrame:
    return fill_city_coordinates(read_table(spark, root, "cities"), read_table(spark, root, "countries"),
                                 read_table(spark, root, "gazetteer"))


def city_features(net: Network, gazetteer: DataFrame, as_of=AS_OF, city_slugs=None,
                  lookback: str = "1 hour", alpha: float = CITY_TRIM_ALPHA, blacklist=None) -> DataFrame:
    """One GeoJSON Feature per city with its trimmed means and station count.

    Coordinates fall back to the gazetteer where a stored one is null or 0.
    """
    from sensorlake.functions.times import local_iso
    net = net.without_devices(blacklist)
    # Joined by id: a city without a slug keeps its means and its stations.
    current = trimmed_mean(city_readings(net, as_of, lookback, city_slugs), ["city_id", "dimension"], alpha)
    vals = current.groupBy("city_id").agg(F.array_sort(F.collect_list(F.struct(
        "dimension", "value", "value_count", "station_count"))).alias("values"))
    filled = fill_city_coordinates(
        net.cities.select("city_id", "name", "country_id",
                          F.when(F.col("lat") != 0, F.col("lat")).alias("lat"),
                          F.when(F.col("lon") != 0, F.col("lon")).alias("lon")),
        net.countries, gazetteer).select("city_id", F.col("lat").alias("_lat"), F.col("lon").alias("_lon"))
    countries = net.countries.select("country_id", F.col("name").alias("country"))
    c = net.cities
    slugs = clean_list(city_slugs)
    if slugs is not None:
        c = c.filter(F.col("slug").isin(slugs))
    c = c.join(filled, "city_id", "left").join(countries, "country_id", "left") \
        .join(_stations_by_city(net), "city_id", "left").join(vals, "city_id", "left")
    minute = F.date_trunc("minute", ts_lit(as_of))
    lat = F.when(F.col("lat").isNull() | F.col("lon").isNull() | (F.col("lat") == 0) | (F.col("lon") == 0),
                 F.col("_lat")).otherwise(F.col("lat"))
    lon = F.when(F.col("lat").isNull() | F.col("lon").isNull() | (F.col("lat") == 0) | (F.col("lon") == 0),
                 F.col("_lon")).otherwise(F.col("lon"))
    empty = F.array().cast("array<struct<dimension:int,value:double,value_count:bigint,station_count:bigint>>")
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.struct(F.lit("Point").alias("type"), F.array(lon, lat).alias("coordinates")).alias("geometry"),
        F.struct(
            F.col("name"), F.col("slug").alias("city_slug"), F.col("country"),
            F.col("tz").alias("timezone"), local_iso(minute).alias("time"),
            F.coalesce("stations", F.lit(0)).alias("station_count"),
            F.coalesce("values", empty).alias("values"),
        ).alias("properties"),
    )
    return c.select(F.col("slug").alias("city_slug"),
                    F.to_json(feature, {"ignoreNullFields": "false"}).alias("feature"))


def run_city_features(spark: SparkSession, root: str) -> DataFrame:
    return city_features(Network.read(spark, root), read_table(spark, root, "gazetteer"))


CITY_CURRENT_SQL = """
WITH r AS (
  SELECT c.slug AS city_slug, v.dimension, v.value, m.station_id
  FROM measurement_values v
  JOIN measurements m ON v.measurement_id = m.measurement_id AND NOT m.is_calibration
  JOIN locations l ON m.location_id = l.location_id
  JOIN cities c ON l.city_id = c.city_id
  WHERE m.time_measured >= TIMESTAMPTZ '2024-03-31 23:00:00+00'
    AND v.value IS NOT NULL AND NOT isnan(v.value)
), b AS (
  SELECT city_slug, dimension,
         quantile_cont(value, 0.05) AS lo, quantile_cont(value, 0.95) AS hi,
         count(*) AS value_count, count(DISTINCT station_id) AS station_count
  FROM r GROUP BY city_slug, dimension
)
SELECT b.city_slug, b.dimension, avg(r.value) AS value, b.value_count, b.station_count
FROM b JOIN r ON r.city_slug = b.city_slug AND r.dimension = b.dimension
WHERE r.value >= b.lo AND r.value <= b.hi
GROUP BY b.city_slug, b.dimension, b.value_count, b.station_count
"""

CITY_STATION_COUNTS_SQL = """
SELECT c.slug AS city_slug, count(s.station_id) AS stations
FROM cities c
LEFT JOIN locations l ON l.city_id = c.city_id
LEFT JOIN stations s ON s.location_id = l.location_id
GROUP BY c.slug
"""

CITY_DIRECTORY_SQL = """
SELECT c.name, c.slug, k.name AS country_name, k.slug AS country_slug,
       CASE WHEN c.lat IS NOT NULL AND c.lon IS NOT NULL
            THEN {'lat': c.lat, 'lon': c.lon} END AS location
FROM cities c JOIN countries k ON c.country_id = k.country_id
"""

FILL_CITY_COORDINATES_SQL = """
WITH p AS (
  SELECT g.city, upper(g.country_code) AS code, arg_min(g.lat, g.place_id) AS lat,
         arg_min(g.lon, g.place_id) AS lon
  FROM gazetteer g WHERE g.city IS NOT NULL GROUP BY 1, 2
)
SELECT c.city_id,
       CASE WHEN c.lat IS NOT NULL AND c.lon IS NOT NULL THEN c.lat ELSE p.lat END AS lat,
       CASE WHEN c.lat IS NOT NULL AND c.lon IS NOT NULL THEN c.lon ELSE p.lon END AS lon,
       NOT (c.lat IS NOT NULL AND c.lon IS NOT NULL) AND p.city IS NOT NULL AS filled
FROM cities c LEFT JOIN countries k ON c.country_id = k.country_id
LEFT JOIN p ON p.city = c.name AND p.code = upper(k.code)
"""
