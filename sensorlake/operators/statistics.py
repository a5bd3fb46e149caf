"""Network statistics: totals, activity, coverage, distributions and rankings.

Each statistic is one pass over its table with all of its aggregates
together (map-side partial aggregation, then one small final merge). One-row
results are assembled from single-row aggregates by a final global
aggregate rather than a cross join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.functions.codes import dimension_name, dimension_unit, model_name
from sensorlake.network import AS_OF, Network, read_table, ts_lit
from sensorlake.operators.filters import valid
from sensorlake.sources import export

ACTIVE_WINDOWS = (("active_1h", "1 HOUR"), ("active_24h", "24 HOURS"), ("active_7d", "7 DAYS"),
                  ("active_30d", "30 DAYS"))
TIMEFRAMES = (("last_24h", "24 HOURS"), ("last_7d", "7 DAYS"), ("last_30d", "30 DAYS"))


def _since(col: str, as_of, span: str):
    return F.col(col) >= ts_lit(as_of) - F.expr(f"INTERVAL {span}")


def _value_count(net: Network) -> DataFrame:
    """One row ``values``: value rows whose parent measurement exists in the network.

    Each value is joined to every parent it names; a value naming two existing
    parents is counted once through a distinct count over just those rows.
    """
    both = F.col("measurement_id").isNotNull() & F.col("calibration_measurement_id").isNotNull()
    v = net.values.withColumn("_both", both)
    parents = F.filter(F.array(
        F.struct(F.col("measurement_id").alias("pid"), F.lit(False).alias("cal")),
        F.struct(F.col("calibration_measurement_id").alias("pid"), F.lit(True).alias("cal")),
    ), lambda p: p["pid"].isNotNull())
    ex = v.select("value_id", "_both", F.explode(parents).alias("p")).select(
        "value_id", "_both", F.col("p.pid").alias("measurement_id"), F.col("p.cal").alias("is_calibration"))
    j = ex.join(net.measurements.select("measurement_id", "is_calibration"), ["measurement_id", "is_calibration"])
    return j.agg((F.count_if(~F.col("_both")) + F.count_distinct(F.when(F.col("_both"), F.col("value_id"))))
                 .cast("long").alias("values"))


def network_totals(net: Network, blacklist=None) -> DataFrame:
    """One row of table counts and the time range of regular measurements."""
    geo = net
    net = net.without_devices(blacklist)
    parts = {
        "countries": geo.countries.agg(F.count(F.lit(1)).alias("n")),
        "cities": geo.cities.agg(F.count(F.lit(1)).alias("n")),
        "locations": geo.locations.agg(F.count(F.lit(1)).alias("n")),
        "stations": net.stations.agg(F.count(F.lit(1)).alias("n")),
        "status_entries": net.status.agg(F.count(F.lit(1)).alias("n")),
        "values": _value_count(net).select(F.col("values").alias("n")),
    }
    m = net.measurements.agg(
        F.count_if(~F.col("is_calibration")).alias("measurements"),
        F.count_if(F.col("is_calibration")).alias("calibration_measurements"),
        F.min(F.when(~F.col("is_calibration"), F.col("time_measured"))).alias("earliest_measurement"),
        F.max(F.when(~F.col("is_calibration"), F.col("time_measured"))).alias("latest_measurement"),
    )
    rows = m.select(F.lit(None).cast("string").alias("k"), F.lit(None).cast("long").alias("n"),
                    "measurements", "calibration_measurements", "earliest_measurement", "latest_measurement")
    for k, df in parts.items():
        rows = rows.unionByName(df.select(F.lit(k).alias("k"), F.col("n").cast("long").alias("n"),
                                          F.lit(None).cast("long").alias("measurements"),
                                          F.lit(None).cast("long").alias("calibration_measurements"),
                                          F.lit(None).cast("timestamp").alias("earliest_measurement"),
                                          F.lit(None).cast("timestamp").alias("latest_measurement")))

    def pick(k):
        return F.coalesce(F.max(F.when(F.col("k") == k, F.col("n"))), F.lit(0)).cast("long").alias(k)

    return rows.agg(
        pick("countries"), pick("cities"), pick("locations"), pick("stations"),
        F.coalesce(F.max("measurements"), F.lit(0)).cast("long").alias("measurements"),
        F.coalesce(F.max("calibration_measurements"), F.lit(0)).cast("long").alias("calibration_measurements"),
        pick("values"), pick("status_entries"),
        F.max("earliest_measurement").alias("earliest_measurement"),
        F.max("latest_measurement").alias("latest_measurement"),
    )


def run_network_totals(spark: SparkSession, root: str) -> DataFrame:
    return network_totals(Network.read(spark, root))


def active_station_counts(net: Network, as_of=AS_OF, blacklist=None) -> DataFrame:
    """Stations active within 1 h, 24 h, 7 d and 30 d of ``as_of``, in one pass."""
    net = net.without_devices(blacklist)
    return net.stations.agg(*[F.count_if(_since("last_active", as_of, span)).cast("long").alias(name)
                              for name, span in ACTIVE_WINDOWS])


def run_active_station_counts(spark: SparkSession, root: str) -> DataFrame:
    return active_station_counts(Network.read(spark, root))


def measurement_timeframes(net: Network, as_of=AS_OF, blacklist=None) -> DataFrame:
    """Regular measurements within 24 h, 7 d and 30 d of ``as_of``, in one pass."""
    net = net.without_devices(blacklist)
    m = net.channel(False).filter(_since("time_measured", as_of, TIMEFRAMES[-1][1]))
    return m.agg(*[F.count_if(_since("time_measured", as_of, span)).cast("long").alias(name)
                   for name, span in TIMEFRAMES])


def run_measurement_timeframes(spark: SparkSession, root: str) -> DataFrame:
    return measurement_timeframes(Network.read(spark, root))


def stations_by_source(net: Network, blacklist=None) -> DataFrame:
    """Stations per source; null and unknown codes form one group with source null."""
    net = net.without_devices(blacklist)
    src = F.when(F.col("source").isin(1, 2, 3), F.col("source")).cast("int")
    return net.stations.groupBy(src.alias("source")).agg(F.count(F.lit(1)).alias("stations"))


def run_stations_by_source(spark: SparkSession, root: str) -> DataFrame:
    return stations_by_source(Network.read(spark, root))


def _station_cities(net: Network) -> DataFrame:
    """station_id, city_id of each station's current location."""
    return net.stations.select("station_id", "location_id") \
        .join(net.locations.select("location_id", "city_id"), "location_id") \
        .filter(F.col("city_id").isNotNull())


def stations_by_country(net: Network, blacklist=None) -> DataFrame:
    """Distinct stations per country name, through the city of the current location."""
    net = net.without_devices(blacklist)
    sc = _station_cities(net).join(net.cities.select("city_id", "country_id"), "city_id") \
        .join(net.countries.select("country_id", F.col("name").alias("country")), "country_id")
    return sc.groupBy("country").agg(F.count_distinct("station_id").alias("stations"))


def run_stations_by_country(spark: SparkSession, root: str) -> DataFrame:
    return stations_by_country(Network.read(spark, root))


def sensor_model_counts(net: Network, blacklist=None) -> DataFrame:
    """Measurements per sensor model name and channel; unknown codes share one label."""
    net = net.without_devices(blacklist)
    channel = F.when(F.col("is_calibration"), F.lit("calibration")).otherwise(F.lit("regular"))
    return net.measurements.groupBy(channel.alias("channel"), model_name(F.col("sensor_model")).alias("model_name")) \
        .agg(F.count(F.lit(1)).alias("measurements"))


def run_sensor_model_counts(spark: SparkSession, root: str) -> DataFrame:
    return sensor_model_counts(Network.read(spark, root))


def status_by_level(net: Network, blacklist=None) -> DataFrame:
    """Status rows per ``level_<n>``; a null level forms its own row."""
    net = net.without_devices(blacklist)
    key = F.concat(F.lit("level_"), F.col("level").cast("string"))
    return net.status.groupBy(key.alias("level_key")).agg(F.count(F.lit(1)).alias("entries"))


def run_status_by_level(spark: SparkSession, root: str) -> DataFrame:
    return status_by_level(Network.read(spark, root))


def dimension_statistics(net: Network, blacklist=None) -> DataFrame:
    """Count, mean, min and max of valid values per dimension over both channels."""
    net = net.without_devices(blacklist)
    r = valid(net.all_readings(net.measurements.select("measurement_id", "is_calibration")))
    s = r.groupBy("dimension").agg(F.count(F.lit(1)).alias("count"), F.avg("value").alias("mean"),
                                   F.min("value").alias("min"), F.max("value").alias("max"))

    def finite(name):
        c = F.col(name)
        return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c).alias(name)

    return s.select("dimension", dimension_name(F.col("dimension")).alias("name"),
                    dimension_unit(F.col("dimension")).alias("unit"), "count",
                    finite("mean"), finite("min"), finite("max"))


def run_dimension_statistics(spark: SparkSession, root: str) -> DataFrame:
    return dimension_statistics(Network.read(spark, root))


def top_cities(net: Network, n: int = 10, blacklist=None) -> DataFrame:
    """The ``n`` cities with the most distinct stations at their current location."""
    if n < 1:
        raise ValueError("n must be at least 1")
    net = net.without_devices(blacklist)
    per_city = _station_cities(net).groupBy("city_id").agg(F.count_distinct("station_id").alias("stations"))
    countries = net.countries.select("country_id", F.col("name").alias("country"))
    c = per_city.join(net.cities.select("city_id", F.col("name").alias("city"), "country_id"),
                      "city_id").join(countries, "country_id", "left")
    keys = [F.col("stations").desc(), F.col("city").asc(), F.col("country").asc()]
    top = c.orderBy(*keys).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*keys)).alias("rank"), "city", "country",
                      "stations")


def run_top_cities(spark: SparkSession, root: str) -> DataFrame:
    return top_cities(Network.read(spark, root))


def station_summary(net: Network, blacklist=None) -> DataFrame:
    """Every station with last activity, current coordinates and regular measurement count."""
    net = net.without_devices(blacklist)
    counts = net.channel(False).groupBy("station_id").agg(F.count(F.lit(1)).alias("measurements"))
    loc = net.locations.select("location_id", "lat", "lon")
    return net.stations.join(loc, "location_id", "left").join(counts, "station_id", "left").select(
        "device", "last_active", "lat", "lon",
        F.coalesce("measurements", F.lit(0)).cast("long").alias("measurements"))


def run_station_summary(spark: SparkSession, root: str) -> DataFrame:
    return export.exported(station_summary(Network.read(spark, root)), "station_summary",
                           lambda rows, out: export.write_csv(export.stations_csv(rows), out))


def _rows(df: DataFrame, names: list[str]) -> DataFrame:
    """One-row frame of ``<name>`` and ``<name>_banned`` columns as (metric, total, banned) rows."""
    return df.select(F.explode(F.array(*[F.struct(F.lit(n).alias("metric"), F.col(n).cast("long").alias("total"),
                                                  F.col(f"{n}_banned").cast("long").alias("banned"))
                                         for n in names])).alias("r")).select("r.*")


def blacklist_corrected_statistics(net: Network, blacklist: DataFrame, as_of=AS_OF) -> DataFrame:
    """Stored summaries minus the blacklisted devices' share, floored at 0.

    Each table is read once: rows carry a flag for belonging to a blacklisted
    station, and every summary is computed as a plain count and a count of
    flagged rows side by side, so the correction costs no second pass. Source
    groups that reach 0 are dropped. Equal, metric by metric, to computing the
    summaries with the blacklist applied first.
    """
    banned = net.stations.join(blacklist.select("device").distinct(), "device", "left_semi") \
        .select("station_id", F.lit(True).alias("_b"))
    flag = F.coalesce(F.col("_b"), F.lit(False))
    st = net.stations.join(banned, "station_id", "left").withColumn("_b", flag)
    m = net.measurements.join(banned, "station_id", "left").withColumn("_b", flag)
    status = net.status.join(banned, "station_id", "left").withColumn("_b", flag)
    b, reg, cal = F.col("_b"), ~F.col("is_calibration"), F.col("is_calibration")

    s_counts = st.agg(F.count(F.lit(1)).alias("stations"), F.count_if(b).alias("stations_banned"),
                      *[F.count_if(_since("last_active", as_of, span)).alias(k) for k, span in ACTIVE_WINDOWS],
                      *[F.count_if(_since("last_active", as_of, span) & b).alias(f"{k}_banned")
                        for k, span in ACTIVE_WINDOWS])
    m_counts = m.agg(F.count_if(reg).alias("measurements"), F.count_if(reg & b).alias("measurements_banned"),
                     F.count_if(cal).alias("calibration_measurements"),
                     F.count_if(cal & b).alias("calibration_measurements_banned"),
                     *[F.count_if(reg & _since("time_measured", as_of, span)).alias(k) for k, span in TIMEFRAMES],
                     *[F.count_if(reg & _since("time_measured", as_of, span) & b).alias(f"{k}_banned")
                       for k, span in TIMEFRAMES])
    t_counts = status.agg(F.count(F.lit(1)).alias("status_entries"), F.count_if(b).alias("status_entries_banned"))

    both = F.col("measurement_id").isNotNull() & F.col("calibration_measurement_id").isNotNull()
    parents = F.filter(F.array(
        F.struct(F.col("measurement_id").alias("pid"), F.lit(False).alias("cal")),
        F.struct(F.col("calibration_measurement_id").alias("pid"), F.lit(True).alias("cal")),
    ), lambda p: p["pid"].isNotNull())
    vx = net.values.select("value_id", both.alias("_both"), F.explode(parents).alias("p")).select(
        "value_id", "_both", F.col("p.pid").alias("measurement_id"), F.col("p.cal").alias("is_calibration"))
    vj = vx.join(m.select("measurement_id", "is_calibration", "_b"), ["measurement_id", "is_calibration"])
    single = ~F.col("_both")
    v_counts = vj.agg(
        (F.count_if(single) + F.count_distinct(F.when(F.col("_both"), F.col("value_id")))).alias("values"),
        (F.count_if(single & b) + F.count_distinct(F.when(F.col("_both"), F.col("value_id")))
         - F.count_distinct(F.when(F.col("_both") & ~b, F.col("value_id")))).alias("values_banned"))

    rows = _rows(s_counts, ["stations"] + [k for k, _ in ACTIVE_WINDOWS]) \
        .unionByName(_rows(m_counts, ["measurements", "calibration_measurements"] + [k for k, _ in TIMEFRAMES])) \
        .unionByName(_rows(t_counts, ["status_entries"])).unionByName(_rows(v_counts, ["values"])) \
        .select("metric", F.lit(None).cast("int").alias("source"), "total", "banned")
    src = F.when(F.col("source").isin(1, 2, 3), F.col("source")).cast("int")
    by_source = st.groupBy(src.alias("source")).agg(F.count(F.lit(1)).alias("total"), F.count_if(b).alias("banned")) \
        .select(F.lit("source").alias("metric"), "source", "total", "banned")
    out = rows.unionByName(by_source).select(
        "metric", "source", F.greatest(F.lit(0), F.col("total") - F.col("banned")).cast("long").alias("value"))
    return out.filter((F.col("metric") != "source") | (F.col("value") > 0))


def run_blacklist_corrected_statistics(spark: SparkSession, root: str) -> DataFrame:
    from sensorlake.sources.blacklist import read_blacklist
    bl = read_blacklist(read_table(spark, root, "landed_files"))
    return blacklist_corrected_statistics(Network.read(spark, root), bl)


def statistics_snapshot(net: Network, as_of=AS_OF, blacklist=None) -> DataFrame:
    """One nested row of every network statistic, ready to serve as one JSON document.

    Fields: timestamp, totals, active_stations, data_coverage, distribution
    (by source label, by country, top cities, sensor models per channel, status
    levels) and dimensions. Empty input gives zero counts, empty maps and
    lists and null coverage times.
    """
    from sensorlake.functions.codes import source_label
    t = network_totals(net, blacklist)
    a = active_station_counts(net, as_of, blacklist)
    f = measurement_timeframes(net, as_of, blacklist)
    by_source = stations_by_source(net, blacklist).select(
        F.struct(source_label(F.col("source")).alias("k"), F.col("stations").alias("v")).alias("e"))
    by_country = stations_by_country(net, blacklist).groupBy(F.coalesce("country", F.lit("unknown")).alias("k")) \
        .agg(F.sum("stations").alias("v")).select(F.struct("k", "v").alias("e"))
    models = sensor_model_counts(net, blacklist)
    levels = status_by_level(net, blacklist).select(
        F.struct(F.coalesce("level_key", F.lit("unknown")).alias("k"), F.col("entries").alias("v")).alias("e"))
    cities = top_cities(net, 10, blacklist).select(F.struct("rank", "city", "country", "stations").alias("e"))
    dims = dimension_statistics(net, blacklist).select(
        F.struct("dimension", "name", "unit", "count", "mean", "min", "max").alias("e"))

    def as_map(df, name):
        return df.agg(F.map_from_entries(F.collect_list("e")).alias(name))

    def as_list(df, name, order):
        return df.agg(F.array_sort(F.collect_list("e"), order).alias(name))

    reg = models.filter(F.col("channel") == "regular").select(
        F.struct(F.col("model_name").alias("k"), F.col("measurements").alias("v")).alias("e"))
    cal = models.filter(F.col("channel") == "calibration").select(
        F.struct(F.col("model_name").alias("k"), F.col("measurements").alias("v")).alias("e"))
    by_rank = (lambda x, y: (x["rank"] - y["rank"]).cast("int"))
    by_count = (lambda x, y: F.when(x["count"] > y["count"], -1).when(x["count"] < y["count"], 1)
                .otherwise((x["dimension"] - y["dimension"]).cast("int")))
    pieces = [t, a, f, as_map(by_source, "sources"), as_map(by_country, "by_country"),
              as_list(cities, "top_cities", by_rank), as_map(reg, "sensor_models"),
              as_map(cal, "calibration_sensor_models"), as_map(levels, "status_levels"),
              as_list(dims, "dimensions", by_count)]
    # Each piece is a single-row aggregate; line them up by a constant key.
    row = None
    for p in pieces:
        p = p.withColumn("_one", F.lit(1))
        row = p if row is None else row.join(p, "_one")
    return row.select(
        ts_lit(as_of).alias("timestamp"),
        F.struct("countries", "cities", "locations", "stations", "measurements", "calibration_measurements",
                 "values", "status_entries").alias("totals"),
        F.struct(*[F.col(k) for k, _ in ACTIVE_WINDOWS]).alias("active_stations"),
        F.struct(F.col("earliest_measurement").alias("earliest"), F.col("latest_measurement").alias("latest"),
                 *[F.col(k) for k, _ in TIMEFRAMES]).alias("data_coverage"),
        F.struct(F.col("sources").alias("by_source"), F.col("by_country"),
                 "top_cities", "sensor_models", "calibration_sensor_models", "status_levels").alias("distribution"),
        "dimensions",
    )


def run_statistics_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return statistics_snapshot(Network.read(spark, root))


NETWORK_TOTALS_SQL = """
SELECT (SELECT count(*) FROM countries) AS countries,
       (SELECT count(*) FROM cities) AS cities,
       (SELECT count(*) FROM locations) AS locations,
       (SELECT count(*) FROM stations) AS stations,
       (SELECT count(*) FROM measurements WHERE NOT is_calibration) AS measurements,
       (SELECT count(*) FROM measurements WHERE is_calibration) AS calibration_measurements,
       (SELECT count(*) FROM measurement_values v WHERE
          EXISTS (SELECT 1 FROM measurements m WHERE m.measurement_id = v.measurement_id AND NOT m.is_calibration)
          OR EXISTS (SELECT 1 FROM measurements m WHERE m.measurement_id = v.calibration_measurement_id
                     AND m.is_calibration)) AS "values",
       (SELECT count(*) FROM station_status) AS status_entries,
       (SELECT min(time_measured) FROM measurements WHERE NOT is_calibration) AS earliest_measurement,
       (SELECT max(time_measured) FROM measurements WHERE NOT is_calibration) AS latest_measurement
"""

ACTIVE_STATION_COUNTS_SQL = """
SELECT count(*) FILTER (WHERE last_active >= TIMESTAMPTZ '2024-03-31 23:00:00+00') AS active_1h,
       count(*) FILTER (WHERE last_active >= TIMESTAMPTZ '2024-03-31 00:00:00+00') AS active_24h,
       count(*) FILTER (WHERE last_active >= TIMESTAMPTZ '2024-03-25 00:00:00+00') AS active_7d,
       count(*) FILTER (WHERE last_active >= TIMESTAMPTZ '2024-03-02 00:00:00+00') AS active_30d
FROM stations
"""

MEASUREMENT_TIMEFRAMES_SQL = """
SELECT count(*) FILTER (WHERE time_measured >= TIMESTAMPTZ '2024-03-31 00:00:00+00') AS last_24h,
       count(*) FILTER (WHERE time_measured >= TIMESTAMPTZ '2024-03-25 00:00:00+00') AS last_7d,
       count(*) FILTER (WHERE time_measured >= TIMESTAMPTZ '2024-03-02 00:00:00+00') AS last_30d
FROM measurements WHERE NOT is_calibration
"""

STATIONS_BY_SOURCE_SQL = """
SELECT CASE WHEN source IN (1, 2, 3) THEN source END AS source, count(*) AS stations
FROM stations GROUP BY 1
"""

STATIONS_BY_COUNTRY_SQL = """
SELECT k.name AS country, count(DISTINCT s.station_id) AS stations
FROM stations s JOIN locations l ON s.location_id = l.location_id
JOIN cities c ON l.city_id = c.city_id JOIN countries k ON c.country_id = k.country_id
GROUP BY 1
"""

SENSOR_MODEL_COUNTS_SQL = """
SELECT CASE WHEN is_calibration THEN 'calibration' ELSE 'regular' END AS channel,
       CASE sensor_model WHEN 1 THEN 'SEN5X' WHEN 2 THEN 'BMP280' WHEN 3 THEN 'BME280'
         WHEN 4 THEN 'BME680' WHEN 5 THEN 'SCD4X' WHEN 6 THEN 'AHT20' WHEN 7 THEN 'SHT30'
         WHEN 8 THEN 'SHT31' WHEN 9 THEN 'AGS02MA' WHEN 10 THEN 'SHT4X' WHEN 11 THEN 'SGP40'
         WHEN 12 THEN 'DHT22' WHEN 13 THEN 'SDS011' WHEN 14 THEN 'SHT35' WHEN 15 THEN 'SPS30'
         WHEN 16 THEN 'PMS5003' WHEN 17 THEN 'PMS7003' ELSE 'Unknown Sensor' END AS model_name,
       count(*) AS measurements
FROM measurements GROUP BY 1, 2
"""

STATUS_BY_LEVEL_SQL = """
SELECT 'level_' || CAST(level AS VARCHAR) AS level_key, count(*) AS entries
FROM station_status GROUP BY 1
"""

TOP_CITIES_SQL = """
WITH c AS (
  SELECT c.city_id, c.name AS city, k.name AS country, count(DISTINCT s.station_id) AS stations
  FROM stations s JOIN locations l ON s.location_id = l.location_id
  JOIN cities c ON l.city_id = c.city_id LEFT JOIN countries k ON c.country_id = k.country_id
  GROUP BY 1, 2, 3
)
SELECT row_number() OVER (ORDER BY stations DESC, city, country) AS rank, city, country, stations
FROM c ORDER BY rank LIMIT 10
"""

STATION_SUMMARY_SQL = """
SELECT s.device, s.last_active, l.lat, l.lon,
       (SELECT count(*) FROM measurements m WHERE m.station_id = s.station_id AND NOT m.is_calibration)
         AS measurements
FROM stations s LEFT JOIN locations l ON s.location_id = l.location_id
"""

DIMENSION_STATISTICS_SQL = """
WITH r AS (
  SELECT v.dimension, v.value FROM measurement_values v JOIN measurements m
    ON (v.measurement_id = m.measurement_id AND NOT m.is_calibration)
  UNION ALL
  SELECT v.dimension, v.value FROM measurement_values v JOIN measurements m
    ON (v.calibration_measurement_id = m.measurement_id AND m.is_calibration)
), s AS (
  SELECT dimension, count(*) AS count, avg(value) AS mean, min(value) AS mn, max(value) AS mx
  FROM r WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY 1
)
SELECT dimension,
  CASE dimension WHEN 1 THEN 'PM0.1' WHEN 2 THEN 'PM1.0' WHEN 3 THEN 'PM2.5' WHEN 4 THEN 'PM4.0'
    WHEN 5 THEN 'PM10.0' WHEN 6 THEN 'Humidity' WHEN 7 THEN 'Temperature' WHEN 8 THEN 'VOC Index'
    WHEN 9 THEN 'NOx Index' WHEN 10 THEN 'Pressure' WHEN 11 THEN 'CO2' WHEN 12 THEN 'Ozone (O3)'
    WHEN 13 THEN 'Air Quality Index (AQI)' WHEN 14 THEN 'Gas Resistance' WHEN 15 THEN 'Total VOC'
    WHEN 16 THEN 'Nitrogen Dioxide (NO2)' WHEN 17 THEN 'SGP40 Raw Gas' WHEN 18 THEN 'SGP40 Adjusted Gas'
    ELSE 'Unknown' END AS name,
  CASE WHEN dimension BETWEEN 1 AND 5 THEN 'µg/m³' WHEN dimension = 6 THEN '%'
    WHEN dimension = 7 THEN '°C' WHEN dimension IN (8, 9, 13) THEN 'Index' WHEN dimension = 10 THEN 'hPa'
    WHEN dimension = 11 THEN 'ppm' WHEN dimension IN (12, 15, 16) THEN 'ppb'
    WHEN dimension IN (14, 17, 18) THEN 'Ω' ELSE 'Unknown' END AS unit,
  count,
  CASE WHEN isfinite(mean) THEN mean END AS mean,
  CASE WHEN isfinite(mn) THEN mn END AS min,
  CASE WHEN isfinite(mx) THEN mx END AS max
FROM s
"""
