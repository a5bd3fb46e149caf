"""Time parsing to UTC and rendering in local time, as built-in expressions.

The session time zone must be UTC (``sensorlake.session`` sets it).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# ISO-8601 date, 'T' or space, HH:MM, optional :SS with optional fraction,
# then nothing (UTC), 'Z', or an offset +HH:MM / +HHMM.
TIME_PATTERN = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2})(?::(\d{2})(?:\.(\d+))?)?(Z|[+-]\d{2}:?\d{2})?\z"

LOCAL_TZ = "Europe/Vienna"


def parse_utc(text: Column, zone: bool = True) -> Column:
    """Parse a device-sent time text to a UTC timestamp; null if it does not fit.

    Without ``zone`` a text that names a zone or an offset does not fit.

    The text must match ``TIME_PATTERN`` exactly; it is then read by Spark's
    ISO-8601 cast (after adding ':00' seconds where they are missing), which
    subtracts an offset and cuts fractions below a microsecond.
    """
    with_seconds = F.regexp_replace(text, r"^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2})(?=$|Z|[+-])", "$1:00")
    fits = text.rlike(TIME_PATTERN)
    if not zone:
        fits = fits & ~text.rlike(r"(Z|:[\d.]+[+-][\d:]+)\z")
    return F.when(fits, with_seconds.try_cast("timestamp"))


def normalize_times(packets: DataFrame) -> DataFrame:
    """One row per packet whose body is a JSON object with a text ``station.time``.

    Columns: packet_id, text, utc.
    """
    t = F.try_variant_get(F.try_parse_json(F.col("body")), "$.station.time", "variant")
    return packets.select("packet_id", t.alias("_t")) \
        .filter(F.col("_t").isNotNull() & (F.schema_of_variant(F.col("_t")) == "STRING")) \
        .select("packet_id", F.variant_get(F.col("_t"), "$", "string").alias("text")) \
        .select("packet_id", "text", parse_utc(F.col("text")).alias("utc"))


def run_normalize_times(spark: SparkSession, root: str) -> DataFrame:
    from sensorlake.network import read_table
    return normalize_times(read_table(spark, root, "packets"))


def local_iso(ts: Column, tz: str = LOCAL_TZ, timespec: str = "seconds") -> Column:
    """ISO-8601 local time with its daylight-saving offset, cut to seconds or minutes.

    The offset is local wall time minus UTC at that instant, so it is right on
    both sides of the autumn fold. Null stays null.
    """
    if timespec not in ("seconds", "minutes"):
        raise ValueError("timespec must be 'seconds' or 'minutes'")
    local = F.from_utc_timestamp(ts, tz)
    pattern = "yyyy-MM-dd'T'HH:mm:ss" if timespec == "seconds" else "yyyy-MM-dd'T'HH:mm"
    minutes = F.floor((F.unix_micros(local) - F.unix_micros(ts)) / F.lit(60_000_000)).cast("int")
    sign = F.when(minutes < 0, F.lit("-")).otherwise(F.lit("+"))
    a = F.abs(minutes)
    offset = F.concat(sign, F.lpad((a / 60).cast("int").cast("string"), 2, "0"), F.lit(":"),
                      F.lpad((a % 60).cast("string"), 2, "0"))
    return F.when(ts.isNotNull(), F.concat(F.date_format(local, pattern), offset))


def localize_times(stations: DataFrame, tz: str = LOCAL_TZ, timespec: str = "seconds") -> DataFrame:
    """Each station's last activity rendered in local time."""
    return stations.select("station_id", "last_active",
                           local_iso(F.col("last_active"), tz, timespec).alias("local"))


def run_localize_times(spark: SparkSession, root: str) -> DataFrame:
    from sensorlake.network import read_table
    return localize_times(read_table(spark, root, "stations"))


def utc_text(ts: Column, precision: str = "seconds") -> Column:
    """UTC timestamp as 'YYYY-MM-DD HH:MM:SS' (or to minutes / microseconds) text."""
    pattern = {"seconds": "yyyy-MM-dd HH:mm:ss", "minutes": "yyyy-MM-dd HH:mm",
               "micros": "yyyy-MM-dd HH:mm:ss.SSSSSS"}[precision]
    return F.date_format(ts, pattern)


LOCALIZE_TIMES_SQL = """
WITH s AS (
  SELECT station_id, last_active, timezone('Europe/Vienna', last_active) AS wall,
         CAST(floor((epoch(timezone('Europe/Vienna', last_active)) - epoch(last_active)) / 60) AS BIGINT) AS off
  FROM stations
)
SELECT station_id, last_active,
       CASE WHEN last_active IS NOT NULL THEN
         strftime(wall, '%Y-%m-%dT%H:%M:%S') || CASE WHEN off < 0 THEN '-' ELSE '+' END
         || lpad(CAST(abs(off) // 60 AS VARCHAR), 2, '0') || ':' || lpad(CAST(abs(off) % 60 AS VARCHAR), 2, '0')
       END AS local
FROM s
"""
