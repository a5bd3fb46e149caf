"""Headerless tab-separated bulk-load files for measurements and values, with ``\\N`` for null."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.network import Network

NULL = "\\N"
MEASUREMENT_FIELDS = ("measurement_id", "time_received", "time_measured", "sensor_model", "location_id",
                      "station_id")
VALUE_FIELDS = ("value_id", "dimension", "value", "measurement_id", "calibration_measurement_id")


def double_text(x: Column) -> Column:
    """Shortest round-trip text of a double, in Python's ``repr`` style.

    Plain notation for exponents -4..15, otherwise ``d.ddde±XX``; NaN and
    infinities as 'NaN', 'Infinity' and '-Infinity'. Built from the JVM's
    own shortest digits.
    """
    s = x.cast("string")
    neg = s.startswith("-")
    body = F.when(neg, F.substring(s, 2, 64)).otherwise(s)
    has_e = body.contains("E")
    mant = F.substring_index(body, "E", 1)
    exp = F.when(has_e, F.substring_index(body, "E", -1).cast("int")).otherwise(F.lit(0))
    int_part = F.substring_index(mant, ".", 1)
    frac_part = F.when(mant.contains("."), F.substring_index(mant, ".", -1)).otherwise(F.lit(""))
    digits0 = F.concat(int_part, frac_part)
    digits = F.regexp_replace(digits0, "0+$", "")
    digits = F.when(digits == "", F.lit("0")).otherwise(digits)
    # Decimal exponent of the first digit, for E notation from the JVM.
    e = exp + F.length(int_part) - 1
    nd = F.length(digits)
    positional_big = F.when(
        nd <= e + 1, F.concat(F.rpad(digits, e + 1, "0"), F.lit(".0"))
    ).otherwise(F.concat(F.substring(digits, 1, e + 1), F.lit("."), F.substring(digits, e + 2, 64)))
    positional_small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -e - 1), digits)
    rest = F.substring(digits, 2, 64)
    sci = F.concat(F.substring(digits, 1, 1), F.when(rest != "", F.concat(F.lit("."), rest)).otherwise(F.lit("")),
                   F.lit("e"), F.when(e < 0, F.lit("-")).otherwise(F.lit("+")),
                   F.when(F.abs(e) < 10, F.concat(F.lit("0"), F.abs(e).cast("string")))
                   .otherwise(F.abs(e).cast("string")))
    converted = (F.when((e >= 16) | (e < -4), sci).when(e >= 0, positional_big).otherwise(positional_small))
    text = F.when(has_e, converted).otherwise(body)
    text = F.concat(F.when(neg, F.lit("-")).otherwise(F.lit("")), text)
    return (F.when(x.isNull(), F.lit(None)).when(F.isnan(x), F.lit("NaN"))
            .when(x == F.lit(float("inf")), F.lit("Infinity"))
            .when(x == F.lit(float("-inf")), F.lit("-Infinity")).otherwise(text))


def _field(df: DataFrame, name: str) -> Column:
    t = dict(df.dtypes)[name]
    c = F.col(name)
    if t == "timestamp":
        s = F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    elif t == "double":
        s = double_text(c)
    else:
        s = c.cast("string")
    return F.coalesce(s, F.lit(NULL))


def bulk_lines(net: Network) -> tuple[DataFrame, DataFrame]:
    """The two bulk files as one-column (``value``) line frames: measurements, values."""
    m = net.channel(False)
    v = net.values
    ml = m.select(F.concat_ws("\t", *[_field(m, f) for f in MEASUREMENT_FIELDS]).alias("value"))
    vl = v.select(F.concat_ws("\t", *[_field(v, f) for f in VALUE_FIELDS]).alias("value"))
    return ml, vl


def write_bulk(net: Network, path: str) -> None:
    """Write ``<path>/measurements`` and ``<path>/values`` as text files."""
    ml, vl = bulk_lines(net)
    ml.write.mode("overwrite").text(f"{path}/measurements")
    vl.write.mode("overwrite").text(f"{path}/values")


def read_bulk_lines(spark: SparkSession, path: str) -> DataFrame:
    """The written lines with their file name (measurements or values)."""
    m = spark.read.text(f"{path}/measurements").select(F.lit("measurements").alias("file"),
                                                        F.col("value").alias("line"))
    v = spark.read.text(f"{path}/values").select(F.lit("values").alias("file"), F.col("value").alias("line"))
    return m.unionByName(v)


def bulk_tsv_export(net: Network, path: str) -> DataFrame:
    """Write the bulk pair under ``path`` and return its lines as (file, line)."""
    write_bulk(net, path)
    return read_bulk_lines(net.spark, path)


def run_bulk_tsv_export(spark: SparkSession, root: str) -> DataFrame:
    from sensorlake.session import job_dir
    return bulk_tsv_export(Network.read(spark, root), job_dir(spark, "bulk_tsv_export"))


def _cells(line: Column) -> Column:
    return F.split(line, "\t")


def _get(cells: Column, i: int) -> Column:
    c = cells[i]
    return F.when(c != NULL, c)


def read_bulk(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Parse a bulk pair back into typed measurements and values frames."""
    ts = "yyyy-MM-dd HH:mm:ss.SSSSSS"
    m = spark.read.text(f"{path}/measurements").select(_cells(F.col("value")).alias("c")).select(
        _get(F.col("c"), 0).cast("long").alias("measurement_id"),
        F.to_timestamp(_get(F.col("c"), 1), ts).alias("time_received"),
        F.to_timestamp(_get(F.col("c"), 2), ts).alias("time_measured"),
        _get(F.col("c"), 3).cast("int").alias("sensor_model"),
        _get(F.col("c"), 4).cast("long").alias("location_id"),
        _get(F.col("c"), 5).cast("long").alias("station_id"))
    v = spark.read.text(f"{path}/values").select(_cells(F.col("value")).alias("c")).select(
        _get(F.col("c"), 0).cast("long").alias("value_id"),
        _get(F.col("c"), 1).cast("int").alias("dimension"),
        _get(F.col("c"), 2).cast("double").alias("value"),
        _get(F.col("c"), 3).cast("long").alias("measurement_id"),
        _get(F.col("c"), 4).cast("long").alias("calibration_measurement_id"))
    return m, v


def bulk_tsv_import(spark: SparkSession, path: str) -> DataFrame:
    """One row per values line with its measurement's fields (null if it has none)."""
    m, v = read_bulk(spark, path)
    return v.join(m, "measurement_id", "left").select(
        "value_id", "dimension", "value", "measurement_id", "time_received", "time_measured",
        "sensor_model", "location_id", "station_id")
