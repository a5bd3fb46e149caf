"""Lenient text-to-number conversion as built-in expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Optional sign, digits with optional fraction and exponent.
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"
# NaN and infinities, any case, with optional sign.
SPECIAL_PATTERN = r"(?i)^[+-]?(nan|inf|infinity)\z"


def strip(text: Column) -> Column:
    """``text`` without white space around it: spaces, tabs and line breaks."""
    return F.trim(text, F.lit(" \t\n\x0b\f\r"))


def lenient_number(text: Column, finite: bool = False) -> Column:
    """A double from trimmed text: decimal, or nan / inf / infinity in any case.

    Anything else, empty text and null give null. With ``finite`` NaN and the
    infinities give null too.
    """
    t = strip(text)
    ok = t.rlike(DECIMAL_PATTERN) | t.rlike(SPECIAL_PATTERN)
    number = F.when(ok, t.try_cast("double"))
    if finite:
        number = F.when(~F.isnan(number) & (F.abs(number) != F.lit(float("inf"))), number)
    return number


def decimal_value(text: Column) -> Column:
    """A reading value from feed or archive text: a decimal number, or 'nan' for NaN.

    Surrounding white space is allowed; empty and other text give null.
    """
    t = strip(text)
    return (F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
            .when(F.lower(t) == "nan", F.lit(float("nan"))))


def clean_numbers(feed_rows: DataFrame, finite: bool = False) -> DataFrame:
    """One row per feed value entry with its lenient number; copies of a feed row count once."""
    return feed_rows.dropDuplicates(["id", "snapshot_id"]) \
        .select("id", "snapshot_id", F.posexplode("sensordatavalues").alias("position", "e")) \
        .select("id", "snapshot_id", F.col("position").cast("int").alias("position"),
                F.col("e.value_type").alias("value_type"),
                lenient_number(F.col("e.value"), finite).alias("number"))


def run_clean_numbers(spark: SparkSession, root: str) -> DataFrame:
    from sensorlake.network import read_table
    return clean_numbers(read_table(spark, root, "feed_rows"))


CLEAN_NUMBERS_SQL = """
WITH f AS (SELECT DISTINCT ON (id, snapshot_id) id, snapshot_id, sensordatavalues FROM feed_rows),
e AS (
  SELECT id, snapshot_id, i AS position, sensordatavalues[i + 1].value_type AS value_type,
         trim(sensordatavalues[i + 1].value, E' \\t\\n\\f\\r') AS t
  FROM f, range(len(sensordatavalues)) r(i)
)
SELECT id, snapshot_id, CAST(position AS INTEGER) AS position, value_type,
       CASE WHEN regexp_full_match(t, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
              OR regexp_full_match(lower(t), '[+-]?(nan|inf|infinity)')
            THEN TRY_CAST(t AS DOUBLE) END AS number
FROM e
"""
