"""Helpers shared by the training-data operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.session import written

# A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def word_count(text: Column) -> Column:
    """Number of words, 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def row_key(*columns: Column) -> Column:
    """A 128-bit key of a row's content; equal rows share it, and it is the same on every run."""
    return F.struct(F.xxhash64(*columns).alias("a"), F.xxhash64(F.lit(1), *columns).alias("b"))


def free_name(df: DataFrame, base: str) -> str:
    """``base``, lengthened until no column of ``df`` begins with it."""
    while any(c.lower().startswith(base.lower()) for c in df.columns):
        base += "_"
    return base


def set_aside(df: DataFrame, *names: str) -> tuple[DataFrame, dict[str, str]]:
    """``df`` with its columns of these names under free ones, and the free name of every column.

    An operator that adds columns of these names then leaves those of ``df`` as they were.
    """
    now = {c: free_name(df, f"own_{c}") if c.lower() in names else c for c in df.columns}
    return df.withColumnsRenamed(now), now
