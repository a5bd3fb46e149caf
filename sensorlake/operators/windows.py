"""Order-dependent computations that stay distributed when one key is hot.

``running_max`` is a prefix scan split into chunks: the scan runs inside
(key, chunk) windows, and each chunk starts from the maximum of all earlier
chunks of its key, found with a small window over one row per (key, chunk).
A key with a third of all rows is therefore spread over its chunks.

``global_rank`` numbers rows in a total order without a single-partition
window: rows are range-partitioned and sorted, each partition is numbered
locally, and partition offsets come from a table with one row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_max(df: DataFrame, keys: list[str], order: list[str], value: str, chunk: Column,
                out: str = "running_max") -> DataFrame:
    """Add ``out`` = max of ``value`` over the rows of the same key up to this one.

    ``chunk`` must be non-decreasing along ``order`` within a key (for example
    the hour of an ordering timestamp). Nulls are ignored.
    """
    c = df.withColumn("_chunk", chunk)
    per_chunk = c.groupBy(*keys, "_chunk").agg(F.max(value).alias("_cmax"))
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_chunk.select(*keys, "_chunk", F.max("_cmax").over(before).alias("_carry"))
    inside = Window.partitionBy(*keys, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    scanned = c.withColumn("_in", F.max(value).over(inside))
    return scanned.join(carry, [*keys, "_chunk"], "left") \
        .withColumn(out, F.greatest("_in", "_carry")).drop("_chunk", "_in", "_carry")


def global_rank(df: DataFrame, order: list[tuple[str, bool]], partitions: int | None = None,
                out: str = "rank") -> DataFrame:
    """Number rows 1, 2, ... along ``order``, a list of (column, ascending) pairs.

    The order must be total (ties broken by the last columns). The sorted
    frame is checkpointed so that the partition assignment used for the
    offsets is the one that is numbered.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [F.col(c).asc_nulls_last() if up else F.col(c).desc_nulls_last() for c, up in order]
    ranged = df.repartitionByRange(n, *sort_cols).withColumn("_part", F.spark_partition_id())
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*sort_cols)))
    local = local.checkpoint(eager=True)
    counts = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_part", F.sum("_n").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)).alias("_off"))
    return local.join(F.broadcast(offsets), "_part").select(
        *df.columns, (F.coalesce("_off", F.lit(0)) + F.col("_local")).cast("long").alias(out))
