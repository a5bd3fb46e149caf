"""Shards from jump consistent hashing.

A key jumps forward through the shard numbers; each jump is drawn from a
generator seeded by the key, and the last number below the shard count is its
shard. No ring or table is kept. With one shard more, the only keys that move
are those whose next jump lands on the new shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.llm.common import read_table, written

# A key makes about ln(shards) jumps; more than this many has a chance below 1e-60.
MOST_JUMPS = 128
# Rows numbered together: positions are split into runs of 2**17 rows.
RUN_BITS = 17


def jump_shard(key: Column, shards: int) -> Column:
    """Struct of ``shard`` (of ``shards``) and ``grown_shard`` (of one more) for a 64-bit key."""
    draw = lambda s: (F.shiftrightunsigned(F.xxhash64(s["seed"], s["next"]), 33) + F.lit(1)) / F.lit(float(1 << 31))
    start = F.struct(key.cast("long").alias("seed"), F.lit(0).cast("long").alias("at"), F.lit(0).cast("long").alias("next"))
    step = lambda s, _: F.when(s["next"] >= shards, s).otherwise(F.struct(
        s["seed"].alias("seed"), s["next"].alias("at"), F.floor((s["next"] + 1) / draw(s)).cast("long").alias("next")))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(min(shards, MOST_JUMPS))), start, step,
        lambda s: F.struct(s["at"].cast("int").alias("shard"),
                           F.when(s["next"] == shards, F.lit(shards)).otherwise(s["at"]).cast("int").alias("grown_shard")))


def assign_shards(rows: DataFrame, key: str, shards: int) -> DataFrame:
    """Add ``shard``, ``grown_shard`` (with one shard more) and ``slot``, the gapless position in the shard.

    The key alone decides the shard; rows with a null key share one shard. The
    slots of a shard follow the order in which the rows are stored. Columns of
    ``rows`` with these names are replaced. Slots are counted in runs of stored
    rows, so a shard or key holding most rows is numbered by many tasks.
    """
    keep = [c for c in rows.columns if c.lower() not in ("shard", "grown_shard", "slot")]
    placed = rows.select(F.struct(*keep).alias("row"), jump_shard(F.xxhash64(F.col(key)), shards).alias("to"),
                         F.monotonically_increasing_id().alias("at"))
    placed = written(placed, "shards").select(
        "row", "at", F.col("to.shard").alias("shard"), F.col("to.grown_shard").alias("grown_shard"),
        F.shiftright("at", RUN_BITS).alias("run"))
    runs = placed.groupBy("shard", "run").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select("shard", "run", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    inside = Window.partitionBy("shard", "run").orderBy("at")
    return placed.join(runs, ["shard", "run"]).select(
        "row.*", "shard", "grown_shard", (F.col("first") + F.row_number().over(inside) - 1).alias("slot"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards by id, with their size in bytes plus one and a checksum of the text.

    A null text has size 1 and the checksum of no bytes, 0.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    sized = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return assign_shards(sized, "doc_id", 8).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
