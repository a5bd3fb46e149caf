import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from sensorlake.network import read_table
from sensorlake.session import job_dir
from sensorlake.streaming.state import  stream_dedup_feed


def _land(df, folder, order, parts):
    """Write ``df`` as ``parts`` files in arrival order, one write each, so file times follow order."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(*order)))
    for p in range(1, parts + 1):
        ranked.filter(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(folder)


def _stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def test_feed_dedup_keeps_first_copy(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    feed = read_table(spark, root, "feed_rows")
    work = job_dir(spark, "test_dedup_stream")
    _land(feed, f"{work}/landing", ["polled_at", "snapshot_id", "id"], 3)
    q = stream_dedup_feed(_stream(spark, f"{work}/landing", feed.schema), f"{work}/out", f"{work}/ck",
                          horizon="100 days")
    q.awaitTermination()
    kept = spark.read.parquet(f"{work}/out/rows")
    keys = feed.select(F.col("sensor.id").alias("sensor_id"), "timestamp").distinct().count()
    assert kept.count() == keys
    first = feed.groupBy(F.col("sensor.id").alias("sensor_id"), "timestamp").agg(
        F.min_by("id", F.struct("polled_at", "snapshot_id", "id")).alias("id"))
    assert kept.join(first, ["sensor_id", "timestamp", "id"], "left_anti").count() == 0
