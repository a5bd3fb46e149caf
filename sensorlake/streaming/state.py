"""Stateful streams: feed dedup within a horizon, per-device state, hourly and request-rate windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorlake.session import path_exists
from sensorlake.streaming.ingest import _trigger, table_stream


def stream_dedup_feed(feed_rows: DataFrame, out: str, checkpoint: str, horizon: str = "1 hour",
                      trigger: str = "availableNow") -> StreamingQuery:
    """Drop feed readings repeated by overlapping polls, keyed by (sensor id, timestamp text).

    Per micro-batch the first copy of each key in feed order is kept (a
    grouped ``min_by``), unless a copy of the key was kept earlier within
    ``horizon`` of its poll time. Kept keys are appended to a seen-keys table
    under ``out``; only keys inside the horizon are consulted, so the lookup
    stays bounded. Rows are never dropped for their own timestamp being old.
    """
    spark = feed_rows.sparkSession
    seen_path = f"{out}/seen"
    rows_path = f"{out}/rows"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        b = batch.select("id", "snapshot_id", F.col("sensor.id").alias("sensor_id"), "timestamp", "polled_at")
        order = F.struct("polled_at", "snapshot_id", "id")
        first = b.groupBy("sensor_id", "timestamp").agg(F.min_by(F.struct("id", "snapshot_id", "polled_at"),
                                                                  order).alias("_f")) \
            .select("sensor_id", "timestamp", "_f.id", "_f.snapshot_id", "_f.polled_at")
        seen = spark.read.parquet(seen_path).filter(F.col("batch") < batch_id) \
            if path_exists(spark, seen_path) else None
        if seen is not None:
            low = first.agg(F.min("polled_at")).first()[0]
            if low is not None:
                seen = seen.filter(F.col("polled_at") >= F.lit(low) - F.expr(f"INTERVAL {horizon}"))
            near = (F.col("k.sensor_id") == F.col("s.sensor_id")) & (F.col("k.timestamp") == F.col("s.timestamp")) \
                & (F.col("k.polled_at") <= F.col("s.polled_at") + F.expr(f"INTERVAL {horizon}"))
            first = first.alias("k").join(seen.alias("s"), near, "left_anti")
        kept = first.select("id", "snapshot_id", "sensor_id", "timestamp", "polled_at")
        kept = kept.checkpoint(eager=True)
        kept.write.mode("overwrite").parquet(f"{rows_path}/batch={batch_id}")
        kept.select("sensor_id", "timestamp", "polled_at").write.mode("overwrite") \
            .parquet(f"{seen_path}/batch={batch_id}")

    writer = feed_rows.writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def run_stream_dedup_feed(spark: SparkSession, root: str) -> DataFrame:
    from sensorlake.session import job_dir
    out = job_dir(spark, "stream_dedup_feed")
    q = stream_dedup_feed(table_stream(spark, root, "feed_rows"), out, f"{out}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{out}/rows").drop("batch")


def station_state(valid_packets: DataFrame) -> DataFrame:
    """Per device: newest data-packet time, firmware and location of the last arrival, packet count."""
    last = F.max_by(F.struct("firmware", "lat", "lon", "height"), F.struct("received_at", "packet_id"))
    return valid_packets.groupBy("device").agg(
        F.max(F.when(F.col("kind") == "data", F.col("time"))).alias("last_time"),
        last.alias("_l"), F.count(F.lit(1)).alias("packets"),
    ).select("device", "last_time", "_l.firmware", "_l.lat", "_l.lon", "_l.height", "packets")


def stream_station_state(packets: DataFrame, out: str, checkpoint: str,
                         trigger: str = "availableNow") -> StreamingQuery:
    """Keep per-device state from a packet stream; each micro-batch writes the updated devices.

    The aggregation state holds one row per device and needs no watermark;
    late packets never move ``last_time`` back because it is a maximum.
    """
    from sensorlake.sources.packets import valid_packets
    state = station_state(valid_packets(packets))

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    writer = state.writeStream.outputMode("update").foreachBatch(per_batch) \
        .option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def latest_per_key(updates: DataFrame, keys: list[str]) -> DataFrame:
    """The newest written row per key from batch-tagged update files."""
    cols = [c for c in updates.columns if c not in keys and c != "batch"]
    return updates.groupBy(*keys).agg(F.max_by(F.struct(*cols), "batch").alias("_r")).select(*keys, "_r.*")


def run_stream_station_state(spark: SparkSession, root: str) -> DataFrame:
    from sensorlake.session import job_dir
    out = job_dir(spark, "stream_station_state")
    q = stream_station_state(table_stream(spark, root, "packets"), f"{out}/state", f"{out}/checkpoint")
    q.awaitTermination()
    return latest_per_key(spark.read.parquet(f"{out}/state"), ["device"]).select(
        "device", "last_time", "firmware", "lat", "lon", "height", "packets")


def hourly_stream(readings: DataFrame, lateness: str = "1 hour") -> DataFrame:
    """Hourly mean and count per device and dimension in tumbling event-time windows."""
    return readings.withWatermark("time_measured", lateness).groupBy(
        F.window("time_measured", "1 hour").alias("w"), "device", "dimension").agg(
        F.avg("value").alias("value"), F.count("value").alias("value_count"))


def stream_hourly_averages(packets: DataFrame, out: str, checkpoint: str, lateness: str = "1 hour",
                           trigger: str = "availableNow") -> StreamingQuery:
    """Hourly averages from the packet stream, regular packets only, in update mode.

    Each micro-batch appends the windows it changed; readers take the newest
    row per (device, hour, dimension). Readings later than the watermark may
    be left out; the batch hourly view repairs them.
    """
    from sensorlake.sources.packets import read_station_packets
    r = read_station_packets(packets).filter(~F.col("calibration_mode")) \
        .select("device", "time_measured", F.explode("values").alias("v")) \
        .select("device", "time_measured", F.col("v.dimension").alias("dimension"), F.col("v.value").alias("value"))
    agg = hourly_stream(r, lateness).select("device", F.col("w.start").alias("hour"), "dimension", "value",
                                            "value_count")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    writer = agg.writeStream.outputMode("update").foreachBatch(per_batch).option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def run_stream_hourly_averages(spark: SparkSession, root: str) -> DataFrame:
    from sensorlake.session import job_dir
    out = job_dir(spark, "stream_hourly_averages")
    q = stream_hourly_averages(table_stream(spark, root, "packets"), f"{out}/hours", f"{out}/checkpoint")
    q.awaitTermination()
    return latest_per_key(spark.read.parquet(f"{out}/hours"), ["device", "hour", "dimension"]).select(
        "device", "hour", "dimension", "value", "value_count")


def stream_request_rates(log: DataFrame, out: str, checkpoint: str, by: str | None = None,
                         window: str = "5 minutes", slide: str = "30 seconds", errors_only: bool = False,
                         trigger: str = "availableNow") -> StreamingQuery:
    """Sliding-window request rates from the request-log stream, emitted once per closed window.

    Copies (same request id, same time) are dropped within the one-minute
    watermark; windows are appended to Parquet under ``out`` when the
    watermark passes their end.
    """
    from sensorlake.operators.traffic import request_rates
    r = log.withWatermark("ts", "1 minute").dropDuplicatesWithinWatermark(["request_id"])
    rates = request_rates(r, by, window, slide, errors_only, dedup=False)
    return _trigger(rates.writeStream.outputMode("append").format("parquet").option("path", out)
                    .option("checkpointLocation", checkpoint), trigger).start()


def run_stream_request_rates(spark: SparkSession, root: str) -> DataFrame:
    from sensorlake.session import job_dir
    out = job_dir(spark, "stream_request_rates")
    q = stream_request_rates(table_stream(spark, root, "request_log"), f"{out}/rates", f"{out}/checkpoint")
    q.awaitTermination()
    return spark.read.parquet(f"{out}/rates")
