"""Loading crawled archive files into the store: matching, dedup and id merging.

Rows are matched one by one (an unmatched row is quarantined, the rest of its
file still loads). A measurement is one matched (station, time, model) line;
keys already stored or repeated across files are loaded once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.functions.codes import model_code
from sensorlake.network import Network, read_table
from sensorlake.operators.filters import on_dates_of
from sensorlake.plans.store import NetworkStore, key_id
from sensorlake.session import job_dir
from sensorlake.sources.archive import archive_readings, newest_fetch, read_archive_csv
from sensorlake.sources.export import exported

VALUES_TYPE = "array<struct<dimension:int,value:double>>"


def station_points(net: Network) -> DataFrame:
    """Per exact (lat, lon) of a current station location: the smallest station there and its location."""
    return net.stations.select("station_id", "location_id") \
        .join(net.locations.select("location_id", F.col("lat").alias("_plat"), F.col("lon").alias("_plon")),
              "location_id") \
        .groupBy("_plat", "_plon").agg(F.min_by(F.struct("station_id", "location_id"), "station_id").alias("_p"))


def match_archive(rows: DataFrame, net: Network) -> DataFrame:
    """Archive rows with station, location and model; ``matched`` is false where either is missing."""
    pts = station_points(net)
    m = rows.join(pts, (F.col("lat") == F.col("_plat")) & (F.col("lon") == F.col("_plon")), "left")
    return m.select("*", F.col("_p.station_id").alias("station_id"), F.col("_p.location_id").alias("location_id"),
                    model_code(F.col("sensor_type")).alias("sensor_model")) \
        .drop("_p", "_plat", "_plon") \
        .withColumn("matched", F.col("station_id").isNotNull() & F.col("sensor_model").isNotNull()) \
        .withColumn("reason", F.when(F.col("station_id").isNull(), F.lit("no_station"))
                    .when(F.col("sensor_model").isNull(), F.lit("unknown_model")))


def run_match_archive_rows(spark: SparkSession, root: str) -> DataFrame:
    """Matched and unmatched archive rows; the unmatched ones are also written aside with their reason."""
    rows = exported(match_archive(read_archive_csv(read_table(spark, root, "landed_files")), Network.read(spark, root)),
                    "match_archive_rows", lambda rows, out: rows.filter(~F.col("matched"))
                    .select("path", "line", "dimension", "reason").write.parquet(out))
    return rows.select("path", "line", "dimension", "station_id", "location_id", "sensor_model", "matched")


def archive_lines_matched(readings: DataFrame, net: Network) -> DataFrame:
    """One row per file line with readings: its match, its reason if it has none, and its values."""
    return match_archive(readings, net).groupBy(
        "path", "line", "station_id", "location_id", "time_measured", "sensor_model", "matched", "reason").agg(
        F.collect_list(F.struct("dimension", "value")).alias("values"))


def new_measurements(lines: DataFrame, net: Network) -> DataFrame:
    """Matched lines whose (station, time, model) is not stored; the first by path and line keeps a repeated key.

    Stored keys are read only for the dates that occur in the lines.
    """
    matched = lines.filter("matched")
    once = matched.groupBy("station_id", "time_measured", "sensor_model").agg(
        F.min_by(F.struct("path", "line", "location_id", "values"), F.struct("path", "line")).alias("_l"))
    stored = net.channel(False).filter(on_dates_of(matched, "time_measured")).select("station_id", "time_measured", "sensor_model")
    return once.join(stored, ["station_id", "time_measured", "sensor_model"], "left_anti").select(
        "station_id", "time_measured", "sensor_model", "_l.path", "_l.line", "_l.location_id", "_l.values")


def archive_measurements(landed_files: DataFrame, net: Network) -> tuple[DataFrame, DataFrame]:
    """(new measurements, quarantined rows) from the archive files."""
    lines = archive_lines_matched(read_archive_csv(landed_files), net).checkpoint(eager=True)
    fetched = newest_fetch(landed_files.filter(F.col("path").endswith(".csv"))).select("path", "fetched_at")
    return new_measurements(lines, net).join(fetched, "path", "left"), quarantined(lines)


def quarantined(lines: DataFrame) -> DataFrame:
    """Every reading of an unmatched line, with the reason."""
    return lines.filter(~F.col("matched")).select("path", "line", F.explode("values.dimension").alias("dimension"), "reason")


def with_devices(new: DataFrame, net: Network) -> DataFrame:
    """device, time_measured, sensor_model, location_id, values of each new measurement."""
    return new.join(net.stations.select("station_id", "device"), "station_id").select(
        "device", "time_measured", "sensor_model", "location_id", "values")


def import_archive_files(landed_files: DataFrame, net: Network) -> DataFrame:
    """The measurements that the archive files add to the network."""
    return with_devices(archive_measurements(landed_files, net)[0], net)


def append_archive(store: NetworkStore, new: DataFrame, rejects: DataFrame, loaded: DataFrame) -> None:
    """Store new measurements with their values, the quarantined rows and the names of the loaded files as one batch."""
    net = store.base
    rows = new.withColumn("measurement_id", key_id(F.col("station_id"), F.col("time_measured"), F.col("sensor_model"), F.lit(False)))
    m = rows.select("measurement_id", F.col("fetched_at").alias("time_received"), "time_measured", "sensor_model",
                    "location_id", "station_id", F.lit(False).alias("is_calibration"))
    v = rows.select("measurement_id", F.posexplode("values").alias("_p", "_v")).select(
        key_id(F.col("measurement_id"), F.col("_p")).alias("value_id"), F.col("_v.dimension").alias("dimension"),
        F.col("_v.value").alias("value"), "measurement_id", F.lit(None).cast("long").alias("calibration_measurement_id"))
    store.write(store.next_batch(), {
        "measurements": m.select(*[F.col(c).cast(t) for c, t in net.measurements.dtypes]),
        "values": v.select(*[F.col(c).cast(t) for c, t in net.values.dtypes]),
        "rejects": rejects, "loaded": loaded.select(F.regexp_extract("path", r"([^/]*)$", 1).alias("name")).distinct(),
    })


def import_downloads(store: NetworkStore, files: DataFrame) -> DataFrame:
    """Load downloaded archive files (path, content, fetched_at) into the store; one row per file.

    ``lines`` counts the lines with readings, ``unmatched`` those without a
    station or known model, which are quarantined, and ``appended`` the new
    measurements. Loading the same files again appends nothing.
    """
    net = store.network()
    lines = archive_lines_matched(archive_readings(files), net).checkpoint(eager=True)
    times = files.select("path", "fetched_at").checkpoint(eager=True)
    new = new_measurements(lines, net).join(times, "path").checkpoint(eager=True)
    append_archive(store, new, quarantined(lines), times)
    counts = lines.groupBy("path").agg(F.count(F.lit(1)).alias("lines"), F.count_if(~F.col("matched")).alias("unmatched"))
    appended = new.groupBy("path").agg(F.count(F.lit(1)).alias("appended"))
    return times.select("path").join(counts, "path", "left").join(appended, "path", "left").select(
        "path", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("lines", "unmatched", "appended")])


def archive_file_batches(new: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per-file outputs with file-local ids, as a file-by-file converter writes them.

    Measurements: path, local_id, time_measured, sensor_model, location_id,
    station_id, time_received. Values: path, local_id, dimension, value,
    local_measurement_id. Local ids number lines within their file.
    """
    w = Window.partitionBy("path").orderBy("line")
    m = new.withColumn("local_id", F.row_number().over(w).cast("long"))
    measurements = m.select("path", "local_id", "time_measured", "sensor_model", "location_id", "station_id",
                            F.col("fetched_at").alias("time_received"))
    values = m.select("path", F.col("local_id").alias("local_measurement_id"),
                      F.posexplode("values").alias("_p", "_v")).select(
        "path", (F.col("local_measurement_id") * 1000 + F.col("_p")).alias("local_id"),
        F.col("_v.dimension").alias("dimension"), F.col("_v.value").alias("value"), "local_measurement_id")
    return measurements, values


def merge_archive_batches(measurements: DataFrame, values: DataFrame) -> DataFrame:
    """Values re-linked to global measurement ids derived from (file, local id).

    Ids come from the natural key (path, local measurement id), above every
    serial id of the store, so a rerun gives the same ids. Values whose local
    measurement id is missing in their file are dropped.
    """
    ids = measurements.select("path", F.col("local_id").alias("local_measurement_id")) \
        .withColumn("measurement_id", key_id(F.col("path"), F.col("local_measurement_id")))
    return values.join(ids, ["path", "local_measurement_id"]).select(
        "path", "local_measurement_id", "dimension", "value", "measurement_id")


def run_import_archive_files(spark: SparkSession, root: str) -> DataFrame:
    """Load the archive files into a fresh store (measurements, values, quarantine, loaded names)."""
    net = Network.read(spark, root)
    files = read_table(spark, root, "landed_files")
    new, rejects = archive_measurements(files, net)
    new = new.checkpoint(eager=True)
    append_archive(NetworkStore(spark, job_dir(spark, "import_archive_files"), net), new, rejects,
                   files.filter(F.col("path").endswith(".csv")))
    return with_devices(new, net)


def run_merge_archive_batches(spark: SparkSession, root: str) -> DataFrame:
    net = Network.read(spark, root)
    new, _ = archive_measurements(read_table(spark, root, "landed_files"), net)
    m, v = archive_file_batches(new)
    return merge_archive_batches(m, v)
