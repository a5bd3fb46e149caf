"""Crawled public-archive files: listing pages and per-sensor daily CSV files.

Files differ in their trailing columns, so a CSV reader over many files at
once would put values under the wrong names. Each landed file is one row;
its lines are split and every data line is zipped with its own file's header,
so each file is read by its own header in one distributed pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.codes import SENSOR_MODELS, import_dimension
from sensorlake.functions.numbers import DECIMAL_PATTERN, decimal_value, strip
from sensorlake.functions.times import parse_utc

ARCHIVE_BASE = "https://archive.example.org/"
FIXED_COLUMNS = ("sensor_id", "sensor_type", "location", "lat", "lon", "timestamp")


def newest_fetch(landed_files: DataFrame) -> DataFrame:
    """One row per path: the content of its newest fetch, chosen by the ids alone."""
    newest = landed_files.groupBy("path").agg(F.max(F.struct("fetched_at", "file_id")).alias("_n")).select("_n.file_id")
    return landed_files.join(newest, "file_id", "left_semi").select("path", "content", "fetched_at")


def read_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """(path, content, fetched_at) of the CSV files below ``folder``, plain or gzip-compressed.

    Spark unpacks the files in its tasks. ``path`` is relative to the folder
    and without ``.gz``; a file that is there in both forms is read once.
    ``fetched_at`` is the file's time. The folder's own name must not occur again below it.
    """
    files = spark.read.text(folder, wholetext=True, recursiveFileLookup=True).select(
        F.substring_index("_metadata.file_path", "/" + folder.rstrip("/").rsplit("/", 1)[-1] + "/", -1).alias("name"),
        F.col("_metadata.file_modification_time").alias("fetched_at"), F.col("value").alias("content"))
    files = files.filter(F.col("name").rlike(r"\.csv(\.gz)?$"))
    plain = files.filter(F.col("name").endswith(".csv")).select(F.concat("name", F.lit(".gz")).alias("name"))
    return files.join(plain, "name", "left_anti").select(F.regexp_replace("name", r"\.gz$", "").alias("path"), "content", "fetched_at")


def archive_lines(files: DataFrame) -> DataFrame:
    """Data lines of CSV files with cells zipped to header names.

    Columns: path, fetched_at, line (1 for the first data line), cells, names.
    Lines whose cell count differs from the header are dropped.
    """
    lines = files.select("path", "fetched_at", F.split(F.col("content"), r"\r?\n").alias("_l")).select(
        "path", "fetched_at", F.split(F.col("_l")[0], ";").alias("names"),
        F.posexplode(F.slice("_l", 2, 1 << 30)).alias("_i", "_text"))
    return lines.select("path", "fetched_at", (F.col("_i") + 1).cast("int").alias("line"), "names",
                        F.split("_text", ";").alias("cells")) \
        .filter(F.size("cells") == F.size("names"))


def read_archive_csv(landed_files: DataFrame) -> DataFrame:
    """One row per (file, line, dimension) of the newest fetch of every ``.csv`` path."""
    return archive_readings(newest_fetch(landed_files.filter(F.col("path").endswith(".csv"))))


def archive_readings(files: DataFrame) -> DataFrame:
    """One row per (file, line, dimension) of CSV files given as (path, content, fetched_at)."""
    ln = archive_lines(files)
    lat = strip(F.col("cells")[3])
    lon = strip(F.col("cells")[4])
    base = ln.select(
        "path", "line", strip(F.col("cells")[0]).try_cast("long").alias("sensor_id"),
        F.col("cells")[1].alias("sensor_type"),
        F.when(lat.rlike(DECIMAL_PATTERN), lat.try_cast("double")).alias("lat"),
        F.when(lon.rlike(DECIMAL_PATTERN), lon.try_cast("double")).alias("lon"),
        parse_utc(strip(F.col("cells")[5]), zone=False).alias("time_measured"),
        F.slice(F.arrays_zip(F.col("names").alias("n"), F.col("cells").alias("c")), 7, 1 << 30).alias("_kv"),
    ).filter(F.col("time_measured").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull())
    kv = base.select("path", "line", "sensor_id", "sensor_type", "lat", "lon", "time_measured",
                     F.explode("_kv").alias("_e"))
    return kv.select("path", "line", "sensor_id", "sensor_type", "lat", "lon", "time_measured",
                     import_dimension(strip(F.col("_e.n"))).alias("dimension"),
                     decimal_value(F.col("_e.c")).alias("value")) \
        .filter(F.col("dimension").isNotNull() & F.col("value").isNotNull())


def run_read_archive_csv(spark: SparkSession, root: str) -> DataFrame:
    from sensorlake.network import read_table
    return read_archive_csv(read_table(spark, root, "landed_files"))


def _model_pattern() -> str:
    return "(" + "|".join(name.lower() for name in SENSOR_MODELS.values()) + ")"


def resolve_url(page: Column, link: Column) -> Column:
    """``link`` as an absolute URL, read from the page at URL ``page`` (which ends with a slash)."""
    scheme = F.regexp_extract(page, r"^([A-Za-z][A-Za-z0-9+.-]*:)//", 1)
    origin = F.regexp_extract(page, r"^([A-Za-z][A-Za-z0-9+.-]*://[^/]+)", 1)
    url = (F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), link)
           .when(link.startswith("//"), F.concat(scheme, link))
           .when(link.startswith("/"), F.concat(origin, link))
           .otherwise(F.concat(page, link)))
    # Steps of the path: '.' stays in the folder, '..' leaves it, but never the host.
    parts = F.split(F.regexp_replace(url, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/]+/?", ""), "/")
    path = F.aggregate(parts, F.array().cast("array<string>"), lambda done, p: F.when(p == ".", done).when(
        p == "..", F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(0)))).otherwise(F.concat(done, F.array(p))))
    return F.concat(F.regexp_extract(url, r"^([A-Za-z][A-Za-z0-9+.-]*://[^/]+)", 1), F.lit("/"), F.array_join(path, "/"))


def archive_manifest(landed_files: DataFrame, base: str = ARCHIVE_BASE) -> DataFrame:
    """Directory and CSV file links of crawled listing pages, as absolute URLs."""
    base = base if base.endswith("/") else base + "/"
    pages = landed_files.filter(F.col("path").endswith("/") & F.col("path").startswith("archive/"))
    page_url = F.concat(F.lit(base), F.substring(F.col("path"), len("archive/") + 1, F.length("path")))
    anchors = F.regexp_extract_all(
        F.col("content"), F.lit(r"""(?i)<a\s(?:[^>]*?\s)?href\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)"""), F.lit(1))
    links = pages.select(page_url.alias("page"), F.explode(anchors).alias("link")).withColumn(
        "link", strip(F.regexp_replace("link", r"""^["']|["']$""", "")))
    is_dir = F.col("link").rlike(r"^(\d{4}|\d{4}-\d{2}-\d{2})/$")
    is_file = (F.col("link").endswith(".csv") | F.col("link").endswith(".gz")) & \
        F.col("link").rlike(_model_pattern())
    return links.filter(is_dir | is_file).select(
        resolve_url(F.col("page"), F.col("link")).alias("url"), F.when(is_dir, F.lit("directory")).otherwise(F.lit("file")).alias("kind")).distinct()


def run_archive_manifest(spark: SparkSession, root: str) -> DataFrame:
    from sensorlake.network import read_table
    return archive_manifest(read_table(spark, root, "landed_files"))


def pending_archive_files(landed_files: DataFrame, stations: DataFrame, known: DataFrame | None = None,
                          loaded: DataFrame | None = None, base: str = ARCHIVE_BASE) -> DataFrame:
    """Archive files still to import, newest first.

    Candidates are the union of ``known`` URLs (column ``url``) and the file
    links of the manifest; kept are files of a known device that are not in
    ``loaded`` (column ``name``, file names). Ranked by the date in the file
    name descending, then URL, without a single-partition sort.
    """
    from sensorlake.operators.windows import global_rank
    found = archive_manifest(landed_files, base).filter(F.col("kind") == "file").select("url")
    cand = found if known is None else found.unionByName(known.select("url"))
    cand = cand.distinct().withColumn("name", F.regexp_extract("url", r"([^/]*)$", 1)) \
        .withColumn("sensor_id", F.regexp_extract("name", r"sensor_([^_.]+)", 1)) \
        .filter(F.col("sensor_id") != "")
    cand = cand.join(stations.select(F.col("device").alias("sensor_id")).distinct(), "sensor_id", "left_semi")
    if loaded is not None:
        cand = cand.join(loaded.select("name").distinct(), "name", "left_anti")
    cand = cand.withColumn("_date", F.regexp_extract("name", r"(\d{4}-\d{2}-\d{2})", 1))
    ranked = global_rank(cand, [("_date", False), ("url", True)])
    return ranked.select(F.col("rank").cast("int").alias("rank"), "url", "sensor_id")


def run_pending_archive_files(spark: SparkSession, root: str) -> DataFrame:
    from sensorlake.network import read_table
    return pending_archive_files(read_table(spark, root, "landed_files"), read_table(spark, root, "stations"))
