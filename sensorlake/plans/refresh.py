"""Refresh of the stored statistics summaries, published atomically as one version.

Each refresh writes every summary below a version folder, then writes the
version's publish marker last. Readers take the newest published version,
so they never see a mix of old and new summaries and are never blocked.
Every refresh has a folder of its own, so a rerun never touches files that
somebody reads; with the same inputs it stores the same content.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.network import AS_OF, Network, ts_lit
from sensorlake.operators import statistics as st
from sensorlake.session import path_exists


def summaries(net: Network, as_of=AS_OF, blacklist=None) -> dict[str, DataFrame]:
    """Every summary by name, computed at ``as_of``."""
    models = st.sensor_model_counts(net, blacklist)
    return {
        "totals": st.network_totals(net, blacklist),
        "active_stations": st.active_station_counts(net, as_of, blacklist),
        "timeframes": st.measurement_timeframes(net, as_of, blacklist),
        "by_source": st.stations_by_source(net, blacklist),
        "by_country": st.stations_by_country(net, blacklist),
        "top_cities": st.top_cities(net, 10, blacklist),
        "sensor_models": models.filter(F.col("channel") == "regular"),
        "calibration_sensor_models": models.filter(F.col("channel") == "calibration"),
        "status_levels": st.status_by_level(net, blacklist),
        "dimensions": st.dimension_statistics(net, blacklist),
        "snapshot": st.statistics_snapshot(net, as_of, blacklist),
        "station_summary": st.station_summary(net, blacklist),
    }


def refresh_summaries(net: Network, path: str, as_of=AS_OF, blacklist=None) -> DataFrame:
    """Write all summaries as a new version under ``path`` and publish it; one row per summary."""
    spark = net.spark
    version = uuid.uuid4().hex
    base = f"{path.rstrip('/')}/v={version}"
    counts = []
    for name, df in summaries(net, as_of, blacklist).items():
        df.write.parquet(f"{base}/{name}")
        counts.append((name, spark.read.parquet(f"{base}/{name}").count()))
    report = spark.createDataFrame(counts, "summary string, rows long").withColumn("last_refresh", ts_lit(as_of))
    report.write.mode("overwrite").parquet(f"{base}/_refresh")
    spark.createDataFrame([(version,)], "version string").withColumn("published_at", F.current_timestamp()) \
        .write.mode("overwrite").parquet(f"{path.rstrip('/')}/_published/v={version}")
    return spark.read.parquet(f"{base}/_refresh")


def read_summary(spark: SparkSession, path: str, name: str) -> DataFrame | None:
    """A summary from the newest published version, or None if nothing is published."""
    marker = f"{path.rstrip('/')}/_published"
    if not path_exists(spark, marker):
        return None
    newest = spark.read.parquet(marker).orderBy(F.col("published_at").desc()).select("version").first()
    return spark.read.parquet(f"{path.rstrip('/')}/v={newest['version']}/{name}")


def run_refresh_statistics_summaries(spark: SparkSession, root: str) -> DataFrame:
    from sensorlake.session import job_dir
    return refresh_summaries(Network.read(spark, root), job_dir(spark, "refresh_statistics_summaries"))
