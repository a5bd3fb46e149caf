"""Administrative changes: city updates and station key rotation, validated set-at-a-time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.slugs import slugify

MIN_KEY_LENGTH = 16
MAX_KEY_LENGTH = 512


def update_cities(cities: DataFrame, countries: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate and apply city changes (change, slug, name, tz, lat, lon, country_code) in order.

    Returns (result rows: change, slug, accepted, reason, new_slug; the
    updated cities table). The first failing test gives the reason:
    unknown_city, bad_name, bad_coordinates, unknown_country, slug_clash.

    A change sees the slugs as all earlier ones left them. Changes that share
    no slug with an earlier open one are decided together, so there are as many
    steps as changes in the longest chain over the same slugs.
    """
    codes = countries.select(F.col("country_id").alias("_country"), F.upper("code").alias("_code")) \
        .groupBy("_code").agg(F.min("_country").alias("_country"))
    todo = changes.join(codes, F.upper(F.col("country_code")) == F.col("_code"), "left").drop("_code") \
        .withColumn("_slug", slugify(F.col("name"))).checkpoint(eager=True)
    owners = cities.select("city_id", F.col("slug").alias("_held")).filter("_held is not null")
    decided = None
    while not todo.isEmpty():
        touched = todo.select("change", F.explode(F.array("slug", "_slug")).alias("_s"))
        first = touched.groupBy("_s").agg(F.min("change").alias("_first"))
        waiting = touched.join(first, "_s").filter("change > _first").select("change").distinct()
        ready = todo.join(waiting, "change", "left_anti")
        now = _decide(ready, owners).checkpoint(eager=True)
        taken = now.filter("reason is null").select("city_id", F.col("_slug").alias("_held"))
        owners = owners.join(taken, "city_id", "left_anti").unionByName(taken).checkpoint(eager=True)
        decided = now if decided is None else decided.unionByName(now)
        todo = todo.join(now, "change", "left_anti").checkpoint(eager=True)
    if decided is None:
        decided = _decide(todo, owners)
    result = decided.select("change", "slug", F.col("reason").isNull().alias("accepted"), "reason",
                            F.when(F.col("reason").isNull(), F.col("_slug")).alias("new_slug"))
    new = F.struct("name", F.col("_slug").alias("slug"), "tz", F.col("_country").alias("country_id"), "lat", "lon")
    last = decided.filter("reason is null").groupBy("city_id").agg(F.max_by(new, "change").alias("_new"))
    updated = cities.join(last, "city_id", "left").select("city_id", *[
        F.when(F.col("_new").isNull(), F.col(c)).otherwise(F.col(f"_new.{c}")).alias(c) for c in cities.columns if c != "city_id"])
    return result, updated


def _decide(changes: DataFrame, owners: DataFrame) -> DataFrame:
    """Add ``city_id`` and ``reason``, null if accepted, to changes that do not depend on each other."""
    j = changes.join(owners.withColumnRenamed("_held", "slug"), "slug", "left").join(
        owners.select(F.col("city_id").alias("_holder"), F.col("_held").alias("_slug")), "_slug", "left")
    length = F.length("name")
    return j.withColumn("reason", F.when(F.col("city_id").isNull(), F.lit("unknown_city"))
                        .when(F.col("name").isNull() | (length < 1) | (length > 255), F.lit("bad_name"))
                        .when((F.abs("lat") > 90) | (F.abs("lon") > 180), F.lit("bad_coordinates"))
                        .when(F.col("_country").isNull(), F.lit("unknown_country"))
                        .when(F.col("_holder") != F.col("city_id"), F.lit("slug_clash")))


def rotate_station_keys(stations: DataFrame, changes: DataFrame, min_len: int = MIN_KEY_LENGTH,
                        max_len: int = MAX_KEY_LENGTH) -> tuple[DataFrame, DataFrame]:
    """Validate key changes (change, device, new_apikey); return (results, updated stations).

    Rejects unknown devices and keys outside ``min_len``..``max_len`` (a null
    key has length 0). The last accepted change of a device wins. The updated
    table stores keys hashed, never in clear.
    """
    from sensorlake.operators.ingest import hash_key, stored_station_key
    known = stations.select("device", F.lit(True).alias("_known")).distinct()
    j = changes.join(known, "device", "left")
    n = F.coalesce(F.length("new_apikey"), F.lit(0))
    reason = (F.when(F.col("_known").isNull(), F.lit("unknown_device"))
              .when((n < min_len) | (n > max_len), F.lit("bad_length")))
    j = j.withColumn("reason", reason)
    results = j.select("change", "device", F.col("reason").isNull().alias("accepted"), "reason")
    last = Window.partitionBy("device").orderBy(F.col("change").desc())
    newest = j.filter(F.col("reason").isNull()).withColumn("_r", F.row_number().over(last)).filter("_r = 1") \
        .select("device", hash_key(F.col("new_apikey")).alias("_key"))
    updated = stations.join(newest, "device", "left").withColumn(
        "apikey", F.coalesce(F.col("_key"), stored_station_key(F.col("apikey")))).drop("_key")
    return results, updated.select(*stations.columns)
