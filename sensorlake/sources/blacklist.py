"""Device blacklist files: a JSON array of devices, or an object with a ``devices`` array."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.numbers import strip

BLACKLIST_PATH = "config/blacklist.json"


def read_blacklist(landed_files: DataFrame, path: str = BLACKLIST_PATH) -> DataFrame:
    """The set of blacklisted devices from the newest fetch of ``path``.

    String entries are trimmed and kept if non-empty; integers become their
    decimal text; other entries are dropped. A missing file gives an empty
    set; any other shape or unparsable text raises an error when evaluated.
    """
    newest = landed_files.filter(F.col("path") == path).groupBy("path") \
        .agg(F.max_by("content", F.struct("fetched_at", "file_id")).alias("content"))
    v = F.try_parse_json(F.col("content"))
    top = F.schema_of_variant(v)
    devices = F.try_variant_get(v, "$.devices", "variant")
    arr = (F.when(top.startswith("ARRAY"), v)
           .when(top.startswith("OBJECT") & F.schema_of_variant(devices).startswith("ARRAY"), devices))
    checked = F.when(arr.isNull(), F.raise_error(F.concat(F.lit("malformed blacklist file: "), F.col("path")))) \
        .otherwise(F.try_variant_get(arr, "$", "array<variant>"))
    # A parsed number has lost its spelling (5.0 is 5), so the entries are read as written, too.
    spelled = F.when(top.startswith("ARRAY"), F.from_json("content", "array<string>")) \
        .otherwise(F.from_json("content", "devices array<string>")["devices"])
    kind, text = F.schema_of_variant(F.col("e.parsed")), F.col("e.spelled")
    device = (F.when(kind == "STRING", strip(text))
              .when((kind.isin("BIGINT") | kind.startswith("DECIMAL")) & text.rlike(r"^-?\d+\z"), text))
    entries = F.explode(F.arrays_zip(checked.alias("parsed"), spelled.alias("spelled")))
    return newest.select(entries.alias("e")).select(device.alias("device")) \
        .filter(F.col("device").isNotNull() & (F.col("device") != "")).distinct()


def run_read_blacklist(spark: SparkSession, root: str) -> DataFrame:
    from sensorlake.network import read_table
    return read_blacklist(read_table(spark, root, "landed_files"))
