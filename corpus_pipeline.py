"""From raw documents to packed training sequences.

STAGES run in order. Each takes (spark, docs, folder) and returns a DataFrame;
``run`` writes it as Parquet to the cluster's shared folder and hands it on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.llm import linededup, mixing, neardup, packing, quality_rules
from sensorlake.llm.common import read_table, written

STAGES = [
    ("quality rules", lambda spark, docs, folder: quality_rules.keep_good(docs)),
    ("line dedup", lambda spark, docs, folder: linededup.keep_first_lines(docs)),
    ("near duplicates", lambda spark, docs, folder: neardup.keep_one(docs)),
    ("source mix", lambda spark, docs, folder: mixing.mix_documents(docs)),
    ("packing", lambda spark, docs, folder: packing.pack_documents(docs)),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences of ``<folder>/documents.parquet``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
