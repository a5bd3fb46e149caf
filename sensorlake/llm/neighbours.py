"""Approximate nearest neighbours with a permutation index.

A vector is represented by its nearest pivots in order. Vectors with similar
orders are near each other. Each block of the index posts its vectors in one
inverted file per pivot; a query adds up the footrule distance (how far each
pivot has moved) over its own pivots' files, and the best share of the block is
ranked again by exact cosine.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.llm.common import read_table, written

PIVOTS = 256
# Pivots kept of each vector, and the share of a block that is ranked by exact cosine.
NEAREST = 48
RERANKED = 0.3
# Vectors of an index block, and queries that search it together.
BLOCK = 8192
QUERIES = 1024


def usable(vector: Column) -> Column:
    """Whether a vector is not null, all finite and not zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~F.coalesce(bad, F.lit(True)) & F.exists(vector, lambda x: x != 0)


def _unit(rows) -> np.ndarray:
    found = np.stack(rows).astype(np.float64)
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def build_index(vectors: DataFrame, id_col: str, vector: str) -> DataFrame:
    """Rows of (id, vector, nearest): every usable vector with its nearest pivots in order.

    Pivots are at most 256 distinct vectors, those with the smallest hashes.
    Only vectors of the most frequent length can be compared; others take no part.
    """
    good = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector")).where(usable(F.col("vector")))
    usual = good.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    length = usual["length"] if usual else 0
    good = good.where(F.size("vector") == length)
    chosen = good.select("vector").distinct().orderBy(F.xxhash64("vector"), "vector").limit(PIVOTS).collect()
    pivots = _unit([r.vector for r in chosen]) if chosen else np.zeros((1, 1))

    def order(batches):
        for batch in batches:
            near = np.argsort(-(_unit(batch["vector"]) @ pivots.T), axis=1, kind="stable")[:, :NEAREST]
            yield batch.assign(nearest=list(near.astype(np.int32)))

    return written(good.mapInPandas(order, "id long, vector array<double>, nearest array<int>"), "index")


def _search(group: pd.DataFrame, most: int) -> pd.DataFrame:
    """The ``most`` nearest vectors of one block for each query of one group."""
    queries, block = group[group["asks"]], group[~group["asks"]].sort_values("id", ignore_index=True)
    found = []
    if len(queries) and len(block):
        ids, vectors, near = block["id"].to_numpy(), np.stack(block["vector"]), np.stack(block["nearest"])
        norms, kept = np.linalg.norm(vectors, axis=1), near.shape[1]
        order = np.argsort(near.ravel(), kind="stable")  # the inverted files, one after another
        owner, place = np.divmod(order, kept)
        starts = np.searchsorted(near.ravel()[order], np.arange(PIVOTS + 1))
        rerank = max(20 * most, int(RERANKED * len(ids)))
        for query, vector, nearest in zip(queries["id"], queries["vector"], queries["nearest"]):
            footrule = np.zeros(len(ids), dtype=np.int32)  # less what a vector without the pivot would have
            for at, pivot in enumerate(nearest):
                a, b = starts[pivot], starts[pivot + 1]
                footrule[owner[a:b]] += np.abs(place[a:b] - at) - kept
            best = np.argsort(footrule, kind="stable")[:rerank]  # ties: smaller ids first
            best = best[ids[best] != query]
            score = np.einsum("ij,j->i", vectors[best], vector) / (norms[best] * np.linalg.norm(vector))
            top = np.lexsort((ids[best], -score))[:most]
            found += [(query, ids[best[t]], score[t]) for t in top]
    return pd.DataFrame(found, columns=["query_id", "id", "score"]).astype({"query_id": "int64", "id": "int64", "score": "float64"})


def search(index: DataFrame, queries: DataFrame, most: int) -> DataFrame:
    """(query_id, rank, id, score): up to ``most`` nearest rows of ``index`` for each row of ``queries``, itself left out.

    ``queries`` are rows of the index. Every group of queries meets every
    block; a block returns its best only. Rows without an id take no part.
    """
    index, queries = index.where("id is not null"), queries.where("id is not null").dropDuplicates(["id"])
    blocks, groups = (max(1, -(-df.count() // size)) for df, size in ((index, BLOCK), (queries, QUERIES)))
    part = lambda n: F.pmod(F.xxhash64("id", "vector"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = index.select("*", F.lit(False).alias("asks"), part(blocks).alias("block"), every(groups).alias("group")).unionByName(
        queries.select("*", F.lit(True).alias("asks"), part(groups).alias("group"), every(blocks).alias("block")))
    near = rows.groupBy("block", "group").applyInPandas(lambda g: _search(g, most), "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return near.select("query_id", rank.alias("rank"), "id", "score").where(F.col("rank") <= most)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth embedding."""
    index = build_index(read_table(spark, folder, "embeddings"), "vec_id", "embedding")
    return search(index, index.where("id % 50 = 0"), 5).withColumnRenamed("id", "vec_id")
