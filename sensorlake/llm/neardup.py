"""Near-duplicate texts by an LSH forest of MinHash signatures.

A text is the set of its five-word shingles. Its signature is dealt to several
prefix tries; texts with the same prefix in a trie meet and are compared
exactly. The join starts with long prefixes. From the similarities found it
estimates how many pairs these prefixes have missed, and shortens them until
the target recall is reached.

Equal shingle sets are one entry throughout. Large prefix groups are compared
block by block, in many tasks; tasks return a count of links and a spanning
link for each text, never the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.common import free_name, read_table, row_key, written
from sensorlake.llm.components import components

SHINGLE = 5
SIMILARITY = 0.8
TREES = 16
DEPTH = 6
RECALL = 0.995
# Texts of one side of a comparison task.
BLOCK = 256

_RANDOM = np.random.default_rng(20240501)
_BYTES = _RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
_BASE = _RANDOM.integers(1, 1 << 62, 2 + SHINGLE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MINHASH = (_RANDOM.integers(1, 1 << 62, TREES * DEPTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1))[:, None]
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def _mix(x: np.ndarray) -> np.ndarray:
    x = x ^ (x >> np.uint64(31))
    x = x * _BASE[0]
    return x ^ (x >> np.uint64(29))


class Powers:
    """Powers of an odd number modulo 2**64 and of its inverse, as far as the longest text so far."""

    def __init__(self):
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def to(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            inverse = np.uint64(pow(int(_BASE[1]), -1, 1 << 64))
            self.up, self.down = (np.cumprod(np.concatenate([np.ones(1, dtype=np.uint64), np.full(2 * n, b, dtype=np.uint64)]))
                                  for b in (_BASE[1], inverse))
        return self.up, self.down


_POWERS = Powers()


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of the text's five-word runs; of all words, if they are fewer; empty without a word."""
    raw = np.frombuffer((text or "").encode("utf-8"), dtype=np.uint8)
    edge = np.flatnonzero(np.diff(_SPACE[raw], prepend=True, append=True))
    start, end = edge[::2], edge[1::2]
    if not len(start):
        return np.empty(0, dtype=np.uint64)
    up, down = _POWERS.to(len(raw) + 1)
    total = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(_BYTES[raw] * up[:len(raw)], dtype=np.uint64)])
    words = _mix((total[end] - total[start]) * down[start])  # equal words have equal hashes wherever they stand
    run = min(SHINGLE, len(words))
    joined = np.zeros(len(words) - run + 1, dtype=np.uint64)
    for k in range(run):
        joined += words[k:len(words) - run + 1 + k] * _BASE[2 + k]
    return np.unique(_mix(joined))


def _signature(found: np.ndarray) -> np.ndarray:
    least = np.full(TREES * DEPTH, np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(found), 4096):
        np.minimum(least, (found[at:at + 4096] * _MINHASH).min(axis=1), out=least)
    return (least >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sets = [shingles(t) for t in batch.pop("text")]
        yield batch.assign(key=[xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets],
                           signature=[_signature(s) if len(s) else None for s in sets])


def _chance(similarity: np.ndarray, depth: int) -> np.ndarray:
    """Probability that a pair shares a prefix of ``depth`` in at least one trie."""
    return 1 - (1 - similarity ** depth) ** TREES


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """Numbers of shared elements of all sets, counted in slices of 4096 elements."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = times[column] > 1
    owner, column = owner[shared], (np.cumsum(times > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, [low, low + 4096])
        part = np.zeros((len(sets), 4096), dtype=np.float32)
        part[owner[a:b], column[a:b] - low] = 1
        common += part @ part.T
    return common


MATCHES = "key binary, root binary, links long, found long, expected array<double>"


def _compare(group: pd.DataFrame) -> pd.DataFrame:
    """Links of the texts of one prefix group, or of one pair of its blocks.

    A pair counts in the first trie in which it shares a prefix, and only if
    it shared no longer prefix before.
    """
    group = group.sort_values("key", ignore_index=True)
    sets = [shingles(t) for t in group["text"]]
    sizes, common = np.array([len(s) for s in sets]), _common(sets)
    similarity = common / (sizes[:, None] + sizes[None, :] - common)
    blocks, low, high = group["block"].to_numpy(), group["low"].iat[0], group["high"].iat[0]
    met = (blocks[:, None] == low) & (blocks[None, :] == high)
    one, two = np.nonzero((met | met.T) & (similarity >= SIMILARITY - 1e-6) & ~np.eye(len(sets), dtype=bool))
    now, before = np.stack(group["prefixes"]), np.stack(group["longer"])
    new = (now[one] == now[two]).argmax(axis=1) == group["tree"].iat[0]
    if before.shape[1]:
        new &= ~(before[one] == before[two]).any(axis=1)
    one, two = one[new], two[new]
    root = np.arange(len(sets))
    while True:  # the smallest text that links reach
        lower = root.copy()
        np.minimum.at(lower, one, root[two])
        lower = lower[lower]
        if (lower == root).all():
            break
        root = lower
    copies, near = group["copies"].to_numpy(), similarity[one, two]
    weigh = lambda w: np.bincount(one, w, len(sets))
    expected = np.stack([weigh(1 / _chance(near, d)) for d in range(1, DEPTH + 1)], axis=1)
    found = np.bincount(one, minlength=len(sets))
    out = pd.DataFrame({"key": group["key"], "root": group["key"].to_numpy()[root], "links": weigh(copies[two]).astype("int64"),
                        "found": found, "expected": list(expected)})
    return out[found > 0]


def _prefixes(depth: int):
    """Hashes of the first ``depth`` values of every trie's part of the signature."""
    return F.array(*[F.xxhash64(F.lit(t), *[F.get("signature", F.lit(t * DEPTH + k)) for k in range(depth)]) for t in range(TREES)])


def _matches(sets: DataFrame, texts: DataFrame, depth: int) -> DataFrame:
    """Links between texts that share a prefix of ``depth`` but none longer."""
    longer = _prefixes(depth + 1) if depth < DEPTH else F.array().cast("array<bigint>")
    signed = sets.select("key", "copies", _prefixes(depth).alias("prefixes"), longer.alias("longer"))
    members = signed.select("key", F.posexplode("prefixes").alias("tree", "prefix"))
    groups = members.groupBy("tree", "prefix").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("key")).alias("who")).where("n > 1")
    # The same texts often meet in several tries; the first such group is enough.
    groups = groups.groupBy("n", "who").agg(F.min(F.struct("tree", "prefix")).alias("g")).select("n", "g.*")
    side = F.ceil(F.col("n") / BLOCK).cast("int")
    met = members.join(groups, ["tree", "prefix"]).withColumns({"side": side, "block": F.pmod(F.xxhash64("key"), side).cast("int")})
    met = met.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("side") - 1))).select(
        "key", "tree", "prefix", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    return met.join(signed, "key").join(texts, "key").groupBy("tree", "prefix", "low", "high").applyInPandas(_compare, MATCHES)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: ``id``, ``row`` (key of id and text), ``class_id`` and ``links``.

    ``class_id`` is the smallest id among the texts linked directly or through
    others; ``links`` counts the other rows with a similarity of 0.8 or more,
    copies included. A text without a word is a class of its own, without links.
    """
    content = docs.select(F.col(id_col).cast("long").alias("id"), row_key(F.col(id_col), F.col(text)).alias("row"), F.col(text).alias("text"))
    signed = written(content.select("id", F.col("row.a").alias("a"), F.col("row.b").alias("b"), "text").mapInPandas(
        _sign, "id long, a long, b long, key binary, signature array<int>"), "signatures")
    sets = written(signed.where("key is not null").groupBy("key").agg(
        F.count(F.lit(1)).alias("copies"), F.min("id").alias("least"), F.min(F.struct("a", "b")).alias("row"),
        F.first("signature").alias("signature")), "sets")
    # Only texts that share the shortest usable prefix with another are needed again.
    meeting = sets.select("key", "row", F.explode(_prefixes(DEPTH - 2)).alias("prefix"))
    shared = meeting.groupBy("prefix").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    wanted = meeting.join(shared, "prefix", "left_semi").select("key", F.col("row.a").alias("a"), F.col("row.b").alias("b")).distinct()
    texts = written(content.select(F.col("row.a").alias("a"), F.col("row.b").alias("b"), "text").join(wanted, ["a", "b"])
                    .groupBy("key").agg(F.first("text").alias("text")), "texts")
    found = None
    for depth in range(DEPTH, DEPTH - 3, -1):
        level = written(_matches(sets, texts, depth), "matches")
        found = level if found is None else found.unionByName(level)
        pairs, expected = found.agg(F.sum("found"), F.sum(F.get("expected", F.lit(depth - 1)))).first()
        if not pairs or pairs >= RECALL * expected:
            break
    links = found.groupBy("key").agg(F.sum("links").alias("links"))
    classes = components(found.select(F.col("key").alias("a"), F.col("root").alias("b")))
    named = sets.select("key", "copies", "least").join(classes.withColumnRenamed("node", "key"), "key", "left").join(links, "key", "left")
    first = named.where("center is not null").groupBy("center").agg(F.min("least").alias("first"))
    named = written(named.join(first, "center", "left").select(
        "key", F.coalesce("first", "least").alias("class"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links")), "classes")
    return signed.join(named, "key", "left").select("id", F.struct("a", "b").alias("row"), F.coalesce("class", "id").alias("class_id"),
                                                    F.coalesce("links", F.lit(0)).alias("links"))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Class and number of links of every document."""
    return near_duplicates(read_table(spark, folder, "documents")).select(F.col("id").alias("doc_id"), "class_id", "links")


def keep_one(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each class: the one with the class's id. Of rows that repeat that id, the first by key stays."""
    kept = near_duplicates(docs, id_col, text).groupBy("class_id", F.when(F.col("class_id").isNull(), F.col("row")).alias("lone")).agg(
        F.min(F.struct(F.coalesce(F.col("id") != F.col("class_id"), F.lit(False)).alias("other"), F.col("row"))).alias("first"))
    kept = written(kept.select(F.col("first.row.a").alias("a"), F.col("first.row.b").alias("b")).distinct(), "kept")
    a, b = free_name(docs, "a"), free_name(docs, "b")
    key = row_key(F.col(id_col), F.col(text))
    found = docs.withColumns({a: key["a"], b: key["b"]}).join(kept.withColumnsRenamed({"a": a, "b": b}), [a, b])
    return found.dropDuplicates([a, b]).select(*docs.columns)
