"""The trie of conversations that begin alike, by peeling turns off the end.

From the deepest turn upwards, conversations that end at a depth join the
nodes that survived so far; equal ones merge, each node is counted, its last
turn is stripped, and it goes on as a part of its parent. Every node is thus
found and aggregated once.

Conversations are sorted by their turns and dealt out in ranges, so that a
beginning shared by very many spreads over tasks. A task finishes every node
that lies inside its range. The few on the range's first and last conversation
go on as partial nodes, and neighbouring ranges are peeled again together.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.common import word_count, written

# Bytes that stand for a turn in a path, and ranges that are peeled together after the first step.
TURN = 16
FAN = 64

NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends string"
STATE = f"{NODE}, key binary, parent_key binary, path binary, words array<bigint>, part long, edge int"
COLUMNS = [c.split()[0] for c in STATE.split(", ")]


class Node:
    """A beginning shared by conversations, as far as it has been seen."""

    __slots__ = ("n", "least", "children", "leaves", "saved", "ends", "words", "below")

    def __init__(self, n, least, children, leaves, saved, ends, words, below=()):
        self.n, self.least, self.children, self.leaves, self.saved = n, least, children, leaves, saved
        self.ends, self.words, self.below = ends, words, list(below)

    def add(self, other: Node) -> None:
        self.n, self.least = self.n + other.n, min(self.least, other.least)
        self.children, self.leaves, self.saved = self.children + other.children, self.leaves + other.leaves, self.saved + other.saved
        self.ends = self.ends or other.ends
        self.below += other.below


def _key(path: bytes) -> bytes:
    return hashlib.md5(path, usedforsecurity=False).digest()


def peel(parts: list[tuple[bytes, Node]], low: bytes | None, high: bytes | None, part: int, keys: bool) -> list[tuple]:
    """Rows of STATE for all nodes above ``parts``: finished ones, and with a path those that other ranges may share.

    ``low`` and ``high`` are the range's first and last path, None if it is the only range. ``keys`` adds the keys by
    which nodes finished earlier find their parent.
    """
    ended = defaultdict(list)
    for path, node in parts:
        ended[len(path)].append((path, node))
    rows, alive = [], {}
    for size in range(max(ended, default=-TURN), -1, -TURN):
        for path, node in ended.pop(size, ()):
            if path in alive:
                alive[path].add(node)
            else:
                alive[path] = node
        above: dict[bytes, Node] = {}
        for path, node in alive.items():
            depth = size // TURN
            if low is not None and (low.startswith(path) or high.startswith(path)):
                for k in node.below:
                    rows[k][9] = _key(path)
                rows.append([node.least, depth, None, node.n, node.children, node.leaves, node.saved, node.ends,
                             None, None, path, node.words[:depth], part, (path == low) + 2 * (path == high)])
                continue
            leaves = node.leaves if node.children else 1
            saved = node.saved + ((node.n - 1) * int(node.words[depth - 1]) if depth else 0)
            for k in node.below:
                rows[k][2] = node.least
            rows.append([node.least, depth, None, node.n, node.children, leaves, saved, node.ends,
                         _key(path) if keys else None, None, None, None, None, None])
            if depth:
                child = Node(node.n, node.least, 1, leaves, saved, None, node.words, [len(rows) - 1])
                parent = path[:-TURN]
                if parent in above:
                    above[parent].add(child)
                else:
                    above[parent] = child
        alive = above
    return rows


def _frame(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=COLUMNS).astype({c: "Int64" for c in ("parent_conv_id", "part", "edge")})


def _peel_range(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Peel the conversations of one range; they come sorted by path."""
    from pyspark import TaskContext
    parts = [(bytes(r.path), Node(r.n, r.least, 0, 0, 0, r.ends, r.words)) for batch in batches for r in batch.itertuples(index=False)]
    if parts:
        yield _frame(peel(parts, parts[0][0], parts[-1][0], TaskContext.get().partitionId(), False))


def _peel_again(last: bool):
    """Peel the partial nodes of neighbouring ranges, of all that are left if ``last``."""
    def run(group: pd.DataFrame) -> pd.DataFrame:
        parts = [(bytes(r.path), Node(r.n_convs, r.conv_id, r.n_children, r.n_leaves, r.saved_tokens, r.ends, r.words)) for r in group.itertuples(index=False)]
        low = high = None
        if not last:
            low = bytes(group.loc[(group["part"] == group["part"].min()) & (group["edge"] % 2 == 1), "path"].iat[0])
            high = bytes(group.loc[(group["part"] == group["part"].max()) & (group["edge"] >= 2), "path"].iat[0])
        return _frame(peel(parts, low, high, int(group["part"].iat[0]) // FAN, True))
    return run


def _join_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for the ids of a conversation's copies that stand together in a batch."""
    for batch in batches:
        runs = [(key, [i for _, i in run]) for key, run in groupby(zip(batch["key"], batch["id"]), itemgetter(0))]
        yield pd.DataFrame([(key, ids[0], ",".join(map(str, ids))) for key, ids in runs], columns=["key", "first", "ids"])


def _hash_ids(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Hash of all ids of each conversation's copies, without holding them; copies may go on in the next batch."""
    now, digest = None, None
    for batch in batches:
        out = []
        for key, ids in zip(batch["key"], batch["ids"]):
            if key == now:
                digest.update(b"," + ids.encode())
                continue
            if now is not None:
                out.append((now, digest.hexdigest()))
            now, digest = key, hashlib.sha256(ids.encode())
        yield pd.DataFrame(out, columns=["key", "ends"])
    if now is not None:
        yield pd.DataFrame([(now, digest.hexdigest())], columns=["key", "ends"])


def conversation_trie(conversations: DataFrame, id_col: str = "conv_id", messages: str = "messages") -> DataFrame:
    """One row for each distinct beginning of the conversations, the empty one included.

    ``messages`` is an array of (role, text) in order; a null one is empty, as
    are null roles and texts. ``conv_id`` is the smallest id of the node's
    members, ``parent_conv_id`` that of its parent's (null for the root), and
    ``ends_sha256`` the hash of the ids that end there, in ascending order,
    joined by commas. ``saved_tokens`` counts the words that members after the
    first share with it, over the whole subtree. Conversations without an id
    take no part; each row of a repeated id counts. No conversations, no rows.
    """
    turn = lambda m: F.md5(F.concat_ws(":", F.length(F.coalesce(m["role"], F.lit(""))), F.coalesce(m["role"], F.lit("")), F.coalesce(m["text"], F.lit(""))))
    rows = conversations.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.coalesce(messages, F.array()).alias("m"))
    paths = written(rows.select("id", F.unhex(F.array_join(F.transform("m", turn), "")).alias("path"),
                                F.transform("m", lambda m: word_count(m["text"])).alias("words")), "paths")
    key = F.unhex(F.md5("path")).alias("key")
    ids = paths.select(key, "id").repartitionByRange("key", "id").sortWithinPartitions("key", "id").mapInPandas(_join_ids, "key binary, first long, ids string")
    ends = ids.repartition("key").sortWithinPartitions("key", "first").mapInPandas(_hash_ids, "key binary, ends string")
    distinct = paths.groupBy("path").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("least"), F.first("words").alias("words"))
    level = written(distinct.withColumn("key", key).join(ends, "key").select("path", "n", "least", "words", "ends")
                    .repartitionByRange("path").sortWithinPartitions("path").mapInPandas(_peel_range, STATE), "nodes")
    first, later = level.where("path is null"), None
    while True:
        shared = level.where("path is not null")
        most = shared.agg(F.max("part")).first()[0]
        if most is None:
            break
        level = written(shared.groupBy(F.floor(F.col("part") / FAN)).applyInPandas(_peel_again(most < FAN), STATE), "nodes")
        done = level.where("path is null")
        later = done if later is None else later.unionByName(done)
    nodes = first if later is None else first.unionByName(later)
    if later is not None:  # parents that lay across ranges were finished after their children
        parents = later.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("found"))
        waiting = nodes.where("parent_key is not null").drop("parent_conv_id").join(parents, "parent_key").withColumnRenamed("found", "parent_conv_id")
        nodes = nodes.where("parent_key is null").unionByName(waiting)
    return nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                        F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
