"""The conversation trie against a walk over all beginnings of every conversation."""

import hashlib
import random
from collections import defaultdict

import pytest

from sensorlake.llm import prefix_trie


def plain(conversations):
    """The expected rows, from the members of every beginning."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv, turns in conversations:
        turns = tuple((role or "", text or "") for role, text in turns or ())
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
        ends[turns].append(conv)
    rows = []
    for node, convs in members.items():
        below = [x for x in members if x[:len(node)] == node]
        parents = [x for x in below if any(y[:-1] == x for y in below if y)]
        rows.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), sum(x[:-1] == node for x in below if x),
                     len(below) - len(parents), sum((len(members[x]) - 1) * len(x[-1][1].split()) for x in below if x),
                     hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()))
    return sorted(rows, key=str)


# Made-up turns; few different ones, so that beginnings repeat.
random.seed(3)
RANDOM = [(i, [("user", f"word {random.randrange(3)} {random.randrange(2)}") for _ in range(random.randrange(6))]) for i in range(150)]
COPIES = [(i, [("system", "be kind"), ("user", "hello there"), ("assistant", "hi")]) for i in range(1000, 1300)]
ODD = [(2000, []), (2001, None), (2002, [(None, None)]), (2003, [("", "")]), (2004, [("a", "b:c")]), (2005, [("a:b", "c")]), (2006, [("u", "x y")] * 120)]


@pytest.mark.parametrize("ranges", [1, 4, 90])  # 90 ranges are peeled again in two steps
def test_nodes_equal_those_of_all_beginnings(spark, ranges):
    rows = RANDOM + COPIES + ODD
    before = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", ranges)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        frame = spark.createDataFrame(rows, "conv_id long, messages array<struct<role string, text string>>")
        assert sorted(map(tuple, prefix_trie.conversation_trie(frame).collect()), key=str) == plain(rows)
        assert prefix_trie.conversation_trie(frame.where("conv_id is null")).count() == 0
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
