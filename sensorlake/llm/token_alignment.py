"""Alignment of two tokenizers over the same bytes, by fragments that compose.

A text is cut into ranges. Each range yields a fragment: open text up to the
first place where both tokenizers start afresh, closed groups of aligned
tokens, and open text after the last such place. Two neighbouring fragments
compose into one by closing the text between them, in any order of pairing, so
the ranges of a very long text are read by many tasks and then reduced as a
tree. A text without any such place must be seen whole by the tokenizers.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.common import read_table, written

RANKS_FILE = "byte_bpe_50k.tiktoken"
PIECES_FILE = "piece_bpe_32k.model"
# The split pattern that belongs to the rank file.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Characters of a range, fragments composed at a time, rows returned at a time, and characters of the words whose alignment
# a process remembers (about 50 bytes each).
RANGE = 32_768
FAN = 16
ROWS = 500
KEPT = 1_500_000
# Id pairs that are sent to every task; more of them are joined by a shuffle. A pair takes about 40 bytes.
MOST_SENT = 2_000_000

# Both tokenizers start afresh at white space after other text, if it begins with a space or line feed.
START = re.compile(r"(?<=\S)[ \n]")
WORD = re.compile(r"(?:\s+\S*|\S+)(?:[^\S \n]\s*\S*)*")

CLOSED = "ok boolean, n_a long, n_b long, n_groups long, n_links long, pairs array<bigint>, times array<int>, groups string"
SUMS = ["n_a", "n_b", "n_groups", "n_links"]


class Aligner:
    """Both tokenizers, and the alignment of the words that they met lately.

    Per word with its white space, ``known`` has its groups as text, or None if tokens don't spell it, and ``links`` its
    links. A link is a number: first token's id, second one's, and which of them ends with it.
    """

    def __init__(self, ranks: str, pieces: str):
        import sentencepiece
        import tiktoken
        with open(ranks, "rb") as lines:
            known = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.one = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=known, special_tokens={})
        self.two = sentencepiece.SentencePieceProcessor(model_file=pieces)
        self.one_bytes = [token for token, _ in sorted(known.items(), key=lambda item: item[1])]
        self.two_bytes = [bytes([int(p[3:5], 16)]) if self.two.is_byte(i) else p.replace("▁", " ").encode()
                          for i in range(self.two.vocab_size()) for p in [self.two.id_to_piece(i)]]
        self.one_sizes, self.two_sizes = (np.array([len(t) for t in known]) for known in (self.one_bytes, self.two_bytes))
        # Each id as text, followed by what stands behind it inside a group and at the end of its side.
        self.texts = [f"{i}{mark}" for known, end in ((self.one_bytes, "|"), (self.two_bytes, ";"))
                      for i in range(len(known)) for mark in (",", end)]
        self.known: dict[str, str | None] = {}
        self.links: dict[str, bytes] = {}
        self.kept = 0

    def _learn(self, words: list[str]) -> None:
        """Align words that follow each other as in a text, all at once, and remember each."""
        text = "".join(words)
        whole = text.encode("utf-8")
        # The second tokenizer puts a space before its input; behind a line feed the text stands as inside a longer one.
        one, two = self.one.encode_ordinary(text), self.two.encode("\n" + text)[2:]
        if self.one.decode_bytes(one) != whole or b"".join(map(self.two_bytes.__getitem__, two)) != whole:
            if len(words) == 1:
                self.known[text] = None
            else:
                for word in words:
                    self._learn([word])
            return
        one, two = np.array(one), np.array(two)
        ending = np.zeros(len(whole) + 1, dtype="int8")  # per byte offset: 1 if a first token ends there, 2 if a second one, 3 if both
        ending[np.cumsum(self.one_sizes[one])] = 1
        ending[np.cumsum(self.two_sizes[two])] += 2
        offsets = np.flatnonzero(ending)  # a pair of tokens overlaps up to the next end of either
        ending = ending[offsets]
        first, second, both = ending & 1, ending >> 1, ending == 3
        ends_one, ends_two, closed = (np.cumsum(c, dtype="int64") for c in (first, second, both))
        links = (one[ends_one - first] << 34 | two[ends_two - second] << 2 | ending).tobytes()
        side = 2 * (closed - both)  # groups in order, in each the first tokens before the second ones
        first, second = first > 0, second > 0
        order = np.argsort(np.concatenate([side[first], side[second] + 1]), kind="stable")
        ids = np.concatenate([2 * one + both[first], 2 * (len(self.one_bytes) + two) + both[second]])[order].tolist()
        texts = list(map(self.texts.__getitem__, ids))
        lasts = np.searchsorted(offsets, np.cumsum([len(word.encode("utf-8")) for word in words]))
        link = token = 0
        for word, next_link, next_token in zip(words, (lasts + 1).tolist(), (ends_one + ends_two)[lasts].tolist()):
            self.known[word] = "".join(texts[token:next_token])
            self.links[word] = links[8 * link:8 * next_link]
            link, token = next_link, next_token

    def close(self, text: str) -> tuple:
        """The values of CLOSED for a text that begins and ends where both tokenizers start afresh."""
        words = WORD.findall(text)
        new = list(dict.fromkeys(word for word in words if word not in self.known))
        if new:
            self._learn(new)
            self.kept += sum(map(len, new))
        groups = [self.known[word] for word in words]
        ok = None not in groups
        links = np.frombuffer(b"".join([self.links[word] for word in words]) if ok else b"", dtype="int64")
        if self.kept > KEPT:
            self.known, self.links, self.kept = {}, {}, 0
        one, two = links & 1, links >> 1 & 1
        pairs, times = np.unique(links >> 2, return_counts=True)
        return (ok, int(one.sum()), int(two.sum()), int((one & two).sum()), len(links), pairs, times.astype("int32"),
                "".join(groups)[:-1] if ok else "")


@lru_cache(maxsize=1)
def _aligner(ranks: str, pieces: str) -> Aligner:
    """One aligner for each process, so that later tasks know the words of earlier ones."""
    return Aligner(ranks, pieces)


def _small(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The batches in parts of a few rows, so that their links don't fill the memory."""
    for batch in batches:
        for at in range(0, len(batch), ROWS):
            yield batch.iloc[at:at + ROWS].copy()


def compose(left: tuple, right: tuple) -> tuple[tuple, tuple | None]:
    """Fragment of two neighbours, and the text that they close as (range before which it stands, text).

    A fragment is (open text before, range of its first start or None, open text after).
    """
    if right[1] is None:
        return ((left[0] + right[0], None, "") if left[1] is None else (left[0], left[1], left[2] + right[0])), None
    if left[1] is None:
        return (left[0] + right[0], right[1], right[2]), None
    return (left[0], left[1], right[2]), (right[1], left[2] + right[0])


def _reduce(group: pd.DataFrame) -> pd.DataFrame:
    """One level of the tree: the fragment of up to FAN neighbours, and a row (``closed``) for each text closed on the way."""
    group = group.sort_values("at")
    whole, closed = None, []
    for before, start, after in zip(group["before"], group["start"], group["after"]):
        part = (before, None if pd.isna(start) else int(start), after)
        whole, seam = (part, None) if whole is None else compose(whole, part)
        if seam:
            closed.append((*seam, None, "", True))
    rows = pd.DataFrame([(int(group["at"].iat[0]) // FAN, *whole, False), *closed], columns=["at", "before", "start", "after", "closed"])
    return rows.astype({"start": "Int64"}).assign(row=group["row"].iat[0])


EDGES = "row long, at long, before string, start long, after string"


def _compose_all(edges: DataFrame) -> DataFrame:
    """(row, place, text): all texts between closed ranges, in the order of ``place``; ranges stand at odd places."""
    done = []
    while True:
        level = written(edges.groupBy("row", F.floor(F.col("at") / FAN)).applyInPandas(_reduce, f"{EDGES}, closed boolean"), "fragments")
        done.append(level.where("closed").select("row", (F.col("at") * 2).alias("place"), F.col("before").alias("text")))
        edges = level.where("not closed").drop("closed")
        if not edges.agg(F.max("at")).first()[0]:
            break
    last = F.lit(2**62)
    ends = F.array(F.struct(F.coalesce(F.col("start") * 2, last).alias("place"), F.col("before").alias("text")),
                   F.struct((last + 1).alias("place"), F.col("after").alias("text")))
    texts = edges.select("row", F.inline(ends))
    for part in done:
        texts = texts.unionByName(part)
    return texts.where("text != ''")


def _digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sums and the hash of all groups of each text, from its parts in order; a text may go on in the next batch."""
    row, ok, sums, digest, empty = None, True, [0] * 4, None, True
    for batch in batches:
        out = []
        for r in batch.itertuples(index=False):
            if r.row != row:
                if row is not None:
                    out.append((row, ok, *sums, digest.hexdigest()))
                row, ok, sums, digest, empty = r.row, True, [0] * 4, hashlib.sha256(), True
            ok, sums = ok and r.ok, [s + n for s, n in zip(sums, (r.n_a, r.n_b, r.n_groups, r.n_links))]
            if r.groups:
                digest.update((r.groups if empty else ";" + r.groups).encode())
                empty = False
        yield pd.DataFrame(out, columns=["row", "ok", *SUMS, "sha"])
    if row is not None:
        yield pd.DataFrame([(row, ok, *sums, digest.hexdigest())], columns=["row", "ok", *SUMS, "sha"])


def _id_pairs(links: DataFrame) -> DataFrame:
    """(pair, n, best): how many links hold a pair of ids, and whether no pair of its second id has more."""
    counts = written(links.groupBy("pair").agg(F.sum("times").alias("n")).withColumn("two", F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF))), "pairs")
    most = counts.groupBy("two").agg(F.max("n").alias("most"))
    return written(counts.join(most, "two").select("pair", "n", (F.col("n") == F.col("most")).alias("best")), "ranked_pairs")


def align(docs: DataFrame, ranks: str, pieces: str, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: its id as ``doc_id`` and the counts of its aligned tokens.

    Both tokenizers read the text behind a space. Tokens between two places
    where both end one form a group; a link is a pair of tokens that share
    bytes. ``n_best`` counts the links whose pair of ids is the most frequent
    one of its second id over all texts (ties included), ``count_sum`` adds up
    the frequencies of all links. ``groups_sha256`` is the hash of the groups,
    written ``a1,a2|b1;a3|b2,b3``. Null and empty texts, and those that the
    tokens don't spell exactly, have zeros and an empty hash.
    """
    whole: Column = F.when(F.length(text) > 0, F.concat(F.lit(" "), F.col(text))).otherwise("")
    cut = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.monotonically_increasing_id().alias("row"),
                      F.regexp_extract_all(whole, F.lit(f"(?s).{{1,{RANGE}}}"), F.lit(0)).alias("ranges"))
    ranges = cut.select("doc_id", "row", F.size("ranges").alias("of"), F.posexplode_outer("ranges").alias("at", "text")) \
        .repartition("row", "at")

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = _aligner(ranks, pieces)
        for batch in _small(batches):
            rows = []
            for of, at, part in zip(batch["of"], batch["at"], batch.pop("text")):
                before, start, after, inside = "", None, "", part or ""
                if of > 1:
                    starts = [m.start() for m in START.finditer(inside)]
                    if starts:
                        before, start, after, inside = inside[:starts[0]], int(at), inside[starts[-1]:], inside[starts[0]:starts[-1]]
                    else:
                        before, inside = inside, ""
                closed = known.close(inside)
                sha = hashlib.sha256(closed[-1].encode()).hexdigest() if closed[1] else ""
                rows.append((before, start, after, *closed[:-1], closed[-1] if of > 1 else None, sha))
            names = ["before", "start", "after", "ok", *SUMS, "pairs", "times", "groups", "sha"]
            yield pd.concat([batch.reset_index(drop=True), pd.DataFrame(rows, columns=names).astype({"start": "Int64"})], axis=1)

    def close(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = _aligner(ranks, pieces)
        for batch in _small(batches):
            found = pd.DataFrame([known.close(t) for t in batch.pop("text")], columns=["ok", *SUMS, "pairs", "times", "groups"])
            yield pd.concat([batch.reset_index(drop=True), found], axis=1)

    found = written(ranges.mapInPandas(read, f"doc_id long, row long, of int, at long, before string, start long, after string, {CLOSED}, sha string"), "ranges")
    short, long = found.where("of < 2"), found.where("of > 1")
    results, contents = short.select("row", "ok", *SUMS, "sha"), short.select("row", "pairs", "times")
    if not long.isEmpty():
        seams = _compose_all(long.select("row", "at", "before", "start", "after")).mapInPandas(close, f"row long, place long, {CLOSED}")
        parts = written(seams.unionByName(long.select("row", (F.col("at") * 2 + 1).alias("place"), *seams.columns[2:])), "parts")
        joined = written(parts.drop("pairs", "times").repartition("row").sortWithinPartitions("row", "place").mapInPandas(
            _digest, "row long, ok boolean, n_a long, n_b long, n_groups long, n_links long, sha string"), "long_texts")
        results = results.unionByName(joined)
        contents = contents.unionByName(parts.select("row", "pairs", "times").join(joined.where("ok").select("row"), "row"))
    links = contents.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("l")).select("row", F.col("l.pairs").alias("pair"), F.col("l.times").alias("times"))
    pairs = _id_pairs(links)
    if pairs.count() <= MOST_SENT:
        pairs = F.broadcast(pairs)
    sums = links.join(pairs, "pair").groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times"))).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum"))
    value = lambda c: F.coalesce(F.when(F.col("ok"), F.col(c)), F.lit(0)).cast("long").alias(c)
    return found.where("at is null or at = 0").select("doc_id", "row").join(results, "row").join(sums, "row", "left").select(
        "doc_id", *map(value, [*SUMS, "n_best", "count_sum"]), F.when(F.col("ok"), F.col("sha")).otherwise("").alias("groups_sha256"))


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Alignment of the byte-level and the piece tokenizer in TOKENIZER_DIR over all documents."""
    tokenizers = os.environ["TOKENIZER_DIR"]
    return align(read_table(spark, folder, "documents"), os.path.join(tokenizers, RANKS_FILE), os.path.join(tokenizers, PIECES_FILE))
