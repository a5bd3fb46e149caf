"""Best-fit packing of documents into sequences by a grouping genetic algorithm.

Documents become token pieces; only those longer than a sequence are cut. The
pieces are dealt into groups, and several islands evolve solutions for each
group: best-fit starts them, and a crossover takes whole well-filled sequences
from one parent, drops the other parent's sequences that hold the same pieces
and fits the displaced pieces in again, by best-fit or into tight new sequences. Between rounds each island's best
solution migrates to the next island of its group.
"""

from __future__ import annotations

import os
import random
import struct
import unicodedata
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.llm.common import read_table, written

SEQUENCE = 2048
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 0
# Pieces that are packed together, islands for each such group, and the search on an island.
GROUP = 8192
ISLANDS = 2
ROUNDS = 2
POPULATION = 3
OFFSPRING = 24
# Words whose ids a task remembers.
WORDS_KEPT = 500_000
# Marks that end the run of letters or digits before them.
MARKS = b".,!?;:#$%&*|)"

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class WordIds(dict):
    """Ids of words as little-endian 32-bit bytes, found once for each word.

    The tokenizer splits at white space and between a letter or digit and the
    marks after it, ignores case and never looks across a split, so a text's ids
    are those of its words in a row. A text that holds the string of a special
    token is read whole, since the tokenizer takes that for the token.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, pre_tokenizers
        super().__init__()
        self.whole, self.tokenizer = Tokenizer.from_file(path), Tokenizer.from_file(path)
        self.special = [t.content for t in self.whole.get_added_tokens_decoder().values()]
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        self.as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)

    def _find(self, word: bytes) -> bytes:
        stem = word.rstrip(MARKS)
        text = stem.decode("utf-8")
        if stem != word and text[-1:].lower()[-1:].isalnum():  # a capital dotted I ends with a mark when lower
            return self[stem] + self[word[len(stem):]]
        if stem == word and text.isalpha():  # one run of letters is one word of the model
            if not text.isascii():
                text = "".join(map(str.lower, unicodedata.normalize("NFC", text)))
            if text.isalpha():
                letters = text if text.isascii() else self.as_bytes.pre_tokenize_str(text)[0][0]
                ids = [t.id for t in self.model.tokenize(letters)]
                return struct.pack(f"<{len(ids)}I", *ids)
        ids = self.tokenizer.encode(word.decode("utf-8"), add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, word: bytes) -> bytes:
        found = self._find(word)
        if len(self) >= WORDS_KEPT:
            self.clear()
        self[word] = found
        return found

    def of(self, text: str | None) -> bytes:
        if text and any(s in text for s in self.special):
            ids = [*self.whole.encode(text, add_special_tokens=False).ids, END_ID]
            return struct.pack(f"<{len(ids)}I", *ids)
        words = (text or "").encode("utf-8").lower().split()  # bytes: ASCII case and white space only
        return b"".join(map(self.__getitem__, words)) + END_ID.to_bytes(4, "little")


def token_pieces(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text: str = "text", size: int = SEQUENCE) -> DataFrame:
    """Pieces of at most ``size`` ids of every document, each ending with id 0; a null text is an empty one."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = WordIds(tokenizer)
        for batch in batches:
            rows = []
            for doc, content in zip(batch["id"], batch["text"]):
                ids = memoryview(words.of(content))
                rows += [(None if pd.isna(doc) else int(doc), k, k * size, len(part) // 4, zlib.crc32(part))
                         for k, at in enumerate(range(0, len(ids), 4 * size)) for part in [ids[at:at + 4 * size]]]
            found = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            yield found.astype({"doc_id": "Int64"})

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text).alias("text")).mapInPandas(cut, PIECES)


class Packing:
    """Sequences of one solution: lists of piece numbers, and the room left in each."""

    def __init__(self, sizes: list[int], room: int):
        self.sizes, self.room, self.bins, self.left = sizes, room, [], []

    def fit(self, pieces: list[int]) -> None:
        """Put each piece, largest first, where it leaves the least room."""
        by_room: dict[int, list[int]] = {}
        mask = 0  # bit r is set when a sequence has exactly r left
        for b, r in enumerate(self.left):
            by_room.setdefault(r, []).append(b)
            mask |= 1 << r
        for p in sorted(pieces, key=self.sizes.__getitem__, reverse=True):
            need = self.sizes[p]
            fits = mask >> need
            if fits:
                r = need + (fits & -fits).bit_length() - 1
                b = by_room[r].pop()
                if not by_room[r]:
                    mask ^= 1 << r
            else:
                b, r = len(self.bins), self.room
                self.bins.append([])
                self.left.append(r)
            self.bins[b].append(p)
            self.left[b] = r = r - need
            by_room.setdefault(r, []).append(b)
            mask |= 1 << r

    def fill(self, pieces: list[int], rng: random.Random) -> None:
        """Open a sequence for the largest piece left and fill it by the one or two that fit best, until none fits; chance decides among equals."""
        by_size: dict[int, list[int]] = {}
        for p in pieces:
            by_size.setdefault(self.sizes[p], []).append(p)
        mask = sum(1 << size for size in by_size)  # bit s is set while a piece of that size is left

        def take(size: int) -> int:
            nonlocal mask
            piece = by_size[size].pop()
            if not by_size[size]:
                mask ^= 1 << size
            return piece

        while mask:
            first = mask.bit_length() - 1
            pieces, left = [take(first)], self.room - first
            while mask & ((1 << (left + 1)) - 1):
                best, most = (), 0
                sizes = [s for s in by_size if by_size[s] and s <= left]
                turn = rng.randrange(len(sizes))
                for size in sizes[turn:] + sizes[:turn]:
                    second = (mask & ((1 << (left - size + 1)) - 1)).bit_length() - 1
                    if second == size and len(by_size[size]) == 1:
                        second = (mask & ((1 << size) - 1)).bit_length() - 1
                    if size + max(second, 0) > most:
                        most, best = size + max(second, 0), (size, second) if second > 0 else (size,)
                        if most == left:
                            break
                pieces += map(take, best)
                left -= most
            self.bins.append(pieces)
            self.left.append(left)

    def score(self) -> tuple[int, int]:
        """Fewer sequences first, then fuller ones (sum of squares of the room left)."""
        return len(self.bins), -sum(r * r for r in self.left)

    def cross(self, other: Packing, rng: random.Random) -> Packing:
        """Child with a random half of ``other``'s well-filled sequences injected whole into this solution."""
        typical = sorted(other.left)[len(other.left) // 2]
        child = Packing(self.sizes, self.room)
        for pieces, r in zip(other.bins, other.left):
            if r <= typical and rng.random() < 0.5:
                child.bins.append(list(pieces))
                child.left.append(r)
        placed = {p for pieces in child.bins for p in pieces}
        displaced = []
        worst = max(self.left)
        for pieces, r in zip(self.bins, self.left):
            if placed.isdisjoint(pieces) and r < worst:
                child.bins.append(list(pieces))
                child.left.append(r)
            else:
                displaced += [p for p in pieces if p not in placed]
        # Displaced pieces take the room that is left, or fill new sequences tightly.
        if rng.random() < 0.5:
            child.fit(displaced)
        else:
            child.fill(displaced, rng)
        return child


def evolve(sizes: list[int], starts: list[list[int]], seed: int, room: int = SEQUENCE) -> list[int]:
    """Best sequence number of each piece; ``starts`` are solutions in the same form that join the first population."""
    rng = random.Random(seed)
    population = []
    for start in starts:
        bins: dict[int, list[int]] = {}
        for p, b in enumerate(start):
            bins.setdefault(b, []).append(p)
        known = Packing(sizes, room)
        known.bins, known.left = list(bins.values()), [room - sum(map(sizes.__getitem__, b)) for b in bins.values()]
        population.append(known)
    least = -(-sum(sizes) // room)
    while len(population) < POPULATION and not any(len(p.bins) == least for p in population):
        new = Packing(sizes, room)
        if population:  # best-fit starts one solution, tight sequences by chance start the others
            new.fill(list(range(len(sizes))), rng)
        else:
            new.fit(list(range(len(sizes))))
        population.append(new)
    population.sort(key=Packing.score)
    for _ in range(OFFSPRING):
        if len(population[0].bins) == least:
            break
        one, two = rng.sample(population, 2)
        population = sorted([*population, one.cross(two, rng)], key=Packing.score)[:POPULATION]
    best = [0] * len(sizes)
    for b, pieces in enumerate(population[0].bins):
        for p in pieces:
            best[p] = b
    return best


def _island(group: pd.DataFrame) -> pd.DataFrame:
    """One round on one island: a row for each piece, with the solutions that came in and the new best."""
    group = group.sort_values("at", ignore_index=True)
    starts = [list(column) for column in zip(*group["bins"])] if len(group["bins"].iat[0]) else []
    seed = int(group["grp"].iat[0]) * 31 + int(group["island"].iat[0]) * 7 + len(starts)
    best = evolve(group["length"].tolist(), starts, seed)
    return group[["grp", "island", "at", "length"]].assign(bin=best, count=max(best) + 1)


def pack(pieces: DataFrame, length: str = "length", size: int = SEQUENCE) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, the piece's place in its sequence, gapless from 0.

    ``length`` is at most ``size`` and at least 1. Full pieces are sequences of
    their own. Columns of ``pieces`` with these names are replaced.
    """
    keep = [c for c in pieces.columns if c.lower() not in ("sequence_id", "offset")]
    items = written(pieces.select(F.struct(*keep).alias("row"), F.col(length).cast("int").alias("length"),
                                  F.monotonically_increasing_id().alias("at")), "pieces")
    short = items.where(F.col("length") < size).select("at", "length")
    groups = max(1, round(short.count() / GROUP))
    dealt = short.withColumn("grp", F.pmod(F.xxhash64("at"), F.lit(groups)).cast("int"))
    state = dealt.withColumn("island", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1)))).withColumn(
        "bins", F.array().cast("array<int>"))
    found = "grp int, island int, at long, length int, bin int, count int"
    for turn in range(ROUNDS):
        best = written(state.groupBy("grp", "island").applyInPandas(_island, found), "islands")
        if turn < ROUNDS - 1:  # each island keeps its best and receives its neighbour's
            guests = best.select("grp", ((F.col("island") + 1) % ISLANDS).alias("island"), "at", F.col("bin").alias("guest"))
            state = best.join(guests, ["grp", "island", "at"]).select(
                "grp", "island", "at", "length", F.array("bin", "guest").alias("bins"))
    winners = best.groupBy("grp").agg(F.min(F.struct("count", "island")).alias("won")).select("grp", F.col("won.island").alias("island"))
    # Numbers of sequences: packed ones are even, full pieces odd.
    packed = best.join(winners, ["grp", "island"]).select("at", (F.col("grp").cast("long") * (1 << 31) + F.col("bin") * 2).alias("sequence_id"))
    placed = items.join(packed, "at", "left").withColumn("sequence_id", F.coalesce("sequence_id", F.col("at") * 2 + 1))
    before = Window.partitionBy("sequence_id").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select("row.*", "sequence_id", F.coalesce(F.sum("length").over(before), F.lit(0)).cast("long").alias("offset"))


def pack_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Documents as packed token pieces; ``tokenizer`` defaults to the word tokenizer in TOKENIZER_DIR."""
    return pack(token_pieces(docs, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)))


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"))
