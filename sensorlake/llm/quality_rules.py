"""Quality rules with the frequency of lines across a host's documents.

A line that more than a small share of a host's distinct documents carry is
template text: menus, notices, footers. Such lines go, and a document that consists
mostly of them goes with them. Two simple rules come first: too few words, or
too many words inside repeated three-word windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from sensorlake.llm.common import WORD, free_name, read_table, set_aside, written

MIN_WORDS = 50
MAX_REPEATED = 0.5
# A line is template text on more than this share of a host's distinct texts, and on more than this many.
TEMPLATE_SHARE = 0.01
TEMPLATE_LEAST = 10
# A document is depleted when less than this share of its words is its own.
OWN_SHARE = 0.5

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\x0c\r"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur twice or more."""
    n = len(words)
    if n < 4:
        return 0
    index = {w: i for i, w in enumerate(words)}
    code = np.fromiter(map(index.__getitem__, words), dtype=np.int64, count=n)
    pair = code[:-2] * n + code[1:-1]
    if n >= 2_000_000:  # three codes would overflow 63 bits
        pair = np.unique(pair, return_inverse=True)[1]
    _, which, count = np.unique(pair * n + code[2:], return_inverse=True, return_counts=True)
    again = count[which] > 1
    covered = np.zeros(n, dtype=bool)
    for shift in range(3):
        covered[shift:n - 2 + shift] |= again
    return int(covered.sum())


def _counts(text: str | None) -> tuple[int, int, int, int, int]:
    if not text:
        return 0, 0, 0, 0, 0
    words = text.encode("utf-8").split()  # bytes split at ASCII white space only
    lines = [x for x in text.split("\n") if x.strip(SPACES)]
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


@F.pandas_udf(StructType([StructField(c, LongType()) for c in COUNTS]))
def text_counts(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """Word, symbol and repetition counts of whole texts; zeros for null."""
    for batch in texts:
        yield pd.DataFrame([_counts(t) for t in batch], columns=COUNTS, dtype="int64")


def _line_hash(line: Column) -> Column:
    """Hash of a line without regard to case, digits and outer white space."""
    return F.xxhash64(F.translate(F.lower(F.trim(line)), "123456789", "000000000"))


def page_lines(docs: DataFrame, host: str = "source", text: str = "text") -> DataFrame:
    """(host, page, lines) for every distinct text of a host, with the hashes of its different lines."""
    hashes = F.array_distinct(F.transform(F.filter(F.split(text, "\n"), lambda x: F.trim(x) != ""), _line_hash))
    pages = docs.where(F.col(text).isNotNull()).select(F.col(host).alias("host"), _page(text).alias("page"), hashes.alias("lines"))
    return written(pages.groupBy("host", "page").agg(F.first("lines").alias("lines")), "lines")


def _page(text: str) -> Column:
    return F.xxhash64(text, F.lit(0))


def template_lines(pages: DataFrame, share: float = TEMPLATE_SHARE, least: int = TEMPLATE_LEAST) -> DataFrame:
    """(of, template): the lines on more than ``share`` of a host's distinct texts and on more than ``least``.

    Copies of a text count once. A null host is a host of its own.
    """
    totals = pages.groupBy(F.col("host").alias("of")).agg(F.count(F.lit(1)).alias("pages"))
    seen = pages.select("host", F.explode("lines").alias("template")).groupBy("host", "template").agg(F.count(F.lit(1)).alias("n"))
    return seen.where(F.col("n") > least).join(totals, F.col("host").eqNullSafe(F.col("of"))) \
        .where(F.col("n") > share * F.col("pages")).select(F.col("host").alias("of"), "template")


def template_of_pages(pages: DataFrame) -> DataFrame:
    """(host, page, template) for every text with template lines, with the hashes of these."""
    lines = pages.select("host", "page", F.explode("lines").alias("line"))
    return lines.join(written(template_lines(pages), "templates"), F.col("host").eqNullSafe(F.col("of")) & (F.col("line") == F.col("template"))) \
        .groupBy("host", "page").agg(F.collect_list("line").alias("template"))


def judge(docs: DataFrame, host: str = "source", text: str = "text") -> DataFrame:
    """Add the counts of ``text_counts``, ``base_failed``, ``kept`` and ``own_text``, the text without template lines.

    Columns of ``docs`` with these names are replaced. A null or empty text
    has no words and fails the word rule.
    """
    template, of, page, counts = (free_name(docs, c) for c in ("template", "host", "page", "counts"))
    # Always merged: the join then behaves alike at every size.
    templates = written(template_of_pages(page_lines(docs, host, text)), "page_templates").withColumnsRenamed(
        {"template": template, "host": of, "page": page}).hint("merge")
    own = F.filter(F.split(text, "\n"), lambda x: ~F.array_contains(F.col(template), _line_hash(x)))
    judged = docs.join(templates, F.col(host).eqNullSafe(F.col(of)) & (_page(text) == F.col(page)), "left") \
        .withColumn(counts, text_counts(text)) \
        .withColumn("own_text", F.when(F.col(template).isNull(), F.col(text)).otherwise(F.array_join(own, "\n")))
    n, repeated = F.col(f"{counts}.n_words"), F.col(f"{counts}.n_repeat_words")
    failed = (n < MIN_WORDS) | (100 * repeated > int(100 * MAX_REPEATED) * n)
    own_words = F.when(F.length("own_text") == F.length(text), n).otherwise(F.regexp_count("own_text", F.lit(WORD)))
    judged = judged.withColumns({c: F.col(f"{counts}.{c}") for c in COUNTS}
                                | {"base_failed": failed, "kept": ~failed & (own_words >= OWN_SHARE * n)})
    return judged.drop(template, of, page, counts)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document."""
    return judge(read_table(spark, folder, "documents").select("doc_id", "text", "source")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, without their template lines; ``n_chars`` follows the text."""
    docs, now = set_aside(docs, *COUNTS, "base_failed", "kept", "own_text")
    kept = judge(docs).where("kept")
    return kept.select(*[F.col("own_text").alias("text") if c == "text" else F.length("own_text").cast("long").alias(c)
                         if c == "n_chars" else F.col(n).alias(c) for c, n in now.items()])
