"""Removal of repeated passages by overlapping windows of three lines.

Lines of more than twelve words are first broken into units, at sentence ends
where possible, so that a long passage on a single line fills windows too.
Every three consecutive units with text form a window. Of windows with the
same units anywhere in the corpus, the first stays; the units that later ones
cover are removed, overlapping windows merged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.common import free_name, read_table, row_key, set_aside, written

WINDOW = 3


# Words of a unit at most; a longer run of characters counts as a word for every 20.
UNIT_WORDS = 12
PIECE = r"\S{1,20}+\s*+"
SHORT = rf"^\s*+(?:{PIECE}){{0,{UNIT_WORDS}}}+$"
# From four words on, a unit ends with the first sentence.
UNIT = rf"\s*+(?:{PIECE}){{4,{UNIT_WORDS}}}?(?<=[.!?…][\"')\]]?\s{{1,2}})|\s*+(?:{PIECE}){{1,{UNIT_WORDS}}}+"


def _units(text: Column) -> Column:
    """Array of (line number, unit); the units of a line, joined, are the line."""
    return F.flatten(F.transform(F.split(text, "\n"), lambda x, i: F.transform(
        F.when(x.rlike(SHORT), F.array(x)).otherwise(F.regexp_extract_all(x, F.lit(UNIT), F.lit(0))),
        lambda u: F.struct(i.alias("line"), u.alias("unit")))))


def _windows(text: Column) -> Column:
    """Array of the windows: ``k``, which unit with text begins it, its places ``start`` and ``end``, and its hash ``h``."""
    units = F.filter(F.transform(_units(text), lambda u, i: F.struct(i.alias("at"), F.trim(u["unit"]).alias("unit"))), lambda s: s["unit"] != "")
    hashed = F.transform(units, lambda s: F.struct(s["at"].alias("at"), F.xxhash64(s["unit"]).alias("h")))
    # The array is bound to a name of the lambda, so that the text is split once and not for every window.
    return F.flatten(F.transform(F.array(hashed), lambda l: F.transform(
        F.slice(l, 1, F.greatest(F.size(l) - (WINDOW - 1), F.lit(0))), lambda u, k: F.struct(
            k.alias("k"), u["at"].alias("start"), F.get(l, k + (WINDOW - 1))["at"].alias("end"),
            F.xxhash64(*[F.get(l, k + i)["h"] for i in range(WINDOW)]).alias("h")))))


def repeated_windows(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Per text with later occurrences: its key ``row``, ``covered``, the places of the units to remove, and ``emptied``.

    Order is by id (null last), then text, then place. Rows equal in id and
    text are one document. Texts of fewer than three units have no window.
    ``emptied`` says that no unit with text is left.
    """
    lines = written(docs.select(F.col(id_col).alias("id"), row_key(F.col(id_col), F.col(text)).alias("row"),
                                _windows(F.col(text)).alias("w")), "windows")
    # Hashes alone find what repeats; only those windows are then placed, so that most of the corpus travels as eight bytes a window.
    # Both sides of a join come straight from a shuffle, so that Spark can split the windows of a very common passage.
    repeated = written(lines.select(F.explode("w.h").alias("h")).groupBy("h").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("h"), "repeated_hashes")
    windows = lines.select("id", "row", F.size("w").alias("n"), F.explode("w").alias("w"))
    place = F.struct(F.col("id").isNull().alias("none"), F.col("id"), F.col("row"), F.col("w.start").alias("start"))
    windows = written(windows.select("w.h", "row", "n", "w.k", "w.end", place.alias("place")).join(repeated, "h"), "repeated")
    first = written(windows.groupBy("h").agg(F.min("place").alias("first")), "first_windows")
    later = windows.join(first, "h").where(F.col("place") != F.col("first"))
    union = lambda low, high: F.array_distinct(F.flatten(F.collect_list(F.sequence(low, high))))
    found = later.groupBy("row").agg(union(F.col("place.start"), F.col("end")).alias("covered"), F.first("n").alias("n"),
                                     F.size(union(F.col("k"), F.col("k") + (WINDOW - 1))).alias("gone"))
    return found.select("row", "covered", (F.col("gone") == F.col("n") + (WINDOW - 1)).alias("emptied"))


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text: str = "text", keep_emptied: bool = True) -> DataFrame:
    """``docs`` with the later occurrences removed from ``text``, and ``removed_lines``, the number of lines that lost text.

    What is left of a line stays a line. A text of which nothing is left becomes empty, or goes if ``keep_emptied`` is
    false; null stays null. A column ``removed_lines`` that ``docs`` has already is replaced.
    """
    row, covered, emptied, units, left = (free_name(docs, c) for c in ("row", "covered", "emptied", "units", "left"))
    found = repeated_windows(docs, id_col, text).withColumnsRenamed({"row": row + "_", "covered": covered, "emptied": emptied})
    # The key's two halves are joined on one by one, so that they serve as plain join keys.
    key = row_key(F.col(id_col), F.col(text))
    joined = docs.withColumn(row, key).join(
        found, (F.col(row)["a"] == F.col(row + "_")["a"]) & (F.col(row)["b"] == F.col(row + "_")["b"]), "left")
    if not keep_emptied:
        # Decided before texts are rebuilt: the planner moves a condition on the new text below, where it is computed again.
        joined = joined.where(~F.coalesce(F.col(emptied), F.lit(False)))
    changed = F.col(covered).isNotNull()
    joined = joined.withColumn(units, F.when(changed, _units(F.col(text))))
    places = F.array_except(F.sequence(F.lit(0), F.size(units) - 1), F.col(covered))
    joined = joined.withColumn(left, F.when(changed, F.transform(places, lambda i: F.get(F.col(units), i))))
    # A unit on another line than the one before it starts a new line.
    start = lambda u, i: F.when((i > 0) & (u["line"] != F.get(F.col(left), i - 1)["line"]), "\n").otherwise("")
    kept = F.array_join(F.transform(left, lambda u, i: F.concat(start(u, i), u["unit"])), "")
    gone = F.size(F.array_distinct(F.transform(covered, lambda i: F.get(F.col(units), i)["line"])))
    return joined.withColumns({text: F.when(changed, kept).otherwise(F.col(text)),
                               "removed_lines": F.when(changed, gone).otherwise(0).cast("long")}).drop(row, row + "_", covered, emptied, units, left)


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without repeated passages, and the number of lines removed."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "text", "removed_lines")


def keep_first_lines(docs: DataFrame) -> DataFrame:
    """Documents after the removal; those of which nothing is left go, and ``n_chars`` follows the text."""
    docs, now = set_aside(docs, "removed_lines")
    left = drop_repeated_lines(docs, keep_emptied=False)
    return left.select(*[F.length("text").cast("long").alias(c) if c == "n_chars" else F.col(n).alias(c) for c, n in now.items()])
