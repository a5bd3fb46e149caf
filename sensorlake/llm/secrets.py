"""Scan for secrets, with a random forest that removes false findings.

Every run of at least 16 key-like characters with a digit is a finding, and so
is every value assigned to a name such as password or api_key. A forest trained on labelled findings then judges each by its length, changes
between letters and digits, share of dictionary words, likeness to a path and
neighbouring words.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.common import written

NEIGHBOURS = 32
# Different labelled findings used for training at most, for each label: those with the smallest hashes.
MOST_LABELLED = 20_000
TREES, DEPTH, SEED = 30, 6, 7

# Words that occur in identifiers, file names and placeholders.
DICTIONARY = ("account address admin backup build cache change client cluster config content count data date default demo device "
              "document example file host image index input item label license list local main message model module name node "
              "number object order output package page path place product project public record release report request result "
              "sample sensor server service session source station status string system table temp test text time type update "
              "upload user value version").split()
HINTS = "api|auth|credential|key|passwd|password|pwd|secret|token"
KEY = r"(?<![\p{L}\p{N}_+/-])(?=[A-Za-z_+/-]*\d)[A-Za-z0-9_+/-]{16,}+={0,2}(?![\p{L}\p{N}])"
# What stands between a hint and its value. The first, cheap look back spares most places the second.
ASSIGNED = r"(?<=[=:>][ \t]{0,8}[\"']?)(?<=(?i:" + HINTS + r")[\w.-]{0,24}[\"'\]]{0,2}[ \t]{0,8}(?:[=:]|[=:]=|=>)[ \t]{0,8}[\"']?)"
# A value in quotes goes to the closing one, any other to white space, without the punctuation before it.
QUOTED = "|".join(rf"(?<={q})[^{q}\\\n]*+(?:\\.[^{q}\\\n]*+)*+(?<!{q})(?={q})" for q in "\"'")
PLAIN = r"(?![=>\"'])[^\s\"'](?:(?!&\w+=|</|[.,;)\]}\"']*+(?:\s|$))\S)*+"
CANDIDATE = f"{ASSIGNED}(?:{QUOTED}|{PLAIN})|{KEY}"
FEATURES = ["length", "changes", "digits", "capitals", "hexadecimal", "dictionary", "path", "hint", "assigned", "quoted"]


def findings(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, nth, value, before, after) for every candidate of every text, with the characters around it."""
    parts = docs.select(F.col(id_col).alias("id"), F.split(text, CANDIDATE, -1).alias("gaps"),
                        F.regexp_extract_all(text, F.lit(CANDIDATE), 0).alias("values")).where(F.size("values") > 0)
    around = F.arrays_zip(F.col("values").alias("value"), F.transform("gaps", lambda g: F.right(g, F.lit(NEIGHBOURS))).alias("before"),
                          F.slice(F.transform("gaps", lambda g: F.left(g, F.lit(NEIGHBOURS))), F.lit(2), F.size("values")).alias("after"))
    return parts.select("id", F.posexplode(around).alias("nth", "f")).select("id", "nth", "f.*").where("value is not null")


def _features(value: Column, before: Column, after: Column) -> dict[str, Column]:
    share = lambda pattern: F.regexp_count(value, F.lit(pattern)) / F.length(value)
    words = F.regexp_replace(F.lower(value), "|".join(DICTIONARY), "")
    found = {
        "length": F.length(value), "changes": share(r"(?<=[A-Za-z])(?=\d)|(?<=\d)(?=[A-Za-z])|(?<=[a-z])(?=[A-Z])"),
        "digits": share(r"\d"), "capitals": share("[A-Z]"), "hexadecimal": share("[0-9A-Fa-f]"),
        "dictionary": 1 - F.length(words) / F.length(value), "path": F.regexp_count(F.concat(value, F.left(after, F.lit(5))), F.lit(r"/|\.\w")),
        "hint": F.lower(before).rlike(f"({HINTS})(\\W*|[\\w.-]*\\W*[=:]\\W*)$"), "assigned": before.rlike(r"[=:]\s*[\"']?$"), "quoted": before.rlike("[\"']$"),
    }
    return {name: column.cast("double") for name, column in found.items()}


def judge(found: DataFrame, labelled: DataFrame) -> DataFrame:
    """``found`` with ``score``, the forest's probability that a finding is a secret, and ``is_secret``.

    ``labelled`` has the columns value, before, after and label (1 for a
    secret, 0 for a false finding). If its labels are all equal, every finding
    gets that label; without any, every finding counts as a secret.
    """
    known = written(labelled.where("value is not null and label in (0, 1)").select("value", "before", "after", "label").distinct(), "labelled")
    no, yes = (known.where(F.col("label") == n).orderBy(F.xxhash64("value", "before", "after")).limit(MOST_LABELLED) for n in (0, 1))
    known = no.union(yes)
    columns = [F.coalesce(c, F.lit("")) for c in ("value", "before", "after")]
    low, high = known.agg(F.min("label"), F.max("label")).first()
    if low == high:
        return found.withColumns({"score": F.lit(1.0 if low is None else float(low)), "is_secret": F.lit(low is None or low == 1)})
    vector = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=SEED).fit(
        vector.transform(known.select(*[c.alias(n) for n, c in _features(*columns).items()], F.col("label").cast("double").alias("label"))))
    judged = forest.transform(vector.transform(found.select(F.struct(*found.columns).alias("finding"), *[
        c.alias(n) for n, c in _features(*columns).items()])))
    score = F.get(vector_to_array("probability"), F.lit(1))
    return judged.select("finding.*", score.alias("score"), (score >= 0.5).alias("is_secret"))


def scan(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Findings of all documents: (doc_id, nth, length, fingerprint, score, is_secret); the value itself isn't repeated."""
    return judge(findings(docs), labelled).select(
        F.col("id").alias("doc_id"), "nth", F.length("value").alias("length"), F.sha2("value", 256).alias("fingerprint"), "score", "is_secret")
