"""Licence scan against a plain search for the phrases, and on whole notices."""

import os
import re

from pyspark.sql import functions as F

from sensorlake.llm import license_scan


def mentions(text):
    """Number of words, start and label of every mention, by a walk over the words."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    phrases = [(phrase.split(), label) for phrase, label in license_scan.MENTIONS]
    return len(words), sorted((i, label) for i in range(len(words)) for phrase, label in phrases if words[i:i + len(phrase)] == phrase)


def test_mentions_equal_a_plain_search(spark, small):
    odd = [(-1, None), (-2, ""), (-3, "MIT\nlicense, mit-LICENSE; mit license_x"), (-4, "KMIT license mit licenſe"), (-5, "general public license " * 3000)]
    docs = spark.read.parquet(os.path.join(small, "documents.parquet")).select("doc_id", "text").union(spark.createDataFrame(odd, "doc_id long, text string"))
    found = {r.doc_id: r for r in license_scan.scan_licences(docs.withColumns({"row": F.lit(1), "label": F.lit("x")})).collect()}
    texts = docs.collect()
    assert len(found) == len(texts)
    for doc, text in texts:
        words, places = mentions(text)
        r = found[doc]
        starts = [i for i, _ in places] or [None]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (words, len(places), starts[0], starts[-1])
        assert r.base_labels == ",".join(sorted({label for _, label in places})) and set(r.base_labels.split(",")) <= {"", *r.labels.split(",")}
        assert 0 <= r.score <= 1


def test_whole_notices_are_found_and_scattered_words_are_not(spark):
    notices = [(i, f"Some words first.\n{text}.\nAnd more.") for i, (_, text, _) in enumerate(license_scan.NOTICES)]
    scattered = [(100, "The license of the apache tribe is public; version two was released to the general public."), (101, "Plain words only.")]
    rows = license_scan.scan_licences(spark.createDataFrame([*notices, *scattered], "doc_id long, text string")).collect()
    found = {r.doc_id: r for r in rows}
    for i, (label, _, _) in enumerate(license_scan.NOTICES):
        assert set(found[i].labels.split(",")) - {"mit", "apache", "gpl"} <= {label} and label in found[i].labels.split(",")
        assert found[i].score > 0.99
    assert (found[100].labels, found[101].labels, found[101].score) == ("", "", 0)
    assert license_scan.scan_licences(spark.createDataFrame([], "doc_id long, text string")).count() == 0
