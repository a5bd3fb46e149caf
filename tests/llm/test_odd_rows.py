"""Odd rows for every training-data operator: nulls, empty and very long texts, ties, repeats, clashing columns, empty tables."""

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sensorlake.llm import linededup, mixing, neardup, neighbours, packing, quality_rules, secrets, sharding, surrogates, warc
from sensorlake.session import job_dir

PROSE = "\n".join(" ".join(f"term{i * 12 + k}" for k in range(12)) for i in range(20))
VERY_LONG = " ".join(f"w{i}" for i in range(30_000))
ROWS = [(1, PROSE, "a"), (1, PROSE, "a"), (2, PROSE + " end", None), (3, None, "a"), (4, "", None), (5, " \n \n\n ", "b"),
        (6, VERY_LONG, "b"), (None, "one two three", "b"), (None, None, None)]
# Names that the operators use themselves.
CLASHING = ("a b id row key nth plan tilt cuts documents target source_size copies words kept own_text n_words base_failed template host "
            "counts removed_lines covered lines shard slot grown_shard replaced new value sequence_id offset at").split()


@pytest.fixture(scope="module")
def docs(spark):
    rows = spark.createDataFrame(ROWS, "doc_id long, text string, source string").withColumn("n_chars", F.length("text").cast("long"))
    return rows.withColumns({c: F.lit(7) for c in CLASHING}).checkpoint()


@pytest.mark.parametrize("stage", [quality_rules.keep_good, linededup.keep_first_lines, neardup.keep_one, mixing.mix_documents])
def test_stages_keep_the_columns_of_documents(docs, stage):
    out = stage(docs)
    assert out.columns == docs.columns
    rows = out.collect()
    assert rows and all(r[c] == 7 for r in rows for c in CLASHING)
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in rows)
    assert VERY_LONG in {r.text for r in rows}
    assert stage(docs.limit(0)).collect() == []


def test_shards_of_null_and_repeated_keys(docs):
    rows = sharding.assign_shards(docs, "doc_id", 8).collect()
    assert len(rows) == len(ROWS) and len({r.shard for r in rows if r.doc_id is None}) == 1
    assert len({(r.shard, r.slot) for r in rows}) == len(ROWS)
    assert sharding.assign_shards(docs.limit(0), "doc_id", 8).collect() == []


def test_packed_ids_are_those_of_the_tokenizer(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    want = []
    for doc, text, _ in ROWS:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], dtype="<u4")
        want += [(doc, k, at, len(ids[at:at + 2048]), zlib.crc32(ids[at:at + 2048].tobytes())) for k, at in enumerate(range(0, len(ids), 2048))]
    rows = packing.pack_documents(docs, path).collect()
    order = lambda r: [(x is None, x or 0) for x in r]
    assert sorted((tuple(r)[:5] for r in rows), key=order) == sorted(want, key=order)
    assert packing.pack_documents(docs.limit(0), path).collect() == []


def test_neighbours_match_brute_force(spark):
    vectors = np.random.default_rng(3).normal(size=(600, 16))
    vectors[500:] = vectors[7]  # a hundred copies: ties go to smaller ids
    index = neighbours.build_index(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "i long, v array<double>"), "i", "v")
    found = {}
    for r in neighbours.search(index, index.where("id % 10 = 0"), 5).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.id)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    right = 0
    for q, ids in found.items():
        score = np.round(unit @ unit[q], 12)
        score[q] = -2
        right += len(set(ids) & set(np.lexsort((np.arange(600), -score))[:5].tolist()))
    assert len(found) == 60 and right >= 0.9 * 300
    assert found[510] == [7, 500, 501, 502, 503]
    empty = neighbours.build_index(spark.createDataFrame([], "i long, v array<float>"), "i", "v")
    assert neighbours.search(empty, empty, 5).collect() == []


def test_surrogates_keep_people_apart(spark, docs):
    # The people and addresses are made up for the test.
    people = spark.range(3000).select(F.col("id").alias("doc_id"), F.format_string("Ask user%d@mail.example.org or Anna Ber%s.", "id", F.translate(
        F.col("id").cast("string"), "0123456789", "abcdefghij")).alias("text"))
    texts = [r.text for r in surrogates.replace_personal_data(people, "key").collect()]
    mails, names = ({t.split(" ")[1] for t in texts}, {t.split(" or ")[1] for t in texts})
    assert len(mails) == len(names) == 3000 and not any(m.startswith("user1@mail") for m in mails)
    same = surrogates.replace_personal_data(docs, "key").collect()
    assert sorted(str(r.text) for r in same) == sorted(str(t) for _, t, _ in ROWS) and all(r.new == 7 and r.replaced == 0 for r in same)
    assert surrogates.replace_personal_data(docs.limit(0), "key").collect() == []


def test_secret_scan_without_or_with_one_label(spark, docs):
    # The key is made up for the test.
    found = secrets.findings(spark.createDataFrame([(1, "token = 0f1e2d3c4b5a69788796"), (2, None), (3, "")], "doc_id long, text string"))
    assert [(r.id, r.value) for r in found.collect()] == [(1, "0f1e2d3c4b5a69788796")]
    labelled = found.withColumn("label", F.lit(0))
    assert [r.is_secret for r in secrets.judge(found, labelled.limit(0)).collect()] == [True]
    assert [r.is_secret for r in secrets.judge(found, labelled).collect()] == [False]
    assert secrets.scan(docs, labelled).collect() == []


def test_archives_of_odd_pages(spark):
    rows = [(5, "u", "same"), (5, "u", "same"), (7, "http://h/a b\n", "same"), (None, None, "same"), (8, "u", ""), (9, "u", None), (10, "u", VERY_LONG)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("size", F.lit(7))
    back = warc.read_archives(warc.write_archives(pages, job_dir(spark, "warc"))).collect()
    found = sorted((r.page_id or 0, r.record_type, r.refers_to, r.payload_bytes) for r in back)
    assert found == [(0, "revisit", 5, 4), (5, "response", None, 4), (5, "response", None, 4), (7, "revisit", 5, 4), (8, "response", None, 0),
                     (9, "revisit", 8, 0), (10, "response", None, len(VERY_LONG))]
    large = warc.read_archives(warc.write_archives(pages, job_dir(spark, "warc"), least=5)).collect()
    assert {r.record_type for r in large} == {"response"}
    assert warc.read_archives(warc.write_archives(pages.limit(0), job_dir(spark, "warc"))).collect() == []


def test_mix_takes_a_document_that_exceeds_the_target_if_nearer(spark):
    rows = spark.createDataFrame([("a", 100, 1), ("b", 10_000, 2), ("b", 3, 3)], "source string, size long, row long")
    taken = {r.row: (r.copies, r.target) for r in mixing.copies(rows).collect()}
    assert taken[1] == (3, 300.0) and taken[2] == (1, 9803.0)
