"""Training-data operators on small made-up rows: nulls, empty and repeated texts, clashing columns, empty tables."""

import base64
import hashlib
import os
import random
import re
import struct

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sensorlake.llm import linededup, mixing, neardup, neighbours, packing, quality_rules, secrets, sharding, surrogates, warc
from sensorlake.session import job_dir

WORDS = [f"word{i}" for i in range(400)]
LONG = "\n".join(" ".join(WORDS[i:i + 10]) for i in range(0, 400, 10))
NEAR = LONG.replace("word200", "other")
ROWS = [(1, LONG, "a"), (2, LONG, "a"), (3, NEAR, "b"), (4, None, None), (5, "", "b"), (6, "x y", "b"), (6, "x y", "b"), (None, "a b c", "c")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, "doc_id long, text string, source string").withColumns(
        {c: F.lit(1) for c in ("row", "shard", "copies", "kept", "template")})


def test_shards_move_only_to_the_new_one(spark):
    ids = spark.range(2000).withColumnRenamed("id", "doc_id")
    rows = sharding.assign_shards(ids, "doc_id", 8).collect()
    assert all(r.grown_shard in (r.shard, 8) for r in rows) and {r.shard for r in rows} == set(range(8))
    for s in range(8):
        slots = sorted(r.slot for r in rows if r.shard == s)
        assert slots == list(range(len(slots)))


def test_quality_counts_and_verdict(docs):
    rows = quality_rules.judge(docs).collect()
    assert len(rows) == len(ROWS)
    one = next(r for r in rows if r.doc_id == 1)
    assert (one.n_words, one.n_repeat_words, one.base_failed, one.kept) == (400, 0, False, True)
    assert quality_rules.repeated_words(b"a b c d a b c".split()) == 6
    assert quality_rules.judge(docs.limit(0)).count() == 0


def test_later_line_windows_go(docs):
    rows = {r.doc_id: r for r in linededup.drop_repeated_lines(docs).collect()}
    assert rows[1].text == LONG and rows[2].text == "" and rows[4].text is None
    assert rows[3].text == NEAR.split("\n")[20]


def test_near_duplicates_share_a_class(docs):
    rows = [(r.id, r.class_id, r.links) for r in neardup.near_duplicates(docs).collect()]
    assert {(1, 1, 2), (2, 1, 2), (3, 1, 2), (4, 4, 0), (5, 5, 0), (6, 6, 1)} <= set(rows)
    assert neardup.keep_one(docs).count() == 5


def test_mix_meets_targets(spark):
    sizes = spark.range(3000).select(F.col("id").alias("row"), (F.col("id") % 50 + 1).alias("size"),
                                     F.get(F.array(F.lit("a"), F.lit("b"), F.lit(None)), (F.col("id") % 3).cast("int")).alias("source"))
    rows = mixing.copies(sizes).groupBy("source").agg(F.first("target"), F.sum(F.col("copies") * F.col("size"))).collect()
    assert len(rows) == 3 and all(r[2] == pytest.approx(r[1], rel=0.01) for r in rows)


def test_packing_is_gapless(spark):
    pieces = spark.range(500).select("id", (F.col("id") * 37 % 2048 + 1).alias("length"))
    rows = packing.pack(pieces).orderBy("sequence_id", "offset").collect()
    end = {}
    for r in rows:
        assert r.offset == end.get(r.sequence_id, 0)
        end[r.sequence_id] = r.offset + r.length
    assert len(rows) == 500 and max(end.values()) <= 2048


def test_neighbours_skip_unusable_vectors(spark):
    rows = [(i, [float(i), 1.0]) for i in range(20)] + [(20, None), (21, [0.0, 0.0]), (22, [float("nan"), 1.0])]
    index = neighbours.build_index(spark.createDataFrame(rows, "id long, v array<double>"), "id", "v")
    found = neighbours.search(index, index.where("id = 10"), 2).orderBy("rank").collect()
    assert index.count() == 20 and [r.id for r in found] == [11, 9]


def test_archives_round_trip(spark):
    rows = [(1, "http://h/1", "same"), (2, None, "same"), (3, "http://h/3", None), (4, "u", "é" * 5000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    back = {r.page_id: r for r in warc.read_archives(warc.write_archives(pages, job_dir(spark, "warc"))).collect()}
    assert (back[2].record_type, back[2].refers_to, back[1].record_type) == ("revisit", 1, "response")
    for page, _, html in rows:
        raw = (html or "").encode()
        assert (back[page].payload_bytes, back[page].payload_digest) == (len(raw), base64.b32encode(hashlib.sha1(raw).digest()).decode())


def test_surrogates_are_consistent(spark):
    # The people, addresses and numbers are made up for the test.
    text = "Write to Anna Berger, ab.1@mail.example.org or 10.1.2.3."
    rows = spark.createDataFrame([(1, text), (2, text), (3, "Nothing here."), (4, None)], "doc_id long, text string")
    out = {r.doc_id: r for r in surrogates.replace_personal_data(rows, "key").collect()}
    assert out[1].text == out[2].text and out[1].replaced == 3 and out[3].text == "Nothing here." and out[4].text is None
    assert not any(x in out[1].text for x in ("Berger", "ab.1@", "10.1.2.3"))


def test_secret_scan_removes_false_findings(spark):
    # The keys are made up for the test.
    keys = spark.range(200).select("id", F.md5(F.col("id").cast("string")).alias("k"))
    rows = keys.select(F.col("id").alias("doc_id"), F.when(F.col("id") % 2 == 0, F.concat(F.lit("token = "), "k"))
                       .otherwise(F.concat(F.lit("see file/sample/test/page_"), "id")).alias("text"))
    found = secrets.findings(rows).withColumn("label", (F.col("id") % 2 == 0).cast("int"))
    judged = secrets.judge(found.where("id >= 100"), found.where("id < 100")).collect()
    assert judged and all(r.is_secret == (r.id % 2 == 0) for r in judged)


def test_assigned_values_are_findings(spark):
    # The passwords and keys are made up for the test.
    texts = ["password=hunter2, then", "secret: p@ss!w0rd#", '{"api_key": "a b", "n": 1}', "SECRET_KEY_BASE='abcdefghijklmnopqrst'",
             "?token=abc&lang=de", 'token = "" and x = 5']
    found = secrets.findings(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("id").collect()
    assert [(r.id, r.value) for r in found] == [(0, "hunter2"), (1, "p@ss!w0rd#"), (2, "a b"), (3, "abcdefghijklmnopqrst"), (4, "abc")]


def test_repeated_findings_leave_room_for_rare_ones(spark, monkeypatch):
    # The keys are made up for the test.
    monkeypatch.setattr(secrets, "MOST_LABELLED", 20)
    row = lambda value, label: (value, "token = " if label else "see ", "", label)
    often = [row("file/sample/test/page_1", 0)] * 300 + [row(f"file/sample/page_{i}", 0) for i in range(300)]
    labelled = spark.createDataFrame(often + [row(f"0f1e2d3c4b5a6978{i}", 1) for i in range(10)], "value string, before string, after string, label int")
    found = labelled.where("label = 1").drop("label")
    assert [r.is_secret for r in secrets.judge(found, labelled).collect()] == [True] * 10


def test_long_passages_on_one_line_go(spark):
    passage = " ".join(f"word{i}" + "." * (i % 9 == 8) for i in range(54))
    rows = [(1, f"First one.\n{passage}"), (2, passage), (3, f"Some other words stand here.  {passage} Own end.\nLast  line"), (4, "First one.\nLast  line")]
    out = {r.doc_id: r for r in linededup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [out[i].text for i in (1, 2, 4)] == [rows[0][1], "", rows[3][1]]
    assert (out[3].text, out[3].removed_lines) == ("Some other words stand here.  Own end.\nLast  line", 1)


def test_notices_on_few_documents_go_and_clean_documents_stay(spark):
    letters = str.maketrans("0123456789", "abcdefghij")  # lines that differ in digits alone count as equal
    own = lambda i, n: " ".join(f"own{i}x{k}" for k in range(n)).translate(letters)
    notice = " ".join(f"notice{k}" for k in range(60)).translate(letters)
    rows = [(i, f"{notice}\n{own(i, 20)}" if i < 20 else f"Read more\n{own(i, 60)}" if i < 60 else own(i, 60), "a") for i in range(400)]
    out = {r.doc_id: r for r in quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert [i for i in range(400) if not out[i].kept] == list(range(20))
    assert out[5].own_text == own(5, 20) and out[30].own_text == own(30, 60)


def test_names_and_phone_numbers_of_many_forms_are_replaced(spark):
    # The people and numbers are made up for the test.
    private = ["John Smith", "Mary Jones", "Anna Maria Schmidt", "Anna McDonald", "Hans-Peter Müller-Lang", "Vincent van der Berg", "John F. O'Hara",
               "555-123-4567", "020 7946 0958", "01 23 45 67 89"]
    rows = [(i, f"Call {p}, please.") for i, p in enumerate(private)] + [(20, "Ask Dr. Okonkwo or Mrs Xiu Lee."), (21, "On 2024-01-15 we sold 100 200 300 of The Best.")]
    out = {r.doc_id: r for r in surrogates.replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()}
    for i, p in enumerate(private):
        assert out[i].replaced == 1 and out[i].text.startswith("Call ") and out[i].text.endswith(", please.")
        assert not set(p.split()) & set(out[i].text[5:-9].split()) or p[0].isdigit() and p not in out[i].text
    assert out[20].replaced == 2 and not any(n in out[20].text for n in ("Okonkwo", "Xiu", "Lee")) and out[21].text == rows[-1][1]


def test_long_texts_with_thousands_of_repeated_lines(spark):
    lines = "\n".join(f"This is line {i} of a long text that was made up." for i in range(4000))
    rows = [(1, lines), (2, lines), (3, f"{lines}\nOwn words stand here."), (4, "\n\n"), (5, f"  \n{lines}\n ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_chars", F.length("text").cast("long"))
    out = {r.doc_id: r for r in linededup.keep_first_lines(docs).collect()}
    assert {i: r.text for i, r in out.items()} == {1: lines, 3: "Own words stand here.", 4: "\n\n"}
    assert all(r.n_chars == len(r.text) for r in out.values())


def test_mentions_of_a_person_share_the_family_name(spark):
    # The people are made up for the test.
    rows = [(1, "Anna Berger met Peter Hall. Mrs Berger thanked Dr. Hall and Laura Berger."), (2, "Anna Berger left.")]
    out = {r.doc_id: r.text for r in surrogates.replace_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()}
    anna, berger, peter, hall, again, dr, laura, third = re.fullmatch(
        r"(.+) (\S+) met (.+) (\S+)\. Mrs (\S+) thanked Dr\. (\S+) and (.+) (\S+)\.", out[1]).groups()
    assert berger == again == third and hall == dr and berger != hall and anna != laura
    assert out[2] == f"{anna} {berger} left." and not {"Anna Berger", "Berger", "Hall"} & {f"{anna} {berger}", berger, hall}


def test_one_vector_of_another_length_does_not_empty_the_index(spark):
    rows = [(i, [float(i % 7), 1.0, float(i), 2.0]) for i in range(40)] + [(100 + i, [float(i), 1.0, 1.0]) for i in range(5)]
    assert neighbours.build_index(spark.createDataFrame(rows, "id long, v array<double>"), "id", "v").count() == 40


def test_packing_search_comes_near_a_known_optimum():
    chance = random.Random(1)
    pieces = []
    for _ in range(200):  # three pieces that fill a sequence each
        a = chance.randint(780, 1000)
        b = chance.randint(512, 2048 - a - 256)
        pieces += [a, b, 2048 - a - b]
    best_fit = packing.Packing(pieces, 2048)
    best_fit.fit(list(range(600)))
    found = packing.evolve(pieces, [], 1)
    loads = [0] * (max(found) + 1)
    for piece, at in zip(pieces, found):
        loads[at] += piece
    assert max(loads) <= 2048 and len(loads) <= 203 < len(best_fit.bins)
    crossed = packing.evolve(pieces, [found, packing.evolve(pieces, [], 2)], 3)
    assert max(crossed) <= max(found)


def test_mix_does_not_depend_on_partitions(spark):
    sizes = spark.range(4000).select(F.col("id").alias("row"), (F.col("id") * 7 % 90 + 1).alias("size"), (F.col("id") % 5).cast("string").alias("source"))
    one, two = (sorted((r.row, r.copies) for r in mixing.copies(sizes.repartition(n)).collect()) for n in (3, 7))
    assert one == two


def test_ids_equal_those_of_the_tokenizer():
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    words, plain = packing.WordIds(path), Tokenizer.from_file(path)
    for text in ("Some Words, here. It's 12.5%", "a <|endoftext|> b<|startoftext|>", "<|ENDOFTEXT|> x", "", "Größe  ÉTÉ\tİ."):
        ids = [*plain.encode(text, add_special_tokens=False).ids, packing.END_ID]
        assert words.of(text) == struct.pack(f"<{len(ids)}I", *ids)
