"""Token alignment against a plain computation over whole texts."""

import hashlib
import os
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from sensorlake.llm import token_alignment

# Made-up texts: plain, repeated, many languages, odd white space, marks of special tokens, and none at all.
TEXTS = ["The cat sat on the mat. The cat sat.", "The cat sat on the mat. The cat sat.", "Über  Größen\n\nund\tMaße \n  x y", "", None, " ", "\n",
         "a ▁ b", "<|endoftext|> is text </s> <0x41>", "日本語の文章 と 漢字🙂🙂", "x" * 300, "été l'été 's it's", "trailing \n", "\x1c odd \x85 spaces here"]


def plain(texts):
    """The expected rows, from both token lists of each whole text."""
    folder = os.environ["TOKENIZER_DIR"]
    known = token_alignment.Aligner(os.path.join(folder, token_alignment.RANKS_FILE), os.path.join(folder, token_alignment.PIECES_FILE))
    found, counts = [], Counter()
    for text in texts:
        one, two = known.one.encode_ordinary(" " + (text or "")), known.two.encode(text or "")
        a, b = [known.one_bytes[i] for i in one], [known.two_bytes[i] for i in two]
        if not text or b"".join(a) != b"".join(b) or b"".join(a) != (" " + text).encode():
            found.append(None)
            continue
        ends = [list(accumulate(map(len, t))) for t in (a, b)]
        links = [(one[i], two[j]) for i, x in enumerate(ends[0]) for j, y in enumerate(ends[1])
                 if x - len(a[i]) < y and y - len(b[j]) < x]
        groups, low = [], 0
        for high in sorted(set(ends[0]) & set(ends[1])):
            side = lambda ids, k: ",".join(str(i) for i, x in zip(ids, ends[k]) if low < x <= high)
            groups.append(f"{side(one, 0)}|{side(two, 1)}")
            low = high
        counts.update(links)
        found.append((len(one), len(two), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    best = {}
    for (_, two), n in counts.items():
        best[two] = max(best.get(two, 0), n)
    return [(0,) * 6 + ("",) if f is None else
            (*f[:3], len(f[3]), sum(counts[x] == best[x[1]] for x in f[3]), sum(counts[x] for x in f[3]), f[4]) for f in found]


@pytest.mark.parametrize("size, sent", [(32_768, 2_000_000), (7, 0)])
def test_alignment_equals_that_of_whole_texts(spark, monkeypatch, size, sent):
    monkeypatch.setattr(token_alignment, "RANGE", size)  # short ranges compose in several levels
    monkeypatch.setattr(token_alignment, "MOST_SENT", sent)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumns({"row": F.lit(1), "pairs": F.lit("x")})
    folder = os.environ["TOKENIZER_DIR"]
    found = token_alignment.align(docs, os.path.join(folder, token_alignment.RANKS_FILE), os.path.join(folder, token_alignment.PIECES_FILE))
    assert [tuple(r)[1:] for r in found.orderBy("doc_id").collect()] == plain(TEXTS)


def test_composition_is_associative():
    parts = [("ab", 0, " c"), ("d", None, ""), (" e", 2, "\nf"), ("", None, ""), ("g", 4, " h")]
    one, seams = parts[0], []
    for part in parts[1:]:
        one, seam = token_alignment.compose(one, part)
        seams += [seam] if seam else []
    left, a = token_alignment.compose(token_alignment.compose(parts[0], parts[1])[0], parts[2])
    right, b = token_alignment.compose(parts[3], parts[4])
    two, c = token_alignment.compose(left, right)
    assert (one, seams) == (two, [x for x in (a, b, c) if x]) == (("ab", 0, " h"), [(2, " cd e"), (4, "\nfg")])


def test_no_documents(spark):
    folder = os.environ["TOKENIZER_DIR"]
    none = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.align(none, os.path.join(folder, token_alignment.RANKS_FILE), os.path.join(folder, token_alignment.PIECES_FILE)).count() == 0
