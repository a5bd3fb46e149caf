"""Licence scan by a positional index of the rare words of licence notices.

Notices are indexed by word and position. The licence words of a text are
weighed by how few texts hold them, and the rarest words of each notice are
looked up. Words that stand at the same distances as in a notice point to the
same place; where enough of a notice's weight meets, and its key phrase stands
whole, the text bears that licence. Bare mentions are phrases in the same index.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.llm.common import read_table, written

# Words are letters, digits and characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Phrases that name a licence, and its label.
MENTIONS = [("mit license", "mit"), ("apache license", "apache"), ("general public license", "gpl")]

# Usual notices: label, wording, and the key phrase that must stand whole.
NOTICES = [
    ("agpl-3.0", "licensed under the GNU Affero General Public License version 3", "affero general public license"),
    ("apache-2.0", "licensed under the Apache License, Version 2.0", "apache license version 2 0"),
    ("apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
     "http://www.apache.org/licenses/LICENSE-2.0", "apache org licenses license 2 0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
     "following conditions are met", "redistribution and use in source and binary forms"),
    ("cc-by-4.0", "licensed under CC BY 4.0", "cc by 4 0"),
    ("cc-by-4.0", "licensed under a Creative Commons Attribution 4.0 International License", "creative commons attribution 4 0"),
    ("cc-by-nc-4.0", "licensed under CC BY-NC 4.0", "cc by nc 4 0"),
    ("cc-by-nc-4.0", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License", "attribution noncommercial 4 0"),
    ("cc-by-sa-4.0", "licensed under CC BY-SA 4.0", "cc by sa 4 0"),
    ("cc-by-sa-4.0", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License", "attribution sharealike 4 0"),
    ("cc0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights", "waived all copyright"),
    ("epl-2.0", "made available under the terms of the Eclipse Public License 2.0", "eclipse public license 2 0"),
    ("gpl-2.0", "licensed under the GNU General Public License, version 2", "gnu general public license version 2"),
    ("gpl-3.0", "licensed under the GNU General Public License, version 3", "gnu general public license version 3"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
     "distribute this software for any purpose"),
    ("lgpl", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation", "lesser general public license"),
    ("mit", "released under the MIT License", "the mit license"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
     "permission is hereby granted free of charge"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "mozilla public license v 2 0"),
    ("unlicense", "This is free and unencumbered software released into the public domain", "free and unencumbered software"),
]

# Words of a notice that are looked up besides its key phrase, and the share of their weight that has to be in place.
RAREST = 6
SHARE = 0.5


def _words(text: str) -> list[str]:
    return [w.lower() for w in re.findall(WORD, text)]


def _postings() -> list[tuple]:
    """(notice, label, mention, word, place, key): every word of every notice and mention; ``key`` marks the key phrase."""
    rows = []
    for n, (label, text, phrase) in enumerate([*((label, text, text) for text, label in MENTIONS), *NOTICES]):
        words, key = _words(text), _words(phrase)
        at = next(i for i in range(len(words)) if words[i:i + len(key)] == key)
        rows += [(n, label, n < len(MENTIONS), w, i, at <= i < at + len(key)) for i, w in enumerate(words)]
    return rows


def licence_words(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """(row, doc_id, n_words, found): ``found`` holds place and lower-case form of every word that occurs in a notice."""
    known = sorted({word for _, _, _, word, _, _ in _postings()})
    words = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0)).alias("words"))
    placed = F.transform("words", lambda w, i: F.struct(i.alias("at"), F.lower(w).alias("word"), F.octet_length(w).alias("bytes")))
    # Lower case beyond A to Z can turn another letter into one of these; its length in bytes then changes.
    found = F.filter(placed, lambda w: w["word"].isin(known) & (w["bytes"] == F.octet_length(w["word"])))
    return written(words.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.size("words").cast("long").alias("n_words"),
                                F.transform(found, lambda w: F.struct(w["at"].alias("at"), w["word"].alias("word"))).alias("found")), "licence_words")


def rare_word_index(words: DataFrame) -> DataFrame:
    """The postings to look up, with ``weight``; at most a few hundred rows, as many as the notices have words.

    A word weighs more the fewer texts hold it. Each notice keeps its rarest
    words and its key phrase; words outside the first have no weight.
    """
    held = words.select(F.explode(F.array_distinct("found.word")).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("texts"))
    index = words.sparkSession.createDataFrame(_postings(), "notice int, label string, mention boolean, word string, place int, key boolean")
    weighed = index.join(held, "word", "left").withColumn("rarity", F.log1p(F.lit(words.count() + 1) / (F.coalesce("texts", F.lit(0)) + F.lit(0.5))))
    rank = F.row_number().over(Window.partitionBy("notice").orderBy(F.desc("rarity"), "place"))
    ranked = weighed.withColumn("weight", F.when(rank <= RAREST, F.col("rarity")).otherwise(0.0))
    whole = Window.partitionBy("notice")
    return written(ranked.select("notice", "label", "mention", "word", "place", "key", (F.col("weight") / F.sum("weight").over(whole)).alias("weight"),
                                 F.sum(F.col("key").cast("int")).over(whole).alias("keys")).where("key or weight > 0"), "licence_index")


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: its id as ``doc_id``, ``n_words``, and the licences of its text.

    ``n_base``, ``first_word`` and ``last_word`` count and place the bare
    mentions, ``base_labels`` names them; ``labels`` adds those of whole
    notices. ``score`` is the largest share of a notice's rare words found in
    place. A null text is an empty one: no words, no labels, score 0.
    """
    words = licence_words(docs, id_col, text)
    placed = words.select("row", F.inline("found")).join(F.broadcast(rare_word_index(words)), "word")
    places = placed.groupBy("row", "notice", "label", "mention", "keys", (F.col("at") - F.col("place")).cast("long").alias("start")).agg(
        F.sum("weight").alias("share"), F.sum(F.col("key").cast("int")).alias("found_keys"))
    mention = F.col("mention") & (F.col("found_keys") == F.col("keys"))
    notice = ~F.col("mention") & (F.col("found_keys") == F.col("keys")) & (F.col("share") >= SHARE)
    joined = lambda which: F.array_join(F.sort_array(F.collect_set(F.when(which, F.col("label")))), ",")
    found = places.groupBy("row").agg(
        F.count_if(mention).alias("n_base"), F.min(F.when(mention, F.col("start"))).alias("first_word"),
        F.max(F.when(mention, F.col("start"))).alias("last_word"), joined(mention).alias("base_labels"), joined(mention | notice).alias("labels"),
        F.least(F.max(F.when(~F.col("mention"), F.col("share"))), F.lit(1.0)).alias("score"))
    return words.select("row", "doc_id", "n_words").join(found, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
        *[F.coalesce(c, F.lit("")).alias(c) for c in ("base_labels", "labels")], F.coalesce("score", F.lit(0.0)).alias("score"))


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences of every document."""
    return scan_licences(read_table(spark, folder, "documents"))
