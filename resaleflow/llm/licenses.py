"""License scan: which licenses a text names or quotes, by diagonal voting.

Every run of three words of a text is joined, by its hash, to the places where the same run
stands in a table of license phrases and notices. A match at word p of the text and word t of the
notice votes for the diagonal p - t: a word-for-word quote puts all its votes on one diagonal, and a word put in or left
out moves the rest to a neighbouring one. Votes of neighbouring diagonals are merged, and a span counts once
enough of the notice's words are covered. Notices of under eight words must stand whole.

Defined cases: a word is a run of ASCII letters and digits or characters beyond ASCII, with A-Z
lower-cased. NULL and wordless texts have no words and no labels. Rows that repeat a doc_id are told apart by
their texts. Only ``doc_id`` and ``text`` are read, so other columns don't matter.
"""

from __future__ import annotations

import string
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: What stands between words: ASCII signs that are neither digits nor lower-case letters.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Words of a run that is hashed and joined.
RUN = 3

#: Short phrases that name a license, with its label.
PHRASES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]

#: Further phrases and the opening words of common license notices.
NOTICES = [
    ("agpl", "GNU Affero General Public License"),
    ("cc-by-nc", "Creative Commons Attribution NonCommercial"),
    ("cc-by-nd", "cc by nd"),
    ("cc-by-sa", "cc by sa"),
    ("cc-by-sa", "Creative Commons Attribution ShareAlike"),
    ("gpl-2", "GNU General Public License version 2"),
    ("gpl-3", "GNU General Public License version 3"),
    ("lgpl", "GNU Lesser General Public License"),
    ("apache-2", "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
                 "http://www.apache.org/licenses/LICENSE-2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"),
    ("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
            "the Free Software Foundation"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
            "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
            "Software, and to permit persons to whom the Software is furnished to do so"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
]


def words(text: Column) -> Column:
    """The words of a text in order, as an array."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, BETWEEN), "")


def _runs(table: DataFrame, prefix: str) -> DataFrame:
    """A row for each run of words in the column ``words``: its place, its hash and its words, named with ``prefix``."""
    kept = [c for c in table.columns if c != "words"]
    # The outer form keeps Spark from splitting every text a second time to see whether it has words.
    places = table.select(*kept, "words", F.posexplode_outer("words").alias("at", "w0"))
    run = [F.col("w0")] + [F.get("words", F.col("at") + i) for i in range(1, RUN)]
    return places.select(*kept, F.col("at").alias(f"{prefix}at"), F.xxhash64(*run).alias(f"{prefix}run"),
                         *[w.alias(f"{prefix}w{i}") for i, w in enumerate(run)])


def license_spans(docs: DataFrame, notices: list[tuple[str, str]]) -> DataFrame:
    """Every place where a text holds one of ``notices`` (label, wording of at least three words).

    Columns: doc_id, text_hash, notice (its number in the list), label, first_word (counted from 0), and
    coverage, the share of the notice's words found.
    """
    spark = docs.sparkSession
    # An Arrow table becomes a local relation, whose size Spark knows when it picks the join.
    listed = spark.createDataFrame(pa.table({"notice": pa.array(range(len(notices)), pa.int32()), "label": [n[0] for n in notices],
                                             "wording": [n[1] for n in notices]}))
    listed = listed.select("notice", "label", words(F.col("wording")).alias("words")).withColumn("length", F.size("words"))
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words(F.col("text")).alias("words"))
    hits = _runs(texts, "t_").join(_runs(listed, "n_"), F.col("t_run") == F.col("n_run"))

    place = ["doc_id", "text_hash", "notice", "label", "length"]
    # Words are compared here, not in the join, whose key is then a plain number.
    same = reduce(and_, [F.col(f"t_w{i}") == F.col(f"n_w{i}") for i in range(RUN)])
    votes = hits.groupBy(*place, (F.col("t_at") - F.col("n_at")).alias("diagonal")).agg(F.collect_set(F.when(same, F.col("n_at"))).alias("runs"))
    # One word in eight may be added or missing. Dividing by that slack lets one window frame serve all notices.
    slack = F.floor(F.col("length") / 8)
    near = Window.partitionBy("doc_id", "text_hash", "notice").orderBy("scaled").rangeBetween(-1, 1)
    covered = F.array_distinct(F.flatten(F.transform(F.flatten(F.collect_list("runs").over(near)), lambda t: F.sequence(t, t + RUN - 1))))
    merged = (votes.withColumn("slack", slack)
              .withColumn("scaled", F.when(F.col("slack") == 0, F.col("diagonal") * 2.0).otherwise(F.col("diagonal") / F.col("slack")))
              .withColumn("coverage", F.size(covered) / F.col("length"))
              .withColumn("votes", F.size("runs")))
    spans = merged.where(F.col("coverage") >= 1 - 2 * F.col("slack") / F.col("length"))
    # A quote with a word put in lies on several diagonals; the one with the most votes stands for it.
    best = F.max(F.struct("coverage", "votes", -F.col("diagonal"))).over(near)
    spans = spans.withColumn("best", best).where(F.col("best") == F.struct("coverage", "votes", -F.col("diagonal")))
    return spans.select("doc_id", "text_hash", "notice", "label", F.greatest("diagonal", F.lit(0)).cast("long").alias("first_word"), "coverage")


def license_report(docs: DataFrame, phrases: list[tuple[str, str]] = PHRASES, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """One row per document with the licenses it names or quotes.

    n_words; n_base, first_word and last_word: how often ``phrases`` stand in the text, and where the first and
    last of them start; base_labels: their labels; labels: those of ``notices`` too, both sorted and joined by
    commas, empty when there are none; score: the best coverage of any phrase or notice, else 0.
    """
    spans = license_spans(docs, [*phrases, *notices])
    base = F.col("notice") < len(phrases)
    found = spans.groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).agg(
        F.count(F.when(base, 1)).alias("n_base"),
        F.min(F.when(base, F.col("first_word"))).alias("first_word"),
        F.max(F.when(base, F.col("first_word"))).alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(base, F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"),
        F.max("coverage").alias("score"))
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.size(words(F.col("text"))).cast("long").alias("n_words"))
    return texts.join(found, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")), "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))
