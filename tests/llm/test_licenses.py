"""License scans against a plain search for the phrases' words."""

from __future__ import annotations

import random
import re

from resaleflow.llm.licenses import NOTICES, PHRASES, license_report


def _expected(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [(i, label) for label, phrase in PHRASES for i in range(len(words))
             if words[i:i + len(phrase.split())] == phrase.split()]
    places = [i for i, _ in found]
    return len(words), len(found), min(places, default=None), max(places, default=None), ",".join(sorted({label for _, label in found}))


def test_places_of_phrases_equal_a_plain_search(spark):
    # Made-up texts of the phrases' own words, so that partial and overlapping matches abound.
    rng = random.Random(2)
    pool = " ".join(p for _, p in PHRASES).split() + ["é", "4"]
    texts = [None, "", " .-", "cc", "CC-BY-NC", "under_the MIT\nLicense", "K cc by nc cc by nc", "cc by ncé"]
    texts += ["".join(rng.choice(pool) + rng.choice([" ", "-", "\n", "."]) for _ in range(rng.randrange(400))) for _ in range(60)]
    texts += [" ".join(rng.choice(PHRASES)[1] for _ in range(rng.randrange(40))) for _ in range(20)]
    texts.append("filler words " * 200_000 + "apache license, version 2")
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)]
    rows += [rows[9], (None, texts[9], "x", "y"), (9, "under the mit license", "x", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label string, words string").repartition(4)
    got = sorted((tuple(r)[:6] for r in license_report(docs).collect()), key=str)
    assert got == sorted(((i, *_expected(t)) for i, t, _, _ in rows), key=str)


def test_notices_are_found_with_changed_words(spark):
    mit = next(text for label, text in NOTICES if label == "mit")
    words = mit.split()
    changed = words[:20] + ["really"] + words[20:40] + words[41:]
    texts = [mit, "Intro. " + " ".join(changed) + " End.", " ".join(words[:15]), " ".join(reversed(words)),
             "This work is licensed under the GNU General Public License, version 3.", "GNU General Public Licence, version 3"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r["doc_id"]: r for r in license_report(docs).collect()}
    assert [rows[i]["labels"] for i in range(6)] == ["mit", "mit", "", "", "gpl-3", ""]
    assert rows[0]["score"] == 1 and 0.9 < rows[1]["score"] < 1 and rows[2]["score"] == 0
    assert all(r["n_base"] == 0 and r["base_labels"] == "" for r in rows.values())


def test_empty_table(spark):
    assert license_report(spark.createDataFrame([], "doc_id long, text string")).count() == 0
