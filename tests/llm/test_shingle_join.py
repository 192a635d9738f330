"""The shingle join against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

from resaleflow.llm.shingle_join import near_copies, without_near_copies


def _expected(rows):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set())
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for k, i in enumerate(ids):
        for j in ids[k + 1:]:
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 75 * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {(i, len(sets[i]), find(i)) for i in ids}


def test_groups_equal_those_of_all_pairs(spark):
    # Made-up texts: copies with edits, a passage shared by many, short, blank and missing texts.
    rng = random.Random(3)

    def prose(n):
        return [f"w{rng.randrange(4000)}" for _ in range(n)]

    shared = prose(40)
    texts = [None, "", " \n", "one two", "One\ttwo", "one two three four five"]
    for _ in range(12):
        base = prose(rng.choice([8, 30, 90, 300]))
        for _ in range(5):
            copy = list(base)
            for _ in range(rng.randrange(max(2, len(base) // 25))):
                copy[rng.randrange(len(copy))] = "edit"
            texts.append(" ".join(copy))
    texts += [" ".join(shared + prose(rng.randrange(30))) for _ in range(120)]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component_id string")
    got = {tuple(r) for r in near_copies(docs.repartition(5)).collect()}
    want = _expected(rows)
    assert got == want
    kept = without_near_copies(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {i for i, _, c in want if i == c}


def test_copies_with_appended_words_are_linked(spark):
    # Made-up texts, each with a copy that has one word or a few more.
    rng = random.Random(8)
    texts = []
    for n, more in [(8, 1)] * 40 + [(10, 1)] * 40 + [(90, 20)] * 10:
        words = [f"w{rng.randrange(10**6)}" for _ in range(n + more)]
        texts += [" ".join(words[:n]), " ".join(words)]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {tuple(r) for r in near_copies(docs).collect()} == _expected(rows)


def test_short_versions_of_a_widespread_notice_are_linked(spark):
    # Made-up notices that many longer texts quote, so all their shingles are frequent.
    rng = random.Random(9)
    texts = []
    for n, more in [(10, 2), (11, 1), (11, 2), (10, 2), (11, 2)]:
        words = [f"w{rng.randrange(10**6)}" for _ in range(n + more)]
        texts += [" ".join(words[:n]), " ".join(words)]
        texts += [" ".join(words + [f"w{rng.randrange(10**6)}" for _ in range(40)]) for _ in range(80)]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    assert {tuple(r) for r in near_copies(docs).collect()} == _expected(rows)


def test_empty_table(spark):
    assert near_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
