"""Collocations against a plain count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from resaleflow.llm import collocations as C


def _expected(rows, least=10, top=2000, longest=3):
    out, counts, totals = set(), {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            held = counts.setdefault(lang, Counter())
            held.update(tuple(words[i:i + m]) for m in range(1, longest + 1) for i in range(len(words) - m + 1))
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {q for p, a in candidates.items() for m in range(2, len(p)) for i in range(len(p) - m + 1)
                  if 100 * a >= 50 * f[q := p[i:i + m]]}
        rows = []
        for p, a in candidates.items():
            if p not in inside:
                cut, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-cut, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (s, a, p, left, right) in enumerate(sorted(rows)[:top], 1):
            out.add((lang, rank, p.decode(), -a, left, right, totals[lang], -s))
    return out


@pytest.mark.parametrize("longest", [2, 3, 4])
def test_phrases_equal_a_plain_count(spark, monkeypatch, longest):
    # Few ranks, so that these made-up texts hold frequent words without one.
    monkeypatch.setattr(C, "RANKED", 32)
    rng = random.Random(longest)
    words = [f"w{i}" for i in range(60)] + ["É", "é", "New", "york", "x" * 90]
    weights = [1 / (i + 1) for i in range(len(words))]
    rows = [("en", None), ("en", ""), (None, " .\t!"), ("fr", "a"), (None, "only few words")]
    for _ in range(300):
        text = "".join(w + rng.choice([" ", " ", " ", "\t ", ". ", ",", "\n"]) for w in rng.choices(words, weights, k=rng.randrange(60)))
        rows.append((rng.choice(["en", "en", "fr", None, "und"]), text.replace("york", "New York City")))
    rows += [("en", "copied line of words\n" * 3000)] + rows[10:20]
    docs = spark.createDataFrame([(*r, 1, "k") for r in rows], "lang string, text string, n int, key string").repartition(3)
    for top in (2000, 7):
        got = {tuple(r) for r in C.collocations(docs, longest=longest, top=top).collect()}
        assert got == _expected(rows, top=top, longest=longest)


def test_dense_and_sparse_tiles_agree():
    rng = np.random.default_rng(0)
    keys = rng.integers(0, 2**63, 3000).astype(np.uint64)
    frequent = C.FrequentPhrases(np.zeros(0, np.uint8), keys[:1500], np.argsort(keys[:1500]))
    at = np.minimum(rng.zipf(1.3, 400_000) - 1, 2999)
    left, rest, n = C._count_overlaps(keys[at[:-1]], keys[at[1:]], frequent)
    assert Counter(dict(zip(zip(left.tolist(), rest.tolist()), n.tolist()))) == Counter(zip(keys[at[:-1]].tolist(), keys[at[1:]].tolist()))


def test_scores_are_exact_for_large_counts(spark):
    rng = random.Random(1)
    rows = [(a, a + rng.randrange(a), a + rng.randrange(a)) for a in (rng.randrange(1, 10 ** rng.randrange(1, 16)) for _ in range(500))]
    table = spark.createDataFrame(rows, "a long, l long, r long").select("a", "l", "r", C.score(F.col("a"), F.col("l"), F.col("r")).alias("s"))
    assert all(r["s"] == 1_000_000 * r["a"] ** 2 // (r["l"] * r["r"]) for r in table.collect())


def test_empty_table(spark):
    assert C.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
