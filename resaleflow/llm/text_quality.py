"""Text quality from overlapping heuristics, weighed by a label model, and a linear scorer trained on its verdicts.

Nine heuristics each vote bad or nothing on a text; two of them may also vote good. How far each can be trusted is not known, but
how often they agree says it: expectation-maximisation alternates between the chance that a text is good, given its
votes, and the votes each heuristic casts on good and bad texts. The votes of all documents take
part, as counts per pattern of votes, of which there are 3^9 at most. The resulting chances then
train a logistic scorer on hashed words and word shapes, which also judges texts that no heuristic speaks on.

Defined cases: NULL, empty and blank texts score 0; an empty table gives an empty result; if all votes
are alike, every text scores by the votes alone; repeated texts get equal scores. No labels are read; texts are
read whole. Only ``doc_id`` and ``text`` are used.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resaleflow.llm.components import materialise
from resaleflow.llm.words import hash_words, mix, slices, text_bytes, word_spans

HEURISTICS = ("word_length", "symbols", "letters", "repeated_words", "repeated_runs", "bars", "lone_signs", "shouting", "sentences")
#: About so many documents train the linear scorer; they are picked by a hash of their id.
FIT_DOCUMENTS = 20_000
_BITS = 10
_ITERATIONS = 100

_CLASS = np.zeros(256, np.int64)
_CLASS[ord("a"):ord("z") + 1] = 1
_CLASS[128:] = 1
_CLASS[ord("A"):ord("Z") + 1] = 2
_CLASS[ord("0"):ord("9") + 1] = 3
_CLASS[[c for c in range(33, 127) if not chr(c).isalnum()]] = 4
_CLASS[[ord(c) for c in ".,;:'\"-()?"]] = 5
_CLASS[ord("|")] = 6


def _per_row(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    upto = np.concatenate([[0], np.cumsum(values)])
    return upto[first[1:]] - upto[first[:-1]]


def _measures(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Votes (row, heuristic) from -1 to 1, the number of words, and all word hashes with each row's first word."""
    data, offsets = text_bytes(column)
    words, first = hash_words(column)
    n = np.diff(first)
    kind = _CLASS[data]
    count = [_per_row(kind == k, offsets) for k in range(7)]
    size = np.maximum(1, sum(count[1:]))
    letters = np.maximum(1, count[1] + count[2])
    row = np.repeat(np.arange(len(n)), n)
    distinct = np.bincount(row[np.unique(mix(words) ^ row.astype(np.uint64), return_index=True)[1]], minlength=len(n)) if len(words) else n
    same = np.concatenate([[False], (words[1:] == words[:-1]) & (row[1:] == row[:-1])]) if len(words) else words
    sentence_ends = _per_row((data == 46) | (data == 33) | (data == 63), offsets)
    many = np.maximum(1, n)
    signs = np.zeros(len(n), np.int64)
    if len(words):
        starts, ends = word_spans(data, offsets)
        held = np.concatenate([[0], np.cumsum((kind > 0) & (kind < 4))])
        signs = np.bincount(row[held[ends] == held[starts]], minlength=len(n))
    expected = 1 / (1 + np.sqrt(many) / 30)  # long texts repeat words by themselves
    suspicious = [
        np.abs(size / many - 6.5) >= 6,
        count[4] / size >= 0.1,
        letters / size <= 0.75,
        (n >= 10) & (distinct / many <= 0.5 * expected),
        _per_row(same, first) / many >= 0.2,
        count[6] / many >= 0.1,
        signs / many >= 0.15,
        count[2] / letters >= 0.6,
        (n >= 60) & (sentence_ends / many < 0.005),
    ]
    votes = -np.stack(suspicious, axis=1).astype(np.int64)
    votes[(np.abs(size / many - 6.5) <= 3) & (votes[:, 0] == 0), 0] = 1
    votes[(sentence_ends / many >= 0.02) & (votes[:, -1] == 0), -1] = 1
    votes[n == 0] = -1
    return votes, n, words, first


def heuristic_votes(docs: DataFrame) -> DataFrame:
    """doc_id and the votes on each whole text as a string of signs: + good, - bad, 0 nothing."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                votes = _measures(part.column("text"))[0]
                signs = np.array([b"-", b"0", b"+"])[votes + 1]
                joined = ["".join(c.decode() for c in row) for row in signs]
                yield pa.record_batch([part.column("doc_id"), pa.array(joined, pa.string())], names=["doc_id", "votes"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, votes string")


def label_model(votes: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chance that each pattern of votes belongs to a good text, and per class, heuristic and vote how often it is cast.

    ``votes`` holds a pattern per row with values -1, 0 and 1, ``n`` how many texts have it. The start takes
    heuristics to speak up against a bad text ten times as often as against a good one.
    """
    cast = np.stack([votes == v for v in (-1, 0, 1)], axis=2).astype(float)
    rates = np.empty((2, votes.shape[1], 3))
    rates[0], rates[1] = (0.30, 0.50, 0.20), (0.03, 0.50, 0.47)
    good = 0.7
    for _ in range(_ITERATIONS):
        log = np.tensordot(cast, np.log(rates), axes=([1, 2], [1, 2])) + np.log([1 - good, good])
        chance = 1 / (1 + np.exp(np.clip(log[:, 0] - log[:, 1], -500, 500)))
        weight = np.stack([(1 - chance) * n, chance * n])
        rates = np.tensordot(weight, cast, axes=(1, 0)) + 0.5
        rates /= rates.sum(axis=2, keepdims=True)
        good = (weight[1].sum() + 1) / (n.sum() + 2)
    return chance, rates


def _features(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, hashed feature, share) of the words and word shapes of each text."""
    words, first = hash_words(column)
    data, offsets = text_bytes(column)
    starts, ends = word_spans(data, offsets)
    # A shape is which kinds of signs a word holds and whether it repeats the word before.
    flags = np.bitwise_or.reduceat(np.append(1 << _CLASS[data], 0), np.stack([starts, ends], axis=1).ravel())[::2] if len(words) else words
    row = np.repeat(np.arange(len(column)), np.diff(first))
    again = np.concatenate([[False], words[1:] == words[:-1]]) if len(words) else words
    half = 1 << (_BITS - 1)
    shape = half + (flags.astype(np.int64) * 2 + again) % half
    key = np.concatenate([(words & np.uint64(half - 1)).astype(np.int64), shape]) + np.tile(row, 2) * (1 << _BITS)
    key, n = np.unique(key, return_counts=True)
    at = key >> _BITS
    return at, key & ((1 << _BITS) - 1), n / np.maximum(1, np.diff(first))[at]


def _train(docs: DataFrame, chances: DataFrame) -> tuple[np.ndarray, float]:
    """Weights and offset of the hashed logistic scorer; a text counts the more, the surer its label is."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import array_to_vector

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, limit=1 << 20):
                row, feature, share = _features(part.column("text"))
                dense = np.zeros((part.num_rows, 1 << _BITS))
                dense[row, feature] = share
                x = pa.FixedSizeListArray.from_arrays(pa.array(dense.ravel()), 1 << _BITS).cast(pa.list_(pa.float64()))
                yield pa.record_batch([part.column("chance"), x], names=["chance", "x"])

    rows = docs.select("doc_id", "text").join(chances, "doc_id").select("text", "chance").mapInArrow(run, "chance double, x array<double>")
    label, weight = (F.col("chance") >= 0.5).cast("double"), F.abs(2 * F.col("chance") - 1)
    rows = materialise(rows.select(array_to_vector("x").alias("x"), label.alias("label"), weight.alias("weight")))
    if rows.select("label").distinct().count() < 2:
        return np.zeros(1 << _BITS), 0.0
    model = LogisticRegression(featuresCol="x", labelCol="label", weightCol="weight", regParam=1e-4, maxIter=40, standardization=False).fit(rows)
    return model.coefficients.toArray(), float(model.intercept)


def score_quality(docs: DataFrame, fit_documents: int = FIT_DOCUMENTS) -> DataFrame:
    """doc_id, votes, chance (by the label model), score (0 to 1, by the trained scorer) and predicted (1 for good)."""
    voted = materialise(heuristic_votes(docs))
    patterns = voted.groupBy("votes").count().toPandas()
    signs = np.array([["-0+".index(c) - 1 for c in v] for v in patterns["votes"]]).reshape(-1, len(HEURISTICS))
    if not len(signs):
        return voted.select("doc_id", "votes", F.lit(0.0).alias("chance"), F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    chance, _ = label_model(signs, patterns["count"].to_numpy(float))
    table = docs.sparkSession.createDataFrame(list(zip(patterns["votes"], chance.tolist())), "votes string, chance double")
    chances = voted.join(F.broadcast(table), "votes")
    every = voted.count() // fit_documents + 1
    picked = chances.where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0).select("doc_id", "chance")
    weights, offset = _train(docs, picked)
    sent = docs.sparkSession.sparkContext.broadcast((weights, offset))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, offset = sent.value
        for batch in batches:
            for part in slices(batch):
                row, feature, share = _features(part.column("text"))
                total = offset + np.bincount(row, weights[feature] * share, minlength=part.num_rows)
                score = np.where(np.bincount(row, minlength=part.num_rows) > 0, 1 / (1 + np.exp(-np.clip(total, -500, 500))), 0.0)
                yield pa.record_batch([part.column("doc_id"), pa.array(score)], names=["doc_id", "score"])

    scored = docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
    return scored.join(chances, "doc_id").select("doc_id", "votes", "chance", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
