"""Toxicity scores from a support vector machine on a gap-tolerant string kernel.

The kernel compares two strings by the three-letter subsequences they share, each worth less the wider it is
spread, so an insult keeps most of its likeness when letters or signs are put in or endings
change. Landmarks are letter sequences that start words in toxic texts far more often than in others. A
sentence is described by its best kernel value with each landmark, turned by the inverse square root of the
landmarks' own kernel matrix (Nyström's method), which makes a linear machine act as one on the kernel.
A document scores as its worst sentence does.

Labels are given to documents, not sentences, so each labelled document trains with the sentence
that is most like the landmarks.

Defined cases: NULL and empty texts and texts without letters score as a sentence without any likeness;
without labels of both kinds every score is 0.1; NULL labels teach nothing; repeated texts get equal scores.
Texts are scored whole, and only ``doc_id`` and ``text`` are read for it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resaleflow.llm.words import hash_words, slices, text_bytes, word_spans

#: About so many labelled documents are used for training; they are picked by a hash of their id.
FIT_DOCUMENTS = 20_000
LANDMARKS = 64
DECAY = 0.6
_STEMS = range(4, 9)
_WIDTH = 24
_LEAST = 0.4

_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[ord("A"):ord("Z") + 1] += 32
_LETTER = np.zeros(256, dtype=bool)
_LETTER[ord("a"):ord("z") + 1] = True
_LETTER[128:] = True
_ENDS = np.zeros(256, dtype=bool)
_ENDS[[ord(c) for c in ".!?\n"]] = True


@dataclass(frozen=True)
class ToxicityModel:
    """Landmarks as rows of letters, the weight of each one's kernel value, and the offset."""

    landmarks: np.ndarray
    weights: np.ndarray
    offset: float


def _letters(words: list[bytes]) -> np.ndarray:
    out = np.zeros((len(words), _WIDTH), np.uint8)
    for i, w in enumerate(words):
        out[i, :len(w)] = np.frombuffer(w[:_WIDTH], np.uint8)
    return out


def subsequence_kernel(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Kernel values of the rows of two equally tall letter matrices, or of one row ``a`` with all of ``b``; 0 pads.

    Dynamic programming over the letters of ``a``; the sums over earlier letters of ``b`` are one
    matrix product with powers of the decay.
    """
    place = np.arange(b.shape[1])
    decay = np.where(place[:, None] <= place, DECAY ** np.maximum(place - place[:, None], 0), 0).astype(np.float32)
    partial = [np.zeros(b.shape, np.float32) for _ in range(2)]
    total = np.zeros(len(b), np.float32)

    def moved(x):
        return np.pad(x[:, :-1], ((0, 0), (1, 0)))

    for i in range(int((a > 0).any(axis=0).sum())):
        same = ((b == a[:, i:i + 1]) & (b > 0)) * np.float32(DECAY ** 2)
        one, two = partial
        total += (same * moved(two)).sum(axis=1)
        partial = [DECAY * one + same @ decay, DECAY * two + (same * moved(one)) @ decay]
    return total


def _likeness(landmarks: np.ndarray, pieces: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each landmark the pieces that are like it and their normalised kernel values.

    A piece that lacks more than a quarter of a landmark's different letters is too unlike to be compared.
    """
    bit = np.uint32(1) << (pieces & 31).astype(np.uint32)
    held = np.bitwise_or.reduce(np.where(pieces > 0, bit, np.uint32(0)), axis=1)
    own = np.full(len(pieces), -1, np.float32)
    out = []
    for row in landmarks:
        wanted = np.bitwise_or.reduce(np.uint32(1) << (row[row > 0] & 31).astype(np.uint32))
        near = np.flatnonzero(4 * np.bitwise_count(held & wanted) >= 3 * np.bitwise_count(wanted))
        new = near[own[near] < 0]
        own[new] = subsequence_kernel(pieces[new], pieces[new])
        value = subsequence_kernel(row[None], pieces[near]) / np.sqrt(np.maximum(own[near] * subsequence_kernel(row[None], row[None]), 1e-12))
        like = value >= _LEAST
        out.append((near[like], value[like]))
    return out


def _sentences(column: pa.Array, landmarks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and descriptions of all sentences that are like any landmark."""
    hashes, first = hash_words(column)
    if not len(hashes):
        return np.zeros(0, np.int64), np.zeros((0, len(landmarks)), np.float32)
    data, offsets = text_bytes(column)
    starts, ends = word_spans(data, offsets)
    # A sentence is numbered by the ends before it; each row begins a new one.
    sentence = np.cumsum(_ENDS[data])[starts] + np.repeat(np.arange(len(column)), np.diff(first))
    row = np.repeat(np.arange(len(column)), np.diff(first))
    words, example, which = np.unique(hashes, return_index=True, return_inverse=True)
    plain = _PLAIN[data]
    letter = _LETTER[plain]
    upto = np.concatenate([[0], np.cumsum(letter)])
    plain = np.concatenate([plain[letter], np.zeros(_WIDTH, np.uint8)])
    begin, length = upto[starts[example]], upto[ends[example]] - upto[starts[example]]
    # Long words are looked at in pieces that overlap by half.
    n = np.maximum(1, -(-length // (_WIDTH // 2)) - 1)
    word = np.repeat(np.arange(len(words)), n)
    skip = (np.arange(len(word)) - np.repeat(np.cumsum(n) - n, n)) * (_WIDTH // 2)
    size = np.minimum(length[word] - skip, _WIDTH)
    keep = size >= 3
    word, at, size = word[keep], begin[word[keep]] + skip[keep], size[keep]
    pieces = plain[at[:, None] + np.arange(_WIDTH)] * (np.arange(_WIDTH) < size[:, None])
    best = np.zeros((len(words), len(landmarks)), np.float32)
    for k, (near, value) in enumerate(_likeness(landmarks, pieces)):
        np.maximum.at(best[:, k], word[near], value)
    hit = np.flatnonzero(best.any(axis=1)[which])
    if not len(hit):
        return np.zeros(0, np.int64), np.zeros((0, len(landmarks)), np.float32)
    head = np.flatnonzero(np.concatenate([[True], np.diff(sentence[hit]) > 0]))
    return row[hit[head]], np.maximum.reduceat(best[which[hit]], head, axis=0)


def _labelled(docs: DataFrame, labels: DataFrame, fit_documents: int) -> DataFrame:
    labels = labels.where("toxic is not null").select("doc_id", "toxic")
    every = labels.count() // fit_documents + 1
    labels = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0)
    # At most about fit_documents labels are left, so they can go to all tasks and the texts stay where they are.
    return docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id").select("text", F.col("toxic").cast("int").alias("toxic"))


def _choose_landmarks(labelled: DataFrame) -> list[bytes]:
    """Word beginnings of four to eight letters that mark toxic texts.

    Stems with enough evidence are taken in turn, the one first that marks the most toxic texts without a
    mark so far. So other words of a toxic text that was copied many times don't become landmarks.
    """

    def of_text(text: str | None) -> set[bytes]:
        words = (_PLAIN[np.frombuffer(w.encode(), np.uint8)] for w in set((text or "").split()))
        words = {w[_LETTER[w]].tobytes() for w in words}
        return {w[:n] for w in words for n in _STEMS if len(w) >= n}

    def stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict = {}
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                for stem in of_text(text):
                    found.setdefault(stem, [0, 0])[toxic] += 1
            yield pa.record_batch([pa.array(list(found), pa.binary()), *(pa.array([v[k] for v in found.values()], pa.int64()) for k in (0, 1))],
                                  names=["stem", "clean", "toxic"])

    n = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    if not n.get(0) or not n.get(1):
        return []
    counts = labelled.mapInArrow(stems, "stem binary, clean long, toxic long").groupBy("stem").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    gain = F.log(((F.col("toxic") + 0.5) / n[1]) / ((F.col("clean") + 0.5) / n[0]))
    # The evidence of a stem is at least 14 nats, less than one in a million by chance, and it is 20 times as common in toxic texts.
    ranked = counts.withColumn("gain", F.col("toxic") * gain).where((gain > 3) & (F.col("gain") > 14))
    ranked = ranked.orderBy(F.desc("gain"), F.desc(F.length("stem")), "stem").limit(50 * LANDMARKS)
    candidates = [bytes(r["stem"]) for r in ranked.collect()]
    number = {stem: i for i, stem in enumerate(candidates)}

    def marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [[number[s] for s in of_text(t) if s in number] for t in batch.column("text").to_pylist()]
            yield pa.record_batch([batch.column("toxic"), pa.array(held, pa.list_(pa.int32()))], names=["toxic", "stems"])

    rows = labelled.mapInArrow(marks, "toxic int, stems array<int>").where(F.size("stems") > 0).toPandas()
    text = np.repeat(np.arange(len(rows)), rows["stems"].str.len())
    stem = np.concatenate([*rows["stems"], []]).astype(np.int64)
    worth = np.where(rows["toxic"].to_numpy() == 1, 1.0, -1.0)
    chosen: list[bytes] = []
    while len(chosen) < LANDMARKS and len(stem):
        gains = np.bincount(stem, worth[text], minlength=len(candidates))
        best = int(gains.argmax())
        if gains[best] < 3:
            break
        chosen.append(candidates[best])
        left = ~np.isin(text, text[stem == best])
        text, stem = text[left], stem[left]
    return chosen


def _train(x: np.ndarray, toxic: np.ndarray, steps: int = 400) -> tuple[np.ndarray, float]:
    """Weights and offset of a linear machine with squared hinge loss, both classes weighing the same, by accelerated descent."""
    y = np.where(toxic == 1, 1.0, -1.0)
    share = np.where(y > 0, 0.5 / (y > 0).sum(), 0.5 / (y < 0).sum())
    x1 = np.column_stack([x, np.ones(len(x))])
    rate = 1 / (2 * np.linalg.norm(x1 * np.sqrt(share)[:, None], 2) ** 2 + 1e-3)
    w = v = np.zeros(x1.shape[1])
    for t in range(steps):
        slack = np.maximum(0, 1 - y * (x1 @ v))
        step = v - rate * (-2 * x1.T @ (share * y * slack) + 1e-3 * np.append(v[:-1], 0))
        w, v = step, step + t / (t + 3) * (step - w)
    return w[:-1], float(w[-1])


def fit(docs: DataFrame, labels: DataFrame, fit_documents: int = FIT_DOCUMENTS) -> ToxicityModel:
    """Choose landmarks and train on the labelled ones of ``docs``."""
    labelled = _labelled(docs, labels, fit_documents)
    chosen = _choose_landmarks(labelled)
    landmarks = _letters(chosen)
    if not chosen:
        return ToxicityModel(landmarks, np.zeros(0), float(np.log(0.1 / 0.9) / 4))

    def witnesses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                best = np.zeros((part.num_rows, len(landmarks)), np.float32)
                row, x = _sentences(part.column("text"), landmarks)
                order = np.argsort(x.max(axis=1, initial=0), kind="stable")
                best[row[order]] = x[order]
                yield pa.record_batch([part.column("toxic"), pa.array(list(best), pa.list_(pa.float32()))], names=["toxic", "x"])

    rows = labelled.mapInArrow(witnesses, "toxic int, x array<float>").toPandas()
    x = np.stack(rows["x"].to_numpy()).astype(np.float64)
    gram = np.stack([subsequence_kernel(r[None], landmarks) for r in landmarks]).astype(np.float64)
    gram /= np.sqrt(np.outer(np.diag(gram), np.diag(gram)))
    values, vectors = np.linalg.eigh(gram)
    half = vectors @ np.diag(1 / np.sqrt(np.maximum(values, 1e-2))) @ vectors.T
    weights, offset = _train(x @ half, rows["toxic"].to_numpy())
    return ToxicityModel(landmarks, half @ weights, offset)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and a score from 0 to 1 for each whole text; 0.5 lies on the machine's boundary."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = sent.value
        for batch in batches:
            for part in slices(batch):
                margin = np.full(part.num_rows, held.offset)
                if len(held.landmarks):
                    row, x = _sentences(part.column("text"), held.landmarks)
                    np.maximum.at(margin, row, x @ held.weights + held.offset)
                yield pa.record_batch([part.column("doc_id"), pa.array(1 / (1 + np.exp(-4 * margin)))], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
