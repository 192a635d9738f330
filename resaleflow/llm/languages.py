"""Language identification with language-bitmask filters of n-grams.

For every n-gram of four bytes that labelled texts hold, it is known which languages contain
it. A Bloom filter stores that for all languages at once: each slot is a bitmask with a bit per
language, and the masks at an n-gram's slots, combined with *and*, name the languages that contain it. A
text's n-grams are looked up, each language counts its bits, and the counts are corrected for the
false positives that the filter's fill makes likely. The highest count decides.

Defined cases: NULL texts and texts without a letter get ``und`` and score 0; a text of which no
n-gram is known gets the most common language and score 0; ties go to the more common language;
labels that are NULL teach nothing, and without any label all texts get ``und``. Texts are read whole.
Only ``doc_id`` and ``text`` are inputs of a prediction.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from resaleflow.llm.words import slices, text_bytes

UNKNOWN = "und"
#: About so many labelled documents teach the filter; they are picked by a hash of their id.
FIT_DOCUMENTS = 20_000
#: A language contains an n-gram that makes up this share of its text, and this part of the highest such share.
MIN_SHARE, MIN_RELATIVE = 2e-5, 0.1
_HASHES = tuple(np.uint64(k) for k in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))

_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[[b for b in range(128) if not chr(b).isalpha()]] = 32


@dataclass(frozen=True)
class LanguageFilter:
    """Languages, most common first, and the slots of the filter, one row of bitmasks per 64 languages."""

    languages: list[str]
    slots: np.ndarray

    def rates(self) -> np.ndarray:
        """Per language the chance that an n-gram it lacks seems contained."""
        fill = [np.mean((self.slots[i // 64] >> np.uint64(i % 64)) & np.uint64(1)) for i in range(len(self.languages))]
        return np.array(fill) ** len(_HASHES)


def _grams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Four-byte n-grams of lower-cased texts with other ASCII signs as spaces, and each row's first one."""
    column = pc.binary_join_element_wise(" ", pc.fill_null(pc.utf8_lower(column), ""), " ", "")
    data, offsets = text_bytes(column)
    data = _PLAIN[data].astype(np.uint32)
    grams = data[:-3] | data[1:-2] << 8 | data[2:-1] << 16 | data[3:] << 24 if len(data) > 3 else np.zeros(0, np.uint32)
    inside = np.ones(len(grams), dtype=bool)
    for k in range(1, 4):
        inside[(offsets[1:-1] - k)[(offsets[1:-1] >= k) & (offsets[1:-1] - k < len(grams))]] = False
    inside &= grams != 0x20202020
    return grams[inside], np.concatenate([[0], np.cumsum(inside)])[np.minimum(offsets, len(grams))]


def _slot(grams: np.ndarray, k: np.uint64, size: int) -> np.ndarray:
    return (grams.astype(np.uint64) * k >> np.uint64(64 - (size - 1).bit_length())).astype(np.int64)


def fit(labelled: DataFrame, fit_documents: int = FIT_DOCUMENTS) -> LanguageFilter:
    """Build the filter from ``text`` and ``lang``; at most 50,000 n-grams per language can reach the least share."""
    labelled = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    every = labelled.count() // fit_documents + 1
    labelled = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, limit=16 << 20):
                for lang in pc.unique(part.column("lang")):
                    grams, n = np.unique(_grams(part.filter(pc.equal(part.column("lang"), lang)).column("text"))[0], return_counts=True)
                    yield pa.record_batch([pa.array([lang.as_py()] * len(grams)), pa.array(grams, pa.int64()), pa.array(n)],
                                          names=["lang", "gram", "n"])

    counts = labelled.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    total = F.sum("n").over(Window.partitionBy("lang"))
    shares = counts.withColumn("total", total).withColumn("share", F.col("n") / F.col("total")).where(F.col("share") >= MIN_SHARE)
    highest = F.max("share").over(Window.partitionBy("gram"))
    known = shares.withColumn("highest", highest).where(F.col("share") >= F.col("highest") * MIN_RELATIVE)
    known = known.select("lang", "gram", "total").toPandas()
    order = known.groupby("lang")["total"].first().reset_index().sort_values(["total", "lang"], ascending=[False, True])
    languages = order["lang"].tolist()
    size = 1 << max(10, (16 * known["gram"].nunique()).bit_length())
    slots = np.zeros((len(languages) // 64 + 1, size), np.uint64)
    for i, lang in enumerate(languages):
        grams = known.loc[known["lang"] == lang, "gram"].to_numpy(np.uint64)
        for k in _HASHES:
            slots[i // 64, _slot(grams, k, size)] |= np.uint64(1) << np.uint64(i % 64)
    return LanguageFilter(languages, slots)


def predict(docs: DataFrame, model: LanguageFilter) -> DataFrame:
    """doc_id, lang_pred and score; score is the winner's count as a part of the two highest counts."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = sent.value
        rates, size = held.rates(), held.slots.shape[1]
        for batch in batches:
            for part in slices(batch):
                grams, first = _grams(part.column("text"))
                counts = np.zeros((max(2, len(held.languages)), part.num_rows))
                at = [_slot(grams, k, size) for k in _HASHES]
                for plane, slots in enumerate(held.slots):
                    mask = np.bitwise_and.reduce([slots[i] for i in at])
                    for i in range(plane * 64, min(len(held.languages), plane * 64 + 64)):
                        held_by = np.concatenate([[0], np.cumsum((mask >> np.uint64(i % 64)) & np.uint64(1), dtype=np.int64)])
                        hits = held_by[first[1:]] - held_by[first[:-1]]
                        counts[i] = np.maximum(0, (hits - np.diff(first) * rates[i]) / (1 - rates[i]))
                best = counts.argmax(axis=0)
                two = np.sort(counts, axis=0)[-2:]
                score = np.where(two[1] > 0, two[1] / np.maximum(two.sum(axis=0), 1e-9), 0.0)
                letters = pc.fill_null(pc.match_substring_regex(part.column("text"), r"\p{L}"), False).to_numpy(zero_copy_only=False)
                names = np.array(held.languages + [UNKNOWN], dtype=object)
                known = letters & (len(held.languages) > 0)
                yield pa.record_batch([part.column("doc_id"), pa.array(names[np.where(known, best, -1)], pa.string()),
                                       pa.array(np.where(known, score, 0.0))], names=["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double")
