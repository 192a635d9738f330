"""Collocations: phrases whose words occur together far more often than apart, per language.

Phrases are counted level by level. The most frequent words get ids by rank, and a pair of them is a
cell in a grid that is cut into square tiles. A tile that many pairs of a piece of text fall into is counted
by direct address, as a dense array; all other pairs are counted as sorted lists of coordinates. Spark adds up the counts.
Frequent pairs are then ranked in turn and take the place of the words: two of them that overlap are a phrase
of three words, and so on.

Only phrases whose parts are frequent can be frequent, so a bit filter of fixed size keeps most others out of the shuffle.
A full filter keeps fewer out but never loses a phrase.

Defined cases: a NULL text has no words; a NULL language is ``und``; repeated rows count each time; a table without
frequent phrases gives no rows. Only ``text`` and ``lang`` are read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from resaleflow.llm.components import materialise
from resaleflow.llm.words import LOWER, hash_spans, mix, slices, text_bytes, word_spans

UNKNOWN = "und"
#: Phrases or words that get a rank, and the width of a tile of ranks.
RANKED, TILE = 1 << 15, 512
#: Bits of the filter of frequent phrases, and of one row of it.
FILTER_BITS, ROW_BITS = 1 << 26, 1 << 15
#: Text that a task looks at at a time; its words take about twenty times as much memory.
SLICE_BYTES = 4 << 20
_BREAK = 10
_TABLE = LOWER.copy()
_TABLE[[ord(c) for c in ".,;:!?\n\v\f\r"]] = _BREAK
_MUL = np.uint64(0x9E3779B97F4A7C15)


def _key(left: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """The key of the phrase that starts with the phrase ``left`` and ends with the phrase ``rest``."""
    return mix(left * _MUL + rest)


def _long(keys: np.ndarray) -> pa.Array:
    return pa.array(keys.view(np.int64))


def _words(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All words of a batch: lower-cased bytes, and each word's start, end, row, piece of text and key.

    The key depends on the language too, so equal words of two languages are different words.
    """
    data, offsets = text_bytes(part.column("text"))
    data = _TABLE[data]
    starts, ends = word_spans(data, offsets)
    row = np.searchsorted(offsets, starts, side="right") - 1
    piece = np.cumsum(data == _BREAK)[starts] + row
    langs = part.column("lang").dictionary_encode()
    seeds = np.array([int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "little")
                      for lang in langs.dictionary.to_pylist()], np.uint64)
    seed = seeds[langs.indices.to_numpy()]
    return data, starts, ends, row, piece, mix(hash_spans(data, starts, ends - starts) ^ seed[row])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, lang, word, n) of every batch, and a row per language without a word for the number of all its words."""
    for batch in batches:
        for part in slices(batch, limit=SLICE_BYTES):
            data, starts, ends, row, _, keys = _words(part)
            found, at, n = np.unique(keys, return_index=True, return_counts=True)
            length = ends[at] - starts[at]
            begin = np.concatenate([[0], np.cumsum(length)])
            letters = data[np.repeat(starts[at] - begin[:-1], length) + np.arange(begin[-1])]
            words = pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(begin.astype(np.int64)), pa.py_buffer(letters)).cast(pa.string())
            yield pa.record_batch([_long(found), part.column("lang").take(pa.array(row[at])), words, pa.array(n)], names=["key", "lang", "word", "n"])
            totals = pa.table({"lang": part.column("lang"), "n": np.bincount(row, minlength=part.num_rows)}).group_by("lang").aggregate([("n", "sum")])
            yield pa.record_batch([pa.array(np.zeros(len(totals), np.int64)), totals["lang"].combine_chunks(), pa.nulls(len(totals), pa.string()),
                                   totals["n_sum"].combine_chunks().cast(pa.int64())], names=["key", "lang", "word", "n"])


@dataclass(frozen=True)
class FrequentPhrases:
    """What a task must know of the frequent phrases of one length: a bit filter of all keys, and the ranks of the top ones."""

    bits: np.ndarray
    ranked: np.ndarray
    by_key: np.ndarray

    @classmethod
    def of(cls, phrases: DataFrame) -> FrequentPhrases:
        place = F.col("key").bitwiseAND(FILTER_BITS - 1)
        rows = phrases.groupBy(F.shiftright(place, 15).alias("row")).agg(F.call_function("bitmap_construct_agg", place.bitwiseAND(ROW_BITS - 1)).alias("bits"))
        bits = np.zeros((FILTER_BITS // ROW_BITS, ROW_BITS // 8), np.uint8)
        for row, held in rows.collect():
            bits[row] = np.frombuffer(held, np.uint8)
        top = phrases.orderBy(F.desc("n"), "key").limit(RANKED).select("lang", "n", "key").toPandas()
        # Languages don't share phrases, so each gets ranks of its own, side by side.
        ranked = top.sort_values(["lang", "n", "key"], ascending=[True, False, True])["key"].to_numpy(np.int64).view(np.uint64)
        return cls(bits.ravel(), ranked, np.argsort(ranked))

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        place = (keys & np.uint64(FILTER_BITS - 1)).astype(np.int64)
        return (self.bits[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)

    def rank(self, keys: np.ndarray) -> np.ndarray:
        """The rank of each key, or -1."""
        if not len(self.ranked):
            return np.full(len(keys), -1)
        at = self.by_key[np.minimum(np.searchsorted(self.ranked, keys, sorter=self.by_key), len(self.ranked) - 1)]
        return np.where(self.ranked[at] == keys, at, -1)


def _count_overlaps(left: np.ndarray, rest: np.ndarray, frequent: FrequentPhrases) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different pairs (left, rest) and how often each occurs."""
    row, column = frequent.rank(left), frequent.rank(rest)
    across = RANKED // TILE
    tile = np.where((row >= 0) & (column >= 0), row // TILE * across + column // TILE, across * across)
    per_tile = np.bincount(tile, minlength=across * across + 1)[:-1]
    parts = []
    dense = np.flatnonzero(per_tile >= TILE * TILE // 16)
    for t in dense:
        inside = tile == t
        counts = np.bincount(row[inside] % TILE * TILE + column[inside] % TILE)
        cells = np.flatnonzero(counts)
        parts.append((frequent.ranked[t // across * TILE + cells // TILE], frequent.ranked[t % across * TILE + cells % TILE], counts[cells]))
    sparse = ~np.isin(tile, dense)
    left, rest = left[sparse], rest[sparse]
    _, at, n = np.unique(_key(left, rest), return_index=True, return_counts=True)
    parts.append((left[at], rest[at], n))
    return tuple(np.concatenate(x) for x in zip(*parts))


def _with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put the key of each counted phrase before its parts."""
    for batch in batches:
        left, rest = (batch.column(c).to_numpy().view(np.uint64) for c in ("left", "rest"))
        yield pa.record_batch([_long(_key(left, rest)), *batch.columns], names=["key", *batch.schema.names])


def _longer_phrases(texts: DataFrame, shorter: DataFrame, length: int, least: int) -> DataFrame:
    """All phrases of ``length`` words that occur ``least`` times, from those of one word less."""
    sent = texts.sparkSession.sparkContext.broadcast(FrequentPhrases.of(shorter))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = sent.value
        for batch in batches:
            for part in slices(batch, limit=SLICE_BYTES):
                *_, piece, keys = _words(part)
                for _ in range(length - 2):
                    keys = _key(keys[:-1], keys[1:])
                known = frequent.may_hold(keys)
                at = np.flatnonzero(known[:-1] & known[1:] & (piece[:len(keys) - 1] == piece[length - 1:])) if len(keys) > 1 else np.zeros(0, np.int64)
                left, rest, n = _count_overlaps(keys[at], keys[at + 1], frequent)
                yield pa.record_batch([_long(left), _long(rest), pa.array(n)], names=["left", "rest", "n"])

    counts = texts.mapInArrow(run, "left long, rest long, n long").groupBy("left", "rest").agg(F.sum("n").alias("n"))
    counts = counts.where(F.col("n") >= least).mapInArrow(_with_keys, "key long, left long, rest long, n long")
    first = shorter.select(F.col("key").alias("left"), "lang", F.col("words").alias("_words"), F.col("starts").alias("_starts"))
    last = shorter.select(F.col("key").alias("rest"), F.element_at("words", -1).alias("_word"), F.col("ends").alias("_ends"))
    own = F.array("n")
    return materialise(counts.join(first, "left").join(last, "rest").select(
        "key", "left", "rest", "lang", "n", F.concat("_words", F.array("_word")).alias("words"),
        F.concat("_starts", own).alias("starts"), F.concat("_ends", own).alias("ends")))


def score(together: Column, left: Column, right: Column) -> Column:
    """floor(1,000,000 * together^2 / (left * right)), exact for counts up to 10^15."""
    a, b, c = (x.cast("decimal(19,0)") for x in (together, left, right))
    return F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (a * a), b * c)


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each language, by score.

    A phrase that occurs ``a`` times is cut in two where that scores lowest: 1,000,000 * a * a / (l * r), with l and r the
    numbers of times its parts occur. Phrases under ``least`` times, and those of which at least half the places lie in one longer phrase, are
    left out. Texts are cut into pieces at ``.,;:!?`` and line ends, and phrases don't cross pieces.
    Columns: lang, rank, phrase, a, l, r, n (all words of the language), score.
    """
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    counted = texts.mapInArrow(_count_words, "key long, lang string, word string, n long").groupBy("key", "lang", "word").agg(F.sum("n").alias("n"))
    counted = materialise(counted.where((F.col("n") >= least) | F.col("word").isNull()))
    totals = counted.where("word is null").select("lang", F.col("n").alias("all_words"))
    levels = [counted.where("word is not null").select("key", "lang", "n", F.array("word").alias("words"), F.array("n").alias("starts"), F.array("n").alias("ends"))]
    for length in range(2, longest + 1):
        levels.append(_longer_phrases(texts, levels[-1], length, least))

    kept = []
    for length, phrases in enumerate(levels[1:], 2):
        if length < longest:
            # A phrase's places within any longer one lie within one that is a word longer, so that one is enough.
            longer = levels[length]
            around = longer.select(F.col("left").alias("key"), "n").union(longer.select(F.col("rest").alias("key"), "n"))
            around = around.groupBy("key").agg(F.max("n").alias("around"))
            phrases = phrases.join(around, "key", "left").where(F.col("around").isNull() | (2 * F.col("around") < F.col("n")))
        cuts = [F.struct(score(F.col("n"), F.get("starts", F.lit(k - 1)), F.get("ends", F.lit(length - k - 1))).alias("score"), F.lit(k).alias("k"),
                         F.get("starts", F.lit(k - 1)).alias("l"), F.get("ends", F.lit(length - k - 1)).alias("r")) for k in range(1, length)]
        kept.append(phrases.select("lang", F.array_join("words", " ").alias("phrase"), F.col("n").alias("a"), F.array_min(F.array(*cuts)).alias("cut")))
    found = kept[0]
    for more in kept[1:]:
        found = found.union(more)
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r",
                                              F.col("all_words").alias("n"), "cut.score")
