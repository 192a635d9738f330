"""Token-id files: documents as compressed id sequences in ascending id order.

A file is a run of segments. A segment holds the ids of whole documents, some
millions at most unless one document is longer: a head with a magic number, sizes and the checksum of the directory,
the directory (each document's id and number of token ids, deflated), the coded blocks
of ``range_coder``, and a line feed, which is what the text writer ends a row with. Segments decode alone,
and a damaged one raises an error.

Defined cases: NULL and empty texts hold just the end id; repeated texts are coded anew; equal document
ids keep all their rows; an empty table gives files without segments. Columns other than ``doc_id``
and ``text`` are ignored.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from resaleflow.llm import range_coder
from resaleflow.llm.components import materialise
from resaleflow.llm.words import hash_words, slices, text_bytes, word_spans

SEGMENT_IDS = 1024 * range_coder.BLOCK
_HEAD = struct.Struct("<4sIQIII")
_MAGIC = b"IDS1"
_MAX_WORDS = 3_000_000


class WordTokenizer:
    """Token ids of texts, with each distinct word tokenised once.

    Only for tokenizers that drop white space and never join text across it. Words seen before are kept in
    sorted arrays, emptied when they hold three million words.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self._clear()

    def _clear(self) -> None:
        self.words = np.zeros(0, np.uint64)
        self.where = np.zeros(0, np.int64)
        self.sizes = np.zeros(0, np.int32)
        self.ids = np.zeros(0, np.uint32)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a text column, and the index of each row's first id (one more entry at the end)."""
        hashes, first = hash_words(column)
        words, example, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.words) > _MAX_WORDS:
            self._clear()
        at = np.searchsorted(self.words, words)
        known = at < len(self.words)
        known[known] = self.words[at[known]] == words[known]
        new = np.flatnonzero(~known)
        if len(new):
            data, offsets = text_bytes(column)
            starts, ends = word_spans(data, offsets)
            raw, example = data.tobytes(), example[new]
            texts = [raw[a:b].decode("utf-8") for a, b in zip(starts[example].tolist(), ends[example].tolist())]
            ids = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            sizes = np.array([len(i) for i in ids], np.int32)
            where = len(self.ids) + np.cumsum(sizes) - sizes
            self.ids = np.concatenate([self.ids, np.array([i for e in ids for i in e], np.uint32)])
            order = np.argsort(np.concatenate([self.words, words[new]]), kind="stable")
            self.words, self.where, self.sizes = (
                np.concatenate(p)[order] for p in ((self.words, words[new]), (self.where, where), (self.sizes, sizes)))
            at = np.searchsorted(self.words, words)
        if not len(hashes):
            return np.zeros(0, np.uint32), np.zeros(len(first), np.int64)
        sizes, where = self.sizes[at][which].astype(np.int64), self.where[at][which]
        ends = np.cumsum(sizes)
        ids = self.ids[np.repeat(where - (ends - sizes), sizes) + np.arange(ends[-1])]
        return ids, np.concatenate([[0], ends])[first]


def _segment(doc_ids: list[np.ndarray], sizes: list[np.ndarray], ids: list[np.ndarray]) -> bytes:
    docs, counts, ids = np.concatenate(doc_ids), np.concatenate(sizes), np.concatenate(ids)
    directory = zlib.compress(docs.astype("<i8").tobytes() + counts.astype("<i8").tobytes())
    code = range_coder.encode(ids)
    return _HEAD.pack(_MAGIC, len(docs), len(ids), len(directory), len(code), zlib.crc32(directory)) + directory + code


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Tokenise whole texts, end each document with ``end_id`` and write the ids in ascending ``doc_id`` order.

    Each file holds a range of document ids.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(tokenizer_path)
        held: tuple[list, list, list] = ([], [], [])
        n = 0
        for batch in batches:
            for part in slices(batch):
                ids, first = tokenizer.encode(part.column("text"))
                held[0].append(part.column("doc_id").to_numpy())
                held[1].append(np.diff(first) + 1)
                held[2].append(np.insert(ids, first[1:], end_id))
                n += len(held[2][-1])
                if n >= SEGMENT_IDS:
                    yield pa.record_batch([pa.array([_segment(*held)], pa.binary())], names=["segment"])
                    held, n = ([], [], []), 0
        if n:
            yield pa.record_batch([pa.array([_segment(*held)], pa.binary())], names=["segment"])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, "segment binary").select(F.col("segment").cast("string")).write.option("lineSep", "\n").text(path)


def read_segments(data: memoryview) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(document ids, numbers of token ids, all token ids) of each segment of a file."""
    at = 0
    while at < len(data):
        magic, n_docs, n_ids, n_directory, n_code, check = _HEAD.unpack_from(data, at)
        at += _HEAD.size
        directory, code = data[at:at + n_directory], data[at + n_directory:at + n_directory + n_code]
        at += n_directory + n_code + 1
        if magic != _MAGIC or len(code) != n_code or zlib.crc32(directory) != check:
            raise ValueError("damaged segment")
        numbers = np.frombuffer(zlib.decompress(directory), "<i8")
        yield numbers[:n_docs], numbers[n_docs:], range_coder.decode(bytes(code), n_ids)


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """Per document, decoded from the files: doc_id, start, n_tokens and the checksum of its ids.

    ``start`` counts the ids of all documents before it. Files know the position within themselves; a running
    sum over one row per file gives the rest.
    """
    schema = "file string, doc_id long, local long, n_tokens long, ids_crc32 long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("path"), batch.column("content")):
                before = 0
                for docs, sizes, ids in read_segments(memoryview(content.as_buffer())):
                    ends = np.cumsum(sizes)
                    raw = memoryview(ids.astype("<u4").tobytes())
                    sums = [zlib.crc32(raw[4 * a:4 * b]) for a, b in zip((ends - sizes).tolist(), ends.tolist())]
                    yield pa.record_batch([pa.array([name.as_py()] * len(docs)), pa.array(docs), pa.array(before + ends - sizes),
                                           pa.array(sizes), pa.array(sums, pa.int64())],
                                          names=["file", "doc_id", "local", "n_tokens", "ids_crc32"])
                    before += int(ends[-1])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")
    rows = materialise(files.mapInArrow(run, schema))
    per_file = rows.groupBy("file").agg(F.min("doc_id").alias("lowest"), F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("lowest").rowsBetween(Window.unboundedPreceding, -1)
    bases = per_file.select("file", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base"))
    return rows.join(bases, "file").select("doc_id", (F.col("base") + F.col("local")).alias("start"), "n_tokens", "ids_crc32")
