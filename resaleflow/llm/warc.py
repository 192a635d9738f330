r"""WARC archives: write pages, give every record a gzip member of its own, and index them.

``write_pages`` writes one WARC record per page with Spark's text writer and gzip, so that each file
is a single compressed stream, as many crawlers leave them. Such a file can only be read from its start.
``normalise`` inflates every file once as a stream, compresses each record as its own
member and writes, beside the new archives, an index with the byte range of each record.

The text writer copies bytes as they are and ends each row with a separator, which is used up here:
a record ends with CR LF CR LF, of which the separator is the last byte; a gzip member
ends with the highest byte of its length, which is 0 below 16 MB. After a longer record
comes an empty member, which ends in 0 too. So the files are plain WARC and plain multi-member gzip.

Defined cases: a NULL page is an empty payload; equal payloads of at least ``min_revisit`` bytes become
revisits of the one with the smallest id; equal ids make records of their own; an empty table gives
archives without records. Columns other than ``page_id``, ``url`` and ``html`` are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_CRLF = "\r\n"
_RECORDS_PER_FILE = 20_000
_EMPTY_MEMBER = zlib.compressobj(9, zlib.DEFLATED, 31).flush()
_CHUNK = 1 << 20
INDEX_SCHEMA = ("archive string, offset long, length long, page_id long, payload_bytes long, payload_digest string, "
                "record_type string, refers_to long")


def page_records(pages: DataFrame, min_revisit: int = 100) -> DataFrame:
    """One WARC record per page, as a string column ``record`` that lacks its last line feed."""
    body = F.coalesce("html", F.lit(""))
    slim = pages.select("page_id", F.sha2(body.cast("binary"), 256).alias("digest"), F.octet_length(body).alias("size"))
    first = slim.where(F.col("size") >= min_revisit).groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
    first = first.where("n > 1").select("digest", "first_id")
    rows = pages.select("page_id", "url", body.alias("body")).withColumn("digest", F.sha2(F.col("body").cast("binary"), 256))
    rows = rows.join(first, "digest", "left")
    revisit = F.col("first_id").isNotNull() & (F.col("first_id") != F.col("page_id"))
    uri = F.regexp_replace(F.coalesce("url", F.lit("")), r"[\x00-\x20\x7F]", "")
    payload = F.when(revisit, F.lit("")).otherwise(F.col("body"))

    def record_id(page: F.Column) -> F.Column:
        return F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))

    lines = F.concat_ws(
        _CRLF, F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), record_id(F.col("page_id"))),
        F.concat(F.lit("WARC-Target-URI: "), uri),
        F.lit("WARC-Date: 1970-01-01T00:00:00Z"),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
        F.concat(F.lit("X-Payload-Length: "), F.octet_length("body").cast("string")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), record_id(F.col("first_id")))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.concat(F.lit("Content-Length: "), F.octet_length(payload).cast("string")))
    return rows.select(F.concat(lines, F.lit(_CRLF * 2), payload, F.lit("\r\n\r")).alias("record"))


def write_pages(pages: DataFrame, path: str, min_revisit: int = 100) -> None:
    """Write pages as WARC files, each one gzip stream."""
    records = page_records(pages, min_revisit)
    records.write.option("compression", "gzip").option("lineSep", "\n").option("maxRecordsPerFile", _RECORDS_PER_FILE).text(path)


def _inflated(data: pa.Buffer) -> Iterator[bytes]:
    """Pieces of a gzip file's content; any number of members."""
    view, at = memoryview(data), 0
    while at < len(view):
        stream = zlib.decompressobj(31)
        while not stream.eof and at < len(view):
            piece = view[at:at + _CHUNK]
            out = stream.decompress(piece, _CHUNK * 8)
            while stream.unconsumed_tail:
                yield out
                out = stream.decompress(stream.unconsumed_tail, _CHUNK * 8)
            at += len(piece) - len(stream.unused_data)
            yield out
        if not stream.eof:
            raise ValueError("gzip stream ends early")


def read_records(data: pa.Buffer) -> Iterator[tuple[dict, bytes, bytes]]:
    """(headers, payload, whole record) of each record of a gzip-compressed WARC file, one at a time."""
    pieces, rest = _inflated(data), bytearray()

    def fill(n: int) -> bool:
        while len(rest) < n:
            piece = next(pieces, None)
            if piece is None:
                return False
            rest.extend(piece)
        return True

    while fill(1):
        end = rest.find(b"\r\n\r\n")
        while end < 0:
            if not fill(len(rest) + 1):
                raise ValueError("WARC header without an end")
            end = rest.find(b"\r\n\r\n")
        head = bytes(rest[:end]).decode("utf-8").split(_CRLF)
        headers = {k.lower(): v for k, _, v in (line.partition(": ") for line in head[1:])}
        size = int(headers["content-length"])
        if not fill(end + 8 + size) or rest[end + 4 + size:end + 8 + size] != b"\r\n\r\n":
            raise ValueError("WARC record ends early")
        yield headers, bytes(rest[end + 4:end + 4 + size]), bytes(rest[:end + 8 + size])
        del rest[:end + 8 + size]


def _member(record: bytes) -> bytes:
    """A gzip member that holds one record and ends with a zero byte."""
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    member = pack.compress(record) + pack.flush()
    return member if member.endswith(b"\0") else member + _EMPTY_MEMBER


def normalise(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rewrite archives with a gzip member per record, under ``target``/warc, and return the new index.

    The index lies under ``target``/index as Parquet: archive, byte offset and length of each record, and
    what its headers say. It is read off the new archives, which proves that each byte range stands alone.
    """

    def members(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                held, size = [], 0
                for _, _, record in read_records(batch.column("content")[row].as_buffer()):
                    held.append(_member(record)[:-1])
                    size += len(held[-1])
                    if size > 8 * _CHUNK:
                        yield pa.record_batch([pa.array(held, pa.binary())], names=["member"])
                        held, size = [], 0
                if held:
                    yield pa.record_batch([pa.array(held, pa.binary())], names=["member"])

    files = _files(spark, source).select("content").mapInArrow(members, "member binary")
    files.select(F.col("member").cast("string")).write.option("lineSep", "\0").text(f"{target}/warc")
    _files(spark, f"{target}/warc").select("path", "content").mapInArrow(_index, INDEX_SCHEMA).write.parquet(f"{target}/index")
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{target}/index")


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index rows of whole archives: each member is inflated alone and its payload checked against its digest."""
    import hashlib

    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content")):
            view, at, rows = memoryview(content.as_buffer()), 0, []
            while at < len(view):
                stream, start = zlib.decompressobj(31), at
                record = bytearray()
                while not stream.eof:
                    piece = view[at:at + 65536]
                    record += stream.decompress(piece)
                    at += len(piece) - len(stream.unused_data)
                if not record:  # the empty member after a very long record
                    rows[-1]["length"] += at - start
                    continue
                headers, payload, _ = next(read_records(pa.py_buffer(view[start:at])))
                kind, digest = headers["warc-type"], headers["warc-payload-digest"].partition(":")[2]
                if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
                    raise ValueError(f"payload differs from its digest at byte {start}")
                refers = headers.get("warc-refers-to")
                rows.append({
                    "archive": path.as_py(), "offset": start, "length": at - start,
                    "page_id": int(headers["warc-record-id"][10:-1]), "payload_bytes": int(headers["x-payload-length"]),
                    "payload_digest": digest, "record_type": kind, "refers_to": int(refers[10:-1]) if refers else None})
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=_INDEX_ARROW)


_INDEX_ARROW = pa.schema([("archive", pa.string()), ("offset", pa.int64()), ("length", pa.int64()), ("page_id", pa.int64()),
                          ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()),
                          ("refers_to", pa.int64())])
