"""Exact Jaccard self-join of documents on five-word shingles, with token-combination prefixes.

Two documents are linked when the Jaccard similarity of their shingle sets is at
least 0.75. The steps:

1. Documents with equal sets form a class; the smallest id stands for it.
2. Shingles get one global order: rare ones first, then frequent ones, each by hash. If two sets are
   similar enough, few shingles lie in only one of them, so the smallest common one stands early
   in both. Where it is rare, it alone is an index key. Where it is frequent, all common ones are;
   then two *neighbouring* common shingles must stand somewhat later, and such pairs are the keys.
   Both prefixes follow from counting the shingles that are not common, so no link is missed.
3. Documents that share a key are candidates. Within a key the members are compared with a
   few of them first, which joins large groups of near copies without listing all pairs. Pairs
   still in different groups then are compared one by one.
4. A bitmap per document, two bits wide per shingle, bounds the number of shingles not in common
   from below and discards most candidates. The rest are compared on their full sets. Where whole groups
   meet, a short bitmap of fixed width does so within the join, so texts that merely hold
   the same passage give no rows.

Defined cases: NULL, empty or blank texts have no shingles and no links; texts of under five words
have their whole word sequence as the only shingle; repeated rows are copies of each other; an empty
table gives an empty result. Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from resaleflow.llm.components import components, materialise
from resaleflow.session import job_dir
from resaleflow.llm.words import hash_words, mix, shingles, slices

#: A shingle is frequent when more documents hold it than this, or than a millionth of all counted ones.
FREQUENT = 64
_MAX_FREQUENT = 1 << 20
_STAR_ROUNDS = 3
#: 64-bit words of the short bitmap; it tells sets of up to some 900 shingles apart.
_SKETCH = 8
_MAX_SENT = 1 << 20
_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_EVEN = np.uint64(0xFFFFFFFFFFFFFFFE)


def _sets(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct shingles) of each row of a batch that has any."""
    words, first = hash_words(batch.column("text"))
    tokens, begin = shingles(words, first)
    for row in np.flatnonzero(np.diff(begin)):
        yield row, np.unique(tokens[begin[row]:begin[row + 1]])


def _bitmap(tokens: np.ndarray) -> bytes:
    """Parities of the set's hashes in a power of two of bits, at least two per shingle.

    Bits that differ between two bitmaps show shingles that only one set has. A wider
    bitmap folds to a narrower one by exclusive or of its halves.
    """
    bits = max(64, 1 << (2 * len(tokens) - 1).bit_length())
    odd = np.bincount((tokens & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").tobytes()


def _sketch(tokens: np.ndarray) -> np.ndarray:
    """The bitmap of ``_bitmap`` at a fixed width, as 64-bit words."""
    odd = np.bincount((tokens & np.uint64(64 * _SKETCH - 1)).astype(np.int64), minlength=64 * _SKETCH) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64)


def _digest(tokens: np.ndarray) -> tuple[int, int]:
    """128 bits that identify a set."""
    a = np.add.reduce(mix(tokens + _GAMMA))
    b = np.bitwise_xor.reduce(mix(tokens ^ (_GAMMA << np.uint64(1))) * _GAMMA)
    return int(a.view(np.int64)), int(b.view(np.int64))


def shingle_profiles(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """doc_id, n_shingles, number of rare keys, two digest columns and both bitmaps (NULL without shingles) of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def run(batches):
        for batch in batches:
            for part in slices(batch):
                n = part.num_rows
                size, rare, d1, d2 = (np.zeros(n, np.int64) for _ in range(4))
                bits: list = [None] * n
                sketch: list = [None] * n
                for row, tokens in _sets(part):
                    size[row], bits[row], sketch[row] = len(tokens), _bitmap(tokens), _sketch(tokens)
                    rare[row] = len(np.unique(k := _keys(tokens, shared.value))) - len(np.unique(k[k % np.uint64(2) == 1]))
                    d1[row], d2[row] = _digest(tokens)
                none = size == 0
                columns = [part.column("doc_id"), pa.array(size), pa.array(rare), pa.array(d1, mask=none), pa.array(d2, mask=none),
                           pa.array(bits, pa.binary()), pa.array(sketch, pa.list_(pa.int64()))]
                yield pa.record_batch(columns, names=["doc_id", "n_shingles", "rare_keys", "d1", "d2", "bits", "sketch"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, rare_keys long, d1 long, d2 long, bits binary, sketch array<long>")


def frequent_shingles(docs: DataFrame) -> np.ndarray:
    """Sorted hashes of the shingles that many documents hold; at most 2^20 (8 MB) at any size.

    Tasks count locally and leave out what they saw once, so a shingle on the edge may be missed.
    Which shingles count as frequent changes the work of the join, never its result.
    """

    def run(batches):
        seen: set = set()
        kept = []
        held = 0

        def flush():
            tokens, counts = np.unique(np.concatenate(kept), return_counts=True)
            more = counts > 1
            return pa.record_batch([pa.array(tokens[more].view(np.int64)), pa.array(counts[more])], names=["token", "n"])

        for batch in batches:
            for part in slices(batch):
                for _, tokens in _sets(part):
                    key = _digest(tokens)
                    if key not in seen:
                        seen.add(key)
                        kept.append(tokens)
                        held += len(tokens)
                if held > 8_000_000:
                    yield flush()
                    kept, held = [], 0
        if kept:
            yield flush()

    counts = docs.select("text").mapInArrow(run, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    counts = materialise(counts.where(F.col("n") > FREQUENT))
    total = counts.agg(F.sum("n")).first()[0] or 0
    rows = counts.where(F.col("n") > total / _MAX_FREQUENT).select("token").toPandas()
    return np.sort(rows["token"].to_numpy(np.int64).view(np.uint64))


def _keys(tokens: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """Index keys of one set: single rare shingles, then pairs of neighbouring frequent ones.

    With similarity 3/4 or more, at most n/4 shingles of a set of n are not common. The smallest
    common one is thus among the first n/4 + 1. Before the first two neighbouring common ones,
    each common one is followed by one that isn't; that makes n/2 shingles of the set at most.
    Keys of rare shingles are even, the others odd.
    """
    n = len(tokens)
    if len(frequent):
        at = np.searchsorted(frequent, tokens)
        often = frequent[np.minimum(at, len(frequent) - 1)] == tokens
    else:
        often = np.zeros(n, dtype=bool)
    rare = tokens[~often][:n // 4 + 1] & _EVEN
    n_rare = n - int(often.sum())
    if n_rare > n // 4:
        return rare
    late = tokens[often][:max(0, n // 2 + 2 - n_rare)]
    # The two neighbours may not exist in sets of under 8, so these have single shingles as keys. Sets of 8 and 9 can be linked
    # with smaller and with larger ones and have both kinds.
    single = late | np.uint64(1) if n < 10 else late[:0]
    pairs = mix(late[:-1] * _GAMMA + late[1:]) | np.uint64(1) if n >= 8 else late[:0]
    return np.concatenate([rare, single, pairs])


def _buckets(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """(key, doc_id) for every key that two different sets have in common.

    Tasks group their own rows first: one row per key leaves a task, with its smallest member and the
    list of the others, so a key held by a third of all documents has one row per task in the shuffle.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequent)
    kind = pa.list_(pa.int64())

    def flush(kept: list, ids: list) -> pa.RecordBatch:
        keys = np.concatenate(kept)
        owner = np.repeat(np.array(ids, np.int64), [len(k) for k in kept])
        order = np.argsort(keys, kind="stable")
        keys, owner = keys[order], owner[order]
        head = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        rest = np.delete(owner, head)
        more = np.diff(np.concatenate([head, [len(keys)]])) - 1
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(more)]), pa.int32()), pa.array(rest),
                                         mask=pa.array(more == 0))
        return pa.record_batch([pa.array(keys[head].view(np.int64)), pa.array(owner[head]), lists.cast(kind)],
                               names=["key", "doc_id", "others"])

    def run(batches):
        seen: set = set()
        kept, ids, held = [], [], 0
        for batch in batches:
            for part in slices(batch):
                doc_ids = part.column("doc_id").to_numpy(zero_copy_only=False)
                for row, tokens in _sets(part):
                    digest = _digest(tokens)
                    if digest in seen:
                        continue
                    seen.add(digest)
                    kept.append(np.unique(_keys(tokens, shared.value)))
                    ids.append(doc_ids[row])
                    held += len(kept[-1])
                if held > 4_000_000:
                    yield flush(kept, ids)
                    kept, ids, held = [], [], 0
        if kept:
            yield flush(kept, ids)

    rows = docs.select("doc_id", "text").mapInArrow(run, "key long, doc_id long, others array<long>")
    key = Window.partitionBy("key")
    rows = rows.withColumn("lo", F.min("doc_id").over(key)).withColumn("hi", F.max("doc_id").over(key))
    rows = rows.where((F.col("lo") < F.col("hi")) | F.col("others").isNotNull())
    members = F.concat(F.array("doc_id"), F.coalesce("others", F.array().cast("array<long>")))
    return rows.select("key", F.explode(members).alias("doc_id"))


def _distinct_buckets(members: DataFrame, profiles: DataFrame) -> DataFrame:
    """(key, doc_id, n, lone) over classes: one key for each different set of members.

    Near copies share hundreds of keys, mostly with the same members, and each would give the same pairs. ``lone`` counts the
    rare keys that a class shares with no other. Other texts may hold these shingles beyond their own keys, so it only hints at
    how much of a text is its own, and rules out no link.
    """
    members = materialise(members.select("key", F.col("class").alias("doc_id")).distinct())
    h = [F.xxhash64("doc_id", F.lit(seed)).cast("decimal(38,0)") for seed in (1, 2)]
    keys = members.groupBy("key").agg(F.count(F.lit(1)).alias("held_by"), F.sum(h[0]).alias("s1"), F.sum(h[1]).alias("s2")).where("held_by > 1")
    keys = materialise(keys)
    shared = members.where("key % 2 = 0").join(keys.select("key"), "key").groupBy("doc_id").agg(F.count(F.lit(1)).alias("shared"))
    one = keys.groupBy("held_by", "s1", "s2").agg(F.min("key").alias("key")).select("key")
    lone = profiles.join(shared, "doc_id").select("doc_id", F.col("n_shingles").alias("n"), (F.col("rare_keys") - F.col("shared")).alias("lone"))
    rest = profiles.join(shared, "doc_id", "left_anti").select("doc_id", F.col("n_shingles").alias("n"), F.col("rare_keys").alias("lone"))
    return members.join(one, "key").join(lone.union(rest), "doc_id").select("key", "doc_id", "n", "lone")


def _plausible(pairs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sizes and bitmaps allow a link."""

    def run(batches):
        for batch in batches:
            na, nb = (batch.column(c).to_numpy() for c in ("a_n", "b_n"))
            keep = np.zeros(batch.num_rows, dtype=bool)
            for i, (x, y) in enumerate(zip(batch.column("a_bits"), batch.column("b_bits"))):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                while len(x) > len(y):
                    x = x[:len(x) // 2] ^ x[len(x) // 2:]
                while len(y) > len(x):
                    y = y[:len(y) // 2] ^ y[len(y) // 2:]
                keep[i] = 7 * int(np.bitwise_count(x ^ y).sum()) <= na[i] + nb[i]
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    side = [bitmaps.select(F.col("doc_id").alias(s), F.col("n_shingles").alias(f"{s}_n"), F.col("bits").alias(f"{s}_bits")) for s in "ab"]
    sized = pairs.join(side[0], "a").join(side[1], "b")
    sized = sized.where("4 * least(a_n, b_n) >= 3 * greatest(a_n, b_n)")
    return sized.select("a", "b", "a_n", "b_n", "a_bits", "b_bits").mapInArrow(run, "a long, b long")


def _verified(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""

    def tokens_of(column):
        words, first = hash_words(column)
        return np.unique(shingles(words, first)[0])

    def run(batches):
        last, x = None, None
        for batch in batches:
            a, b = (batch.column(c).to_numpy() for c in "ab")
            keep = np.zeros(batch.num_rows, dtype=bool)
            for i in range(batch.num_rows):
                if a[i] != last:
                    last, x = a[i], tokens_of(batch.column("a_text").slice(i, 1))
                y = tokens_of(batch.column("b_text").slice(i, 1))
                both = len(x) + len(y) - len(np.union1d(x, y))
                keep[i] = 100 * both >= 75 * (len(x) + len(y) - both)
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    spark = docs.sparkSession
    at = job_dir(spark, "shingle-join")
    pairs.write.parquet(f"{at}/pairs")
    pairs = spark.read.schema("a long, b long").parquet(f"{at}/pairs")
    needed = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    if needed.count() <= _MAX_SENT:  # 16 MB; more ids are joined by a shuffle of the texts
        needed = F.broadcast(needed)
    docs.select("doc_id", "text").join(needed, "doc_id", "left_semi").write.parquet(f"{at}/texts")
    texts = spark.read.schema("doc_id long, text string").parquet(f"{at}/texts")
    a, b = (texts.select(F.col("doc_id").alias(s), F.col("text").alias(f"{s}_text")) for s in "ab")
    return pairs.join(b, "b").join(a, "a").select("a", "b", "a_text", "b_text").mapInArrow(run, "a long, b long")


def near_copies(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id of every document.

    component_id is the smallest doc_id that a document reaches over links, its own included.
    """
    frequent = frequent_shingles(docs)
    profiles = materialise(shingle_profiles(docs, frequent))
    classes = profiles.where("n_shingles > 0").groupBy("d1", "d2").agg(F.min("doc_id").alias("class"))
    profiles = materialise(profiles.join(classes, ["d1", "d2"], "left").select(
        "doc_id", "n_shingles", "rare_keys", "bits", "sketch", F.coalesce("class", "doc_id").alias("class")))
    of_class = profiles.select("doc_id", "class")
    bitmaps = profiles.where(F.col("doc_id") == F.col("class")).select("doc_id", "n_shingles", "bits")

    buckets = materialise(_distinct_buckets(_buckets(docs, frequent).join(of_class, "doc_id"), profiles))
    links, groups, turn = None, None, 0
    while True:
        members = buckets.withColumn("component", F.col("doc_id"))
        if groups is not None:
            members = buckets.join(groups, buckets["doc_id"] == groups["node"], "left").select(
                *buckets.columns, F.coalesce("component", "doc_id").alias("component"))
        # Near copies made from one text are often more like it than like each other. It has the fewest shingles of its own.
        first = F.col("lone") / F.col("n") if turn == 0 else F.lit(0.0)
        spread = members.groupBy("key").agg(
            F.min("component").alias("lo"), F.max("component").alias("hi"),
            F.min(F.struct(first.alias("f"), F.xxhash64("component", F.lit(turn)).alias("h"), "component", "doc_id", "n")).alias("hub"))
        spread = spread.where("lo < hi")
        if turn < _STAR_ROUNDS:
            others = spread.select("key", "hub.*").drop("f", "h")
        else:
            words = [F.col("sketch")[i].alias(f"s{i}") for i in range(_SKETCH)]
            sketches = profiles.where(F.col("doc_id") == F.col("class")).select("doc_id", *words)
            members = members.join(spread.select("key"), "key").join(sketches, "doc_id")
            others = members
        others = others.select("key", *[F.col(c).alias(f"o_{c}") for c in others.columns if c not in ("key", "lone")])
        may_link = "4 * least(n, o_n) >= 3 * greatest(n, o_n)"
        if turn == _STAR_ROUNDS:
            may_link += f" and 7 * ({' + '.join(f'bit_count(s{i} ^ o_s{i})' for i in range(_SKETCH))}) <= n + o_n"
        apart = "component <> o_component" if turn < _STAR_ROUNDS else "component < o_component"
        pairs = members.join(others, "key").where(f"{apart} and {may_link}")
        pairs = pairs.select(F.least("doc_id", "o_doc_id").alias("a"), F.greatest("doc_id", "o_doc_id").alias("b")).distinct()
        found = materialise(_verified(_plausible(pairs, bitmaps), docs))
        links = found if links is None else links.union(found)
        groups = components(links)
        turn += 1
        if turn > _STAR_ROUNDS:
            break
    found = groups.select(F.col("node").alias("class"), "component")
    return profiles.join(found, "class", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "class").alias("component_id"))


def without_near_copies(docs: DataFrame) -> DataFrame:
    """The documents, all columns kept, with one of each group of near copies: the one with the smallest id."""
    kept = near_copies(docs).where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id").alias("_kept"))
    return docs.join(kept, docs["doc_id"] == kept["_kept"], "left_semi")
