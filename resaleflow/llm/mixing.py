"""Mix document sources to target weights with fixed-length blocks of words.

Every source is packed end to end into blocks of a fixed number of words. Its
target says how many block slots it gets in the mix. The slots of a source fall
on the output shards as one multinomial draw, and a pseudorandom permutation of
the source's block numbers says which block fills which slot, so blocks are
found by joining on (source, block number). A source is used up before any of
its blocks repeats. All of it is DataFrame work: no Python runs on executors.

Defined cases: a NULL or blank text has size 0 and is never taken; a NULL
source is a source of its own, last in order; an empty table gives an empty
mix; equal ``doc_id`` values are kept apart only by their text, so ids should
be unique. Other columns of the input pass through ``mixed_documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from resaleflow.llm.words import WORD

BLOCK_WORDS = 128
WEIGHTS = (3, 1, 2)
TOTAL_SHARE = 1.5
MAX_REPEATS = 2
SHARD_BLOCKS = 4096
_RUN_ROWS = 20_000
_SEED = 20_24


def document_sizes(docs: DataFrame) -> DataFrame:
    """doc_id, source and the number of words of each text."""
    words = F.regexp_count(F.col("text"), F.lit(WORD))
    return docs.select("doc_id", "source", F.coalesce(words, F.lit(0)).cast("long").alias("size"))


def source_targets(sizes: DataFrame, weights=WEIGHTS, total_share=TOTAL_SHARE, max_repeats=MAX_REPEATS) -> DataFrame:
    """One row per source with its size, weight and target number of words.

    Targets are proportional to the weights, which repeat over the sources in
    code-point order (NULL last). A source stops at ``max_repeats`` times its size and
    what it can't take goes to the others by weight. Sources fill up in the order of
    room per weight, so running sums over that order find which ones are full.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").cast("long").alias("source_size"))
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(in_order) - 1) % len(weights) + 1).cast("int"))
    ranked = per_source.withColumn("weight", weight).withColumn("room", F.col("source_size") * F.lit(float(max_repeats)))
    by_room = Window.orderBy(F.col("room") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (
        F.sum("source_size").over(everything) * F.lit(float(total_share))
        - F.coalesce(F.sum("room").over(before), F.lit(0.0))
    ) / F.sum("weight").over(rest)
    ranked = ranked.withColumn("level", level)
    ranked = ranked.withColumn("open", F.col("level") * F.col("weight") < F.col("room"))
    shared = F.min(F.when(F.col("open"), F.struct(F.col("room") / F.col("weight"), F.col("level").alias("level")))).over(everything)
    target = F.when(F.col("open"), F.least(shared["level"] * F.col("weight"), F.col("room"))).otherwise(F.col("room"))
    return ranked.select("source", "source_size", "weight", target.alias("target"))


def document_spans(sizes: DataFrame) -> DataFrame:
    """Where each document starts in its source's word sequence.

    Documents are ordered by a hashed run number, then by id. Runs hold at most about
    20,000 documents at any size, so a source with a third of all rows is
    numbered by many tasks; only one row per run meets in the running sum of runs.
    """
    runs = sizes.count() // _RUN_ROWS + 1
    placed = sizes.withColumn("run", F.pmod(F.xxhash64("doc_id"), F.lit(runs)))
    run = Window.partitionBy("source", "run")
    up_to = run.orderBy("doc_id").rowsBetween(Window.unboundedPreceding, -1)
    inside = placed.withColumn("offset", F.coalesce(F.sum("size").over(up_to), F.lit(0)))
    totals = placed.groupBy("source", "run").agg(F.sum("size").alias("run_size"))
    earlier = Window.partitionBy("source").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select(F.col("source").alias("b_source"), F.col("run").alias("b_run"),
                          F.coalesce(F.sum("run_size").over(earlier), F.lit(0)).alias("base"))
    return inside.join(bases, (F.col("source").eqNullSafe(F.col("b_source"))) & (F.col("run") == F.col("b_run"))).select(
        "doc_id", "source", "size", (F.col("base") + F.col("offset")).alias("start"))


def block_pieces(spans: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """One row per document and block that it lies in: the words of the document from ``skip`` on that the block holds."""
    b = F.lit(block_words)
    end = F.col("start") + F.col("size")
    blocks = F.sequence(F.floor(F.col("start") / b), F.floor((end - 1) / b))
    rows = spans.where("size > 0").select("doc_id", "source", "size", "start", F.explode(blocks).alias("block"))
    lo = F.greatest(F.col("start"), F.col("block") * b)
    hi = F.least(end, (F.col("block") + 1) * b)
    return rows.select("doc_id", "source", "size", "block", (lo - F.col("start")).alias("skip"), (hi - lo).alias("words"))


def slot_plan(targets: DataFrame, block_words: int = BLOCK_WORDS, max_repeats: int = MAX_REPEATS,
              shard_blocks: int = SHARD_BLOCKS, seed: int = _SEED) -> DataFrame:
    """One row per slot of the mix: source, block number and output shard.

    A slot's shard is a seeded uniform draw, so the counts of a source over the
    shards are a multinomial draw whose total is the source's target. Slot q of a pass over the
    source takes block (a q + b) mod n. That is a permutation because a is a prime that doesn't divide
    n; no number of blocks below 10^18 is a multiple of all three primes.
    """
    b = F.lit(block_words)
    n = F.ceil(F.col("source_size") / b).cast("long")
    # The last block of a source isn't full, which matters for small ones; each source with a target gets a slot at least.
    slots = F.greatest(F.round(F.col("target") * n / F.col("source_size")), F.ceil(F.least("target", F.lit(1)))).cast("long")
    sized = targets.where("source_size > 0").select(
        "source", n.alias("n"), F.least(slots, n * max_repeats).alias("slots"))
    sized = sized.withColumn("shards", F.greatest(F.lit(1), F.ceil(F.sum("slots").over(Window.partitionBy()) / shard_blocks)))
    # Slots come from a two-level sequence so that no array grows with the source.
    runs = sized.where("slots > 0").withColumn("run", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("slots") - 1) / 1000))))
    runs = runs.repartition("source", "run")
    slot = F.explode(F.sequence(F.col("run") * 1000, F.least(F.col("run") * 1000 + 999, F.col("slots") - 1)))
    slots = runs.select("source", "n", "shards", slot.alias("slot"))
    turn = F.floor(F.col("slot") / F.col("n"))
    shift = F.pmod(F.xxhash64("source", turn, F.lit(seed)), F.col("n"))
    prime = F.coalesce(*[F.when(F.col("n") % p != 0, F.lit(p)) for p in (1_000_003, 1_000_033, 1_000_037)])
    block = F.pmod(F.pmod(F.col("slot"), F.col("n")) * prime + shift, F.col("n"))
    shard = F.pmod(F.xxhash64("source", "slot", F.lit(seed + 1)), F.col("shards"))
    return slots.select("source", block.alias("block"), shard.alias("shard"))


def mixed_pieces(docs: DataFrame, **options) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Sizes, source targets, and every piece of a document with the number of times that the mix takes it."""
    sizes = document_sizes(docs)
    targets = source_targets(sizes)
    taken = slot_plan(targets, **options).groupBy("source", "block").agg(F.count(F.lit(1)).alias("copies"))
    taken = taken.select(F.col("source").alias("t_source"), F.col("block").alias("t_block"), "copies")
    pieces = block_pieces(document_spans(sizes))
    # Both sides grow with the corpus but compress so well in the shuffle that one would look small enough to broadcast.
    pieces = pieces.join(taken.hint("merge"), F.col("source").eqNullSafe(F.col("t_source")) & (F.col("block") == F.col("t_block")))
    return sizes, targets, pieces.select("doc_id", "size", "skip", "words", "copies")


def mixture_report(docs: DataFrame) -> DataFrame:
    """Per document: its size, its source's size and target, and how many of its words the mix takes."""
    sizes, targets, pieces = mixed_pieces(docs)
    taken = pieces.groupBy("doc_id").agg(F.sum(F.col("words") * F.col("copies")).alias("taken"))
    per_source = targets.select(F.col("source").alias("t_source"), "source_size", "target")
    return (
        sizes.join(per_source, F.col("source").eqNullSafe(F.col("t_source")))
        .join(taken.hint("merge"), "doc_id", "left")
        .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents as the mix takes them, with all their columns.

    A document taken whole keeps its text, once or twice over with a line feed between;
    of others the taken words remain, in order. Documents of which nothing is taken go.
    """
    _, _, pieces = mixed_pieces(docs)
    plan = pieces.groupBy("doc_id").agg(
        F.min("copies").alias("least"), F.max("copies").alias("most"), F.sum("words").alias("covered"),
        F.first("size").alias("size"), F.sort_array(F.collect_list(F.struct("skip", "words", "copies"))).alias("parts"))
    whole = (F.col("covered") == F.col("size")) & (F.col("least") == F.col("most"))
    plan = plan.select(F.struct("doc_id", "most", "parts", whole.alias("whole")).alias("plan"))
    # The documents' own columns are kept in a struct, so their names can't clash with those used here.
    rows = docs.select(F.struct(*docs.columns).alias("doc")).join(plan, F.col("doc.doc_id") == F.col("plan.doc_id"))
    rows = rows.withColumn("words", F.when(~F.col("plan.whole"), F.regexp_extract_all(F.col("doc.text"), F.lit(f"({WORD})"), F.lit(1))))
    most = F.col("plan.most").cast("int")

    def part(turn: Column) -> Column:
        pieces_now = F.filter("plan.parts", lambda p: p["copies"] >= turn)
        cut_out = F.transform(pieces_now, lambda p: F.slice(F.col("words"), (p["skip"] + 1).cast("int"), p["words"].cast("int")))
        return F.array_join(F.flatten(cut_out), " ")

    again = F.array_join(F.array_repeat(F.col("doc.text"), most), "\n")
    cut = F.array_join(F.transform(F.sequence(F.lit(1), most), part), "\n")
    text = F.when(F.col("plan.whole"), again).otherwise(cut).alias("text")
    return rows.select(*[text if c == "text" else F.col("doc").getField(c).alias(c) for c in docs.columns])
