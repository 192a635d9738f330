"""Exact top-k inner products over integer vectors, by a three-phase uniform threshold.

Every vector is cut into slices of its components, and a score is the sum of one
partial score per slice. For each query:

1. every task sends the rows that lead one of its slices, with their scores;
   the k-th highest of those scores is a safe cutoff: the answer has no lower one;
2. the cutoff is shared out evenly over the slices, as excess over the slice's mean, and
   sent back. A row can only reach the cutoff if some slice reaches its share,
   so each task sends just the rows that do;
3. the scores of the rows sent are resolved over all slices, and the k best stay.

Equal vectors are searched once: a class keeps its k + 1 smallest ids, enough for any query, so
thousands of copies of a vector don't become thousands of rows per query.
Queries go out in blocks of a fixed size; each block meets all rows.

Defined cases: vectors that are NULL or hold a NULL or non-finite component take no part, as
queries or as candidates; ties go to the smaller id; a table with one vector or none gives no rows;
vectors of another length than the block's score only against their own length. Only ``vec_id`` and
``embedding`` are read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from resaleflow.llm.components import materialise

SLICES = 2
#: Queries broadcast at once: 4096 vectors of 1,000 components are 32 MB.
QUERY_BLOCK = 4096


def integer_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, v): components as floor(scale * x); rows without a usable vector are left out."""
    x = F.col("embedding").cast("array<double>")
    bad = F.exists(x, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    usable = embeddings.where(F.col("embedding").isNotNull() & ~F.coalesce(bad, F.lit(True)) & (F.size("embedding") > 0))
    return usable.select("vec_id", F.transform(x, lambda c: F.floor(c * scale).cast("long")).alias("v"))


def _matrix(column: pa.Array) -> np.ndarray:
    """List column of equal lengths as a matrix of doubles; sums of products stay exact below 2^53."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _partial_scores(queries: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, list[np.ndarray]]]:
    """For runs of 256 queries, the first one's number and a (query, row) matrix of partial scores per slice."""
    for at in range(0, len(queries), 256):
        q = np.array_split(queries[at:at + 256], SLICES, axis=1)
        yield at, [a @ b.T for a, b in zip(q, np.array_split(rows, SLICES, axis=1))]


def _leaders(classes: DataFrame, queries, k: int) -> DataFrame:
    """Phase 1: for each query and slice, the k rows of every batch with the best partial scores, and their full scores."""

    def run(batches):
        q = queries.value
        for batch in batches:
            m = _matrix(batch.column("v"))
            ids = batch.column("first_id").to_numpy()
            n = min(k, len(ids))
            for at, parts in _partial_scores(q, m):
                for part in parts:
                    lead = np.argpartition(-part, n - 1, axis=1)[:, :n]
                    score = np.take_along_axis(sum(parts), lead, axis=1)
                    yield pa.record_batch([pa.array(np.repeat(at + np.arange(len(part)), n)), pa.array(ids[lead].ravel()),
                                           pa.array(score.ravel().astype(np.int64))], names=["query", "first_id", "score"])

    return classes.mapInArrow(run, "query long, first_id long, score long")


def _sufficient(classes: DataFrame, queries, shares) -> DataFrame:
    """Phase 2: every row with a slice that reaches the slice's share of the query's cutoff."""

    def run(batches):
        q, share = queries.value, shares.value
        for batch in batches:
            m = _matrix(batch.column("v"))
            for at, parts in _partial_scores(q, m):
                reach = [part >= share[at:at + len(part), s:s + 1] for s, part in enumerate(parts)]
                query, row = np.nonzero(np.logical_or.reduce(reach))
                if len(row):
                    hit = batch.take(pa.array(row))
                    yield pa.RecordBatch.from_arrays([pa.array(at + query), hit.column("v"), hit.column("ids")], names=["query", "v", "ids"])

    return classes.mapInArrow(run, "query long, v array<long>, ids array<long>")


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """query_id, rank, vec_id and score of each query's k best other vectors.

    ``vectors`` and ``queries`` hold (vec_id, v) with v an array of longs; a query's own id is no candidate of it.
    """
    spark = vectors.sparkSession
    # Each task keeps k + 1 ids of a vector before the shuffle, so copies never meet in one task.
    smallest = Window.partitionBy("v").orderBy("vec_id")
    few = vectors.withColumn("r", F.row_number().over(smallest)).where(F.col("r") <= k + 1)
    classes = materialise(few.groupBy("v").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")).withColumn("first_id", F.col("ids")[0]))
    asked = queries.groupBy("v").agg(F.min("vec_id").alias("asked_id"))
    asked = materialise(asked.withColumn("width", F.size("v")))
    blocks = asked.groupBy("width").agg(F.count(F.lit(1)).alias("n")).collect()
    found = None
    for width, n in blocks:
        same = classes.where(F.size("v") == width).select("v", "ids", "first_id")
        parts = -(-n // QUERY_BLOCK)
        for part in range(parts):
            block = asked.where((F.col("width") == width) & (F.pmod(F.xxhash64("v"), F.lit(parts)) == part)).select("v").toArrow()
            if not block.num_rows:
                continue
            matrix = _matrix(block.column("v").combine_chunks())
            sent = spark.sparkContext.broadcast(matrix)
            leaders = _leaders(same, sent, k + 1).distinct()
            best = Window.partitionBy("query").orderBy(F.desc("score"))
            cut = leaders.withColumn("r", F.row_number().over(best)).where(F.col("r") <= k + 1).groupBy("query").agg(
                F.min("score").alias("cut"), F.count(F.lit(1)).alias("n")).toPandas().set_index("query")
            cut = np.array([cut["cut"][i] if cut["n"][i] > k else -np.inf for i in range(len(matrix))])
            mean = np.array(same.select(*[F.avg(F.col("v")[i]) for i in range(width)]).first(), dtype=np.float64)
            center = np.stack([a @ b for a, b in zip(np.array_split(matrix, SLICES, axis=1), np.array_split(mean, SLICES))], axis=1)
            # A hundredth less than the share covers rounding of the means; scores are whole numbers.
            share = center + (cut - center.sum(axis=1))[:, None] / SLICES - 0.01
            rows = _sufficient(same, sent, spark.sparkContext.broadcast(share))
            lookup = spark.createDataFrame(pa.table({"query": np.arange(len(matrix)), "q": block.column("v")}))
            exact = F.aggregate(F.zip_with("q", "v", lambda a, b: a * b), F.lit(0).cast("long"), lambda a, b: a + b)
            scored = rows.join(F.broadcast(lookup), "query").select("q", exact.alias("score"), F.explode("ids").alias("vec_id"))
            top = Window.partitionBy("q").orderBy(F.desc("score"), "vec_id")
            scored = scored.withColumn("r", F.row_number().over(top)).where(F.col("r") <= k + 1).drop("r")
            found = scored if found is None else found.union(scored)
    if found is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    each = queries.select(F.col("vec_id").alias("query_id"), F.col("v").alias("q")).join(found, "q").where("query_id <> vec_id")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")).cast("int")
    return each.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
