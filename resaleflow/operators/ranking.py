"""Distributed global order: positions, exact quantiles and per-group percentiles.

An unpartitioned window (``row_number().over(Window.orderBy(...))``) runs on a
single task. Instead, rows are range-partitioned on the sort key, numbered
inside each partition, and shifted by the row count of all earlier
partitions. Only one count per partition reaches the small offsets table, so
the work stays spread over the cluster.

The numbered data is checkpointed before the counts are taken, so positions
and offsets always come from the same evaluation even when an executor is
lost and a task re-runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from resaleflow.session import shared_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the partition id above bit 33


def cut_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder, computing it once.

    An eager checkpoint writes the rows as it computes them. They are not persisted before: a persisted plan keeps every
    shuffle partition, however small, and all later steps would start a task for each.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def global_positions(df: DataFrame, order_cols: Sequence[str | Column], name: str = "pos",
                     n_buckets: int | None = None) -> DataFrame:
    """Add a 0-based position in ascending ``order_cols`` order.

    The order must be total (unique keys) for positions to be deterministic.
    """
    spark = df.sparkSession
    shared_dir(spark)
    cols = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    # Without an explicit count, adaptive execution sizes the range partitions
    # (coalescing keeps neighbouring ranges together, so order is preserved).
    ranged = df.repartitionByRange(*cols) if n_buckets is None else df.repartitionByRange(n_buckets, *cols)
    ranged = ranged.sortWithinPartitions(*cols)
    mid = F.monotonically_increasing_id()
    numbered = ranged.select(
        "*",
        F.spark_partition_id().alias("_bucket"),
        (mid - F.shiftleft(F.spark_partition_id().cast("long"), _LOCAL_BITS)).alias("_local"),
    )
    numbered = cut_lineage(numbered)
    counts = numbered.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    # One row per bucket: the window runs over n_buckets rows only.
    offsets = counts.select(
        "_bucket",
        (F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna({"_offset": 0})
    out = numbered.join(F.broadcast(offsets), "_bucket")
    return out.withColumn(name, (F.col("_offset") + F.col("_local")).cast("long")).drop("_bucket", "_local", "_offset")


def exact_quantiles(df: DataFrame, col: str, probs: Sequence[float]) -> list[float | None]:
    """Exact quantiles of the non-NULL, non-NaN values of ``col``.

    Linear interpolation at position ``p (n - 1)`` of the ascending values. The
    values are ranked with :func:`global_positions`; only the rows at the wanted
    positions (two per probability at most) reach the driver. None for every
    probability when there are no values.
    """
    vals = df.select(F.col(col).cast("double").alias("v")).filter(F.col("v").isNotNull() & ~F.isnan("v"))
    shared_dir(df.sparkSession)
    n = vals.count()
    if n == 0:
        return [None for _ in probs]
    wanted = set()
    spots = []
    for p in probs:
        x = p * (n - 1)
        lo_i, hi_i = int(x // 1), min(int(-(-x // 1)), n - 1)
        wanted.update((lo_i, hi_i))
        spots.append((x, lo_i, hi_i))
    ranked = global_positions(vals.withColumn("_tie", F.monotonically_increasing_id()), ["v", "_tie"], "_p")
    got = {r["_p"]: r["v"] for r in ranked.filter(F.col("_p").isin(*sorted(wanted))).select("_p", "v").collect()}
    out = []
    for x, lo_i, hi_i in spots:
        lo, hi = got[lo_i], got[hi_i]
        out.append(lo + (x - lo_i) * (hi - lo))
    return out


def exact_quantile(df: DataFrame, col: str, p: float) -> float | None:
    """Exact ``p`` quantile of ``col``; see :func:`exact_quantiles`."""
    return exact_quantiles(df, col, [p])[0]


def grouped_percentiles(df: DataFrame, group_cols: Sequence[str], value: str, probs: dict[str, float],
                        count_name: str | None = "n") -> DataFrame:
    """Exact percentiles of ``value`` per group, interpolated at ``p (n - 1)``.

    Rows are first reduced to (group, value, count) by a partial aggregation,
    so a group's task handles its distinct values, not its rows; a hot group
    with many repeated prices stays small. NULL and NaN values are ignored.
    """
    g = list(group_cols)
    v = F.col(value).cast("double")
    counts = (
        df.select(*g, v.alias("_v"))
        .filter(F.col("_v").isNotNull() & ~F.isnan("_v"))
        .groupBy(*g, "_v")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    return percentiles_of_counts(counts, g, "_v", "_c", probs, count_name)


def percentiles_of_counts(counts: DataFrame, group_cols: Sequence[str], value: str, times: str, probs: dict[str, float],
                          count_name: str | None = "n") -> DataFrame:
    """As :func:`grouped_percentiles`, for a table that holds each value of a group once, with how often it occurs."""
    g = list(group_cols)
    counts = counts.select(*g, F.col(value).alias("_v"), F.col(times).alias("_c"))
    w_run = Window.partitionBy(*g).orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_all = Window.partitionBy(*g)
    cum = counts.select(*g, "_v", F.sum("_c").over(w_run).alias("_hi"), F.sum("_c").over(w_all).alias("_n"))
    aggs = [F.first("_n").alias("_n")]
    for name, p in probs.items():
        x = F.lit(p) * (F.col("_n") - 1)
        k = F.floor(x)
        at_k = F.min(F.when(F.col("_hi") > k, F.col("_v")))
        at_k1 = F.min(F.when(F.col("_hi") > k + 1, F.col("_v")))
        frac = F.first(x - k)
        aggs.append(at_k.alias(f"_{name}_lo"))
        aggs.append(F.coalesce(at_k1, at_k).alias(f"_{name}_hi"))
        aggs.append(frac.alias(f"_{name}_f"))
    res = cum.groupBy(*g).agg(*aggs)
    cols = [F.col(c) for c in g]
    if count_name:
        cols.append(F.col("_n").alias(count_name))
    for name in probs:
        lo, hi, f = F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_f")
        cols.append(F.when(f == 0, lo).otherwise(lo + f * (hi - lo)).alias(name))
    return res.select(*cols)


def group_positions(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str | Column],
                    name: str = "position") -> DataFrame:
    """Add a 1-based position within each group, in ascending ``order_cols`` order.

    A window partitioned by the group would sort a hot group on one task.
    Instead rows get a global position over (group, order) from range
    partitions, and each group's start is subtracted; the table of group
    starts has one row per group.
    """
    g = list(group_cols)
    ordered = global_positions(df, [*g, *order_cols], "_gpos")
    side = ordered.groupBy(*g).agg(F.min("_gpos").alias("_start"))
    cond = None
    for c in g:
        e = ordered[c].eqNullSafe(side[c])
        cond = e if cond is None else cond & e
    out = ordered.join(side, cond, "inner").select(ordered["*"], side["_start"])
    return out.withColumn(name, (F.col("_gpos") - F.col("_start") + 1).cast("int")).drop("_gpos", "_start")
