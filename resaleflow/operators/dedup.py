"""Keyed dedup with a defined winner.

Spark rows have no order, so the winner is picked by an explicit ingest order.
``max_by``/``min_by`` over a struct are partial aggregates: every map task keeps
only its best row per key before the shuffle, so a key repeated millions of
times moves one row per task, not all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedup_keep(df: DataFrame, keys: Sequence[str], order: Sequence[str], keep: str = "first") -> DataFrame:
    """One row per ``keys``: the first (or last) by ``order``, columns unchanged.

    Keys are compared exactly; NULL keys form their own group. Ties in
    ``order`` resolve to the full row, so the result is deterministic.
    """
    if keep not in ("first", "last"):
        raise ValueError("keep must be 'first' or 'last'")
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    ordering = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in others])
    row = F.struct(*[F.col(c) for c in others])
    pick = F.min_by if keep == "first" else F.max_by
    out = df.groupBy(*keys).agg(pick(row, ordering).alias("_row"))
    return out.select(*[F.col(k) for k in keys], "_row.*").select(*df.columns)


def dedup_keep_first(df: DataFrame, order=("snapshot_date", "row_seq")) -> DataFrame:
    """First row per (source, listing_id) in ingest order."""
    return dedup_keep(df, ["source", "listing_id"], order, "first")


def dedup_keep_last(df: DataFrame, order=("snapshot_date", "row_seq")) -> DataFrame:
    """Last row per (source, listing_id) in ingest order."""
    return dedup_keep(df, ["source", "listing_id"], order, "last")
