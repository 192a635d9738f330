"""The weighted training corpus: newest snapshots plus CSV sources, merged.

Flow per source: validate -> keep the last row per listing_id in ingest order.
Sources are then unioned and every row gets its source's weight divided by the
mean weight over all merged rows, so weights average one. Finally only
identifiable phones in a sane price band are kept (weights are not
renormalised after this filter).

The per-source weight table has one row per source; it is computed from
per-source counts and broadcast, so no step gathers rows on one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from resaleflow.functions.specs import model_family
from resaleflow.functions.text import blob
from resaleflow.operators.accessories import is_accessory
from resaleflow.operators.dedup import dedup_keep
from resaleflow.operators.validate import validate_listings
from resaleflow.schema import LISTING_COLUMNS
from resaleflow.sources.price_csv import price_csv_listings
from resaleflow.sources.resale_csv import resale_listings
from resaleflow.sources.snapshots import latest_snapshots
from resaleflow.operators.ranking import cut_lineage

SNAPSHOT_SOURCES: tuple[str, ...] = ("wallapop", "backmarket", "ebay")
ALL_SOURCES: tuple[str, ...] = (*SNAPSHOT_SOURCES, "ebay_archive", "ecommerce_us")
MIN_PRICE, MAX_PRICE = 50.0, 2500.0


@dataclass
class SourceFrame:
    """Listings of one source before validation, with the order that ranks its rows."""

    source: str
    rows: DataFrame
    order: Sequence[str]


def snapshot_frames(listing_snapshots: DataFrame, sources: Sequence[str] = SNAPSHOT_SOURCES) -> list[SourceFrame]:
    """The newest snapshot of each marketplace source, in one scan of the store."""
    latest = latest_snapshots(listing_snapshots, sources, required=False)
    return [SourceFrame("snapshots", latest, ("snapshot_date", "row_seq"))]


def csv_frames(price_csv_files: DataFrame, resale_rows: DataFrame) -> list[SourceFrame]:
    return [
        SourceFrame("ebay_archive", price_csv_listings(price_csv_files), ("ingest_order",)),
        SourceFrame("ecommerce_us", resale_listings(resale_rows), ("ingest_order",)),
    ]


def _merge_columns(df: DataFrame) -> DataFrame:
    keep = ["row_seq", "snapshot_date"]
    cols = [F.col(c) if c in df.columns else F.lit(None).alias(c) for c in LISTING_COLUMNS]
    extra = [F.col(c) if c in df.columns else F.lit(None).cast("long" if c == "row_seq" else "date").alias(c)
             for c in keep]
    return df.select(*cols, *extra)


def merged_sources(frames: Sequence[SourceFrame]) -> DataFrame:
    """Validated rows of every frame, last row kept per (source, listing_id)."""
    parts = []
    for f in frames:
        valid = validate_listings(f.rows)
        parts.append(_merge_columns(dedup_keep(valid, ["source", "listing_id"], f.order, "last")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def source_weight_table(merged: DataFrame, weights: DataFrame | Mapping[str, float]) -> DataFrame:
    """(source, n, raw_weight, sample_weight), one row per merged source.

    ``sample_weight`` is the source weight (1.0 when unlisted) divided by the
    mean weight over all merged rows when that mean is positive.
    """
    counts = merged.groupBy("source").agg(F.count(F.lit(1)).alias("n"))
    if isinstance(weights, Mapping):
        spark = merged.sparkSession
        weights = spark.createDataFrame(list(weights.items()), "source string, weight double")
    table = counts.join(F.broadcast(weights.select("source", F.col("weight").cast("double"))), "source", "left")
    table = table.withColumn("raw_weight", F.coalesce(F.col("weight"), F.lit(1.0))).drop("weight")
    # The window spans one row per source only.
    everything = Window.partitionBy()
    mean = F.sum(F.col("raw_weight") * F.col("n")).over(everything) / F.sum("n").over(everything)
    return table.withColumn(
        "sample_weight", F.when(mean > 0, F.col("raw_weight") / mean).otherwise(F.col("raw_weight"))
    )


def merge_sources_weighted(frames: Sequence[SourceFrame], weights: DataFrame | Mapping[str, float]) -> DataFrame:
    """Union of the deduplicated sources with a per-row ``sample_weight``.

    The merged rows are checkpointed: the weights need their number per source before any row gets its own.
    """
    merged = cut_lineage(merged_sources(frames))
    table = source_weight_table(merged, weights).select("source", "sample_weight")
    return merged.join(F.broadcast(table), "source")


def usable(df: DataFrame) -> DataFrame:
    """Identifiable phones priced within [50, 2500] whose title is not an accessory."""
    text = blob(F.col("title"), F.col("description"))
    return (
        df.withColumn("model_family", model_family(text))
        .filter(F.col("model_family").isNotNull())
        .filter(F.col("price").between(MIN_PRICE, MAX_PRICE))
        .filter(~is_accessory(F.col("title")))
    )


def corpus_frames(listing_snapshots: DataFrame, price_csv_files: DataFrame, resale_rows: DataFrame,
                  sources: Sequence[str] = ALL_SOURCES) -> list[SourceFrame]:
    """The listed sources, each as a frame of its own or within the marketplace snapshots."""
    stored = [s for s in SNAPSHOT_SOURCES if s in sources]
    exported = [f for f in csv_frames(price_csv_files, resale_rows) if f.source in sources]
    return (snapshot_frames(listing_snapshots, stored) if stored else []) + exported


def build_training_corpus(listing_snapshots: DataFrame, price_csv_files: DataFrame, resale_rows: DataFrame,
                          weights: DataFrame | Mapping[str, float], sources: Sequence[str] = ALL_SOURCES) -> DataFrame:
    """The weighted training corpus of the listed sources, one row per (source, listing_id).

    The emptiness check reads the checkpoint of the merged rows.
    Fails when no listed source has rows.
    """
    frames = corpus_frames(listing_snapshots, price_csv_files, resale_rows, sources)
    merged = merge_sources_weighted(frames, weights) if frames else None
    if merged is None or merged.limit(1).count() == 0:
        raise ValueError(f"none of the sources {sorted(sources)} has rows; the training corpus would be empty")
    return usable(merged)


def corpus_funnel(listing_snapshots: DataFrame, price_csv_files: DataFrame, resale_rows: DataFrame,
                  weights: DataFrame | Mapping[str, float]) -> DataFrame:
    """Per source: rows in the newest snapshot, valid, after dedup, usable, and weight."""
    frames = corpus_frames(listing_snapshots, price_csv_files, resale_rows)
    entering = None
    valid = None
    for f in frames:
        cols = f.rows.select("source", "listing_id", "title", "price", "currency")
        entering = cols if entering is None else entering.unionByName(cols)
        v = validate_listings(f.rows).select("source")
        valid = v if valid is None else valid.unionByName(v)
    merged = merged_sources(frames)
    table = source_weight_table(merged, weights)
    n_latest = entering.groupBy("source").agg(F.count(F.lit(1)).alias("n_latest"))
    n_valid = valid.groupBy("source").agg(F.count(F.lit(1)).alias("n_valid"))
    n_usable = usable(merged).groupBy("source").agg(F.count(F.lit(1)).alias("n_usable"))
    merged_counts = table.select("source", F.col("n").alias("n_merged"), F.col("sample_weight").alias("weight"))
    out = (
        n_latest.join(n_valid, "source", "left")
        .join(merged_counts, "source", "left")
        .join(n_usable, "source", "left")
    )
    return out.select(
        "source",
        F.coalesce("n_latest", F.lit(0)).cast("long").alias("n_latest"),
        F.coalesce("n_valid", F.lit(0)).cast("long").alias("n_valid"),
        F.coalesce("n_merged", F.lit(0)).cast("long").alias("n_merged"),
        F.coalesce("n_usable", F.lit(0)).cast("long").alias("n_usable"),
        "weight",
    )
