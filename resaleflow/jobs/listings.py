"""Runnable listing jobs: each takes (spark, data_dir) and returns its result.

``data_dir`` holds the input tables as ``<name>.parquet``. Results keep only the
columns a consumer of the job needs, in a fixed order.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resaleflow.functions import specs as S
from resaleflow.functions.fuzzy import fuzzy_color
from resaleflow.operators import validate as V
from resaleflow.operators import accessories as A
from resaleflow.operators import dedup as D
from resaleflow.operators import risk as R
from resaleflow.operators import signals as G
from resaleflow.plans import corpus as C
from resaleflow.plans import listings as L
from resaleflow.schema import DEFAULT_SOURCES
from resaleflow.session import job_dir
from resaleflow.sources import snapshots as P
from resaleflow.sources.snapshots import latest_snapshots, write_snapshot
from resaleflow.sources.tables import read_table

BASE_COLS = ["row_seq", "listing_id", "source", "title", "price", "currency", "snapshot_date"]


def snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "listing_snapshots")


def validate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing rows passing all five validation rules."""
    return V.validate_listings(snapshots(spark, data_dir)).select(*BASE_COLS)


def quarantine_invalid_listings(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Rows failing validation with their failed rules, written to their own table."""
    out_path = out_path or os.path.join(job_dir(spark, "quarantine"), "quarantined_listings")
    q = V.quarantine_invalid_listings(snapshots(spark, data_dir))
    q.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path).select(*BASE_COLS, "failed_rules")


def validation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (source, snapshot_date): rows in, failures per rule, kept rows, warning."""
    return V.validation_audit(snapshots(spark, data_dir))


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """First valid row per (source, listing_id) in ingest order."""
    valid = V.validate_listings(snapshots(spark, data_dir).select(*BASE_COLS))
    return D.dedup_keep_first(valid)


def dedup_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last valid row per (source, listing_id) in ingest order."""
    valid = V.validate_listings(snapshots(spark, data_dir).select(*BASE_COLS))
    return D.dedup_keep_last(valid)


def merge_sources_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest validated snapshot of every source, deduplicated, with sample weights."""
    latest = latest_snapshots(snapshots(spark, data_dir), DEFAULT_SOURCES)
    frames = [C.SourceFrame("snapshots", latest, ("snapshot_date", "row_seq"))]
    merged = C.merge_sources_weighted(frames, read_table(spark, data_dir, "source_weights"))
    return merged.select("source", "listing_id", "row_seq", "price", "snapshot_date", "sample_weight")


def drop_accessories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing rows whose title is not an accessory, part or wanted post."""
    return A.drop_accessories(snapshots(spark, data_dir).select("row_seq", "listing_id", "source", "title"))


def corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full training corpus with all listing columns."""
    return C.build_training_corpus(
        snapshots(spark, data_dir),
        read_table(spark, data_dir, "price_csv_files"),
        read_table(spark, data_dir, "resale_rows"),
        read_table(spark, data_dir, "source_weights"),
    )


CORPUS_COLS = ["source", "listing_id", "title", "description", "price", "created_at", "seller_id",
               "n_photos", "query_city", "model_family", "sample_weight"]


def build_training_corpus(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Build the corpus and write it as a table, replacing the previous one."""
    out_path = out_path or os.path.join(job_dir(spark, "corpus"), "training_corpus")
    corpus(spark, data_dir).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path).select(*CORPUS_COLS)


def corpus_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source: rows through each corpus stage, with the normalised weight."""
    return C.corpus_funnel(
        snapshots(spark, data_dir),
        read_table(spark, data_dir, "price_csv_files"),
        read_table(spark, data_dir, "resale_rows"),
        read_table(spark, data_dir, "source_weights"),
    )


def wallapop_newest(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.newest_source_rows(snapshots(spark, data_dir), "wallapop")


def scan_candidates(spark: SparkSession, data_dir: str, title_query: str | None = None,
                    min_price: float | None = None, max_price: float | None = None) -> DataFrame:
    """Scoreable listings of each (query_model, query_city) scan batch."""
    c = L.scan_candidates(wallapop_newest(spark, data_dir), title_query, min_price, max_price)
    return c.select("query_model", "query_city", "listing_id", "row_seq", "title", "price")


def _specs_input(spark: SparkSession, data_dir: str) -> DataFrame:
    return snapshots(spark, data_dir).select("row_seq", "title", "description")


def extract_model_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model family, release year and iPhone flag per listing row."""
    df = _specs_input(spark, data_dir)
    t = S.with_text_columns(df)
    fam = S.model_family(F.col("_blob"))
    t = t.withColumn("model_family", fam)
    return t.select(
        "row_seq", "model_family", S.model_year(F.col("model_family")).alias("model_year"),
        (F.col("model_family").isNotNull() | F.contains(F.lower("_blob"), F.lit("iphone"))).alias("is_iphone"),
    )


def extract_storage_battery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Storage in GB and battery health percent per listing row."""
    df = _specs_input(spark, data_dir)
    text = S.blob(F.col("title"), F.col("description"))
    return df.select("row_seq", S.storage_gb(text).alias("storage_gb"), S.battery_pct(text).alias("battery_pct"))


def extract_color(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical colour by exact synonym per listing row."""
    t = S.with_text_columns(_specs_input(spark, data_dir))
    return t.select("row_seq", S.exact_color(F.col("_norm")).alias("color"))


def extract_condition_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Condition grade and box, warranty and accessory flags per listing row."""
    t = S.with_text_columns(_specs_input(spark, data_dir))
    norm = F.col("_norm")
    return t.select(
        "row_seq", S.condition_label(norm).alias("condition_label"),
        S.keyword_flag(norm, S.BOX_WORDS).alias("has_box"),
        S.keyword_flag(norm, S.WARRANTY_WORDS).alias("has_warranty"),
        S.keyword_flag(norm, S.ACCESSORY_WORDS).alias("has_accessories"),
    )


def extract_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ten spec columns per listing row, colour filled by fuzzy matching."""
    return S.extract_specs(_specs_input(spark, data_dir)).select("row_seq", *S.SPEC_COLUMNS)


def fuzzy_fill_color(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy colour and its score for rows without an exact colour."""
    t = S.with_text_columns(_specs_input(spark, data_dir))
    t = t.filter(S.exact_color(F.col("_norm")).isNull())
    return t.select("row_seq", fuzzy_color(F.col("_norm")).alias("m")).select("row_seq", "m.color", "m.score")


def extraction_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of rows with each parsed spec found."""
    s = S.extract_specs(_specs_input(spark, data_dir))
    specs = ["model_family", "storage_gb", "battery_pct", "color", "condition_label"]
    agg = s.agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count(c).alias(c) for c in specs],
        F.count_if(F.col("is_iphone")).alias("is_iphone"),
    )
    stack = ", ".join(f"'{c}', `{c}`" for c in [*specs, "is_iphone"])
    return agg.select(
        F.expr(f"stack({len(specs) + 1}, {stack}) as (spec, n_found)"), "n_rows"
    ).select("spec", (F.col("n_found") / F.col("n_rows")).alias("share"), "n_rows")


def listing_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric signals per listing row."""
    s = S.extract_specs(snapshots(spark, data_dir))
    sig = G.listing_signals(s)
    return sig.select(
        "row_seq", "description_length", F.col("n_photos_signal").alias("n_photos"), "days_since_posted",
        "city_tier", F.col("shipping_available_01").alias("shipping_available"),
        F.col("is_refurbished_01").alias("is_refurbished"), F.col("has_warranty_flag_01").alias("has_warranty_flag"),
        "has_battery_info", F.col("family_level").alias("model_family"), F.col("color_level").alias("color"),
    )


def seller_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the same seller in the same (source, snapshot_date) batch."""
    df = snapshots(spark, data_dir).select("row_seq", "seller_id", "source", "snapshot_date")
    return G.seller_activity(df).select("row_seq", "seller_id", "seller_n_listings")


def resolve_listing_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submitted URLs matched to known listings, with a status per URL."""
    rows = snapshots(spark, data_dir).filter(F.col("source") == "wallapop")
    return L.resolve_listing_urls(read_table(spark, data_dir, "lookup_urls"), rows)


def conform_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing rows projected to the 21 listing columns."""
    return P.conform_listings(snapshots(spark, data_dir), keep=["row_seq"])


def read_latest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the newest snapshot of each default source."""
    latest = latest_snapshots(snapshots(spark, data_dir), DEFAULT_SOURCES)
    return latest.select("row_seq", "listing_id", "source", "title", "price", "snapshot_date")


def write_snapshot_rerun(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Write all snapshots, rerun the newest day of each source, read the store back."""
    store = store or os.path.join(job_dir(spark, "snapshot-store"), "listings")
    rows = snapshots(spark, data_dir).select("row_seq", "listing_id", "source", "price", "snapshot_date")
    write_snapshot(rows, store)
    write_snapshot(latest_snapshots(rows, DEFAULT_SOURCES), store)
    back = spark.read.parquet(store)
    return back.select("row_seq", "listing_id", "source", "price", "snapshot_date")


def capture_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings per model x city grid cell on the newest marketplace snapshot."""
    return L.capture_coverage(read_table(spark, data_dir, "sweep_grid"), wallapop_newest(spark, data_dir))


def price_history_by_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last sighting and price of every marketplace listing."""
    rows = V.validate_listings(snapshots(spark, data_dir).filter(F.col("source") == "wallapop"))
    return L.price_history(rows)


def listings_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve busiest cities of the newest snapshots."""
    return L.listings_by_city(latest_snapshots(snapshots(spark, data_dir), DEFAULT_SOURCES))


def risk_phrase_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Damaged, no-box and suspicious phrase flags per listing row."""
    df = snapshots(spark, data_dir).select("row_seq", "title", "description")
    return R.risk_phrase_flags(df).select("row_seq", "damaged", "no_box", "suspicious")


def seller_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings, model spread and risk shares of each seller on the newest snapshot."""
    return L.seller_risk_profile(wallapop_newest(spark, data_dir))



def price_drops(spark: SparkSession, data_dir: str, min_drop_pct: float = 5.0) -> DataFrame:
    """Week-over-week asking-price drops of at least 5% on valid marketplace listings."""
    rows = V.validate_listings(snapshots(spark, data_dir).filter(F.col("source") == "wallapop"))
    return L.price_drops(rows, min_drop_pct)
