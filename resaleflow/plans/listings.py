"""Listing-level jobs: scan candidates, coverage, history, URL lookup, seller profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from resaleflow.functions.catalog import LOOKUP_CITY_ORDER
from resaleflow.functions.specs import extract_specs
from resaleflow.operators.accessories import drop_accessories, is_accessory
from resaleflow.operators.dedup import dedup_keep
from resaleflow.operators.ranking import grouped_percentiles
from resaleflow.operators.risk import rule_hits
from resaleflow.operators.validate import validate_listings
from resaleflow.sources.snapshots import latest_snapshots

MAX_EMPTY_CELL_SHARE = 0.10


def newest_source_rows(listing_snapshots: DataFrame, source: str = "wallapop") -> DataFrame:
    """Rows of one source on its newest snapshot_date."""
    return latest_snapshots(listing_snapshots, [source])


def scan_candidates(rows: DataFrame, title_query: str | None = None, min_price: float | None = None,
                    max_price: float | None = None, batch_cols: Sequence[str] = ("query_model", "query_city"),
                    order: Sequence[str] = ("row_seq",)) -> DataFrame:
    """Scoreable listings per scan batch: valid, not accessories, in bounds, first per listing.

    Filters act before dedup, so a later duplicate survives when the first
    one was filtered out. A recognised model family is not required.
    """
    out = drop_accessories(validate_listings(rows))
    if min_price is not None:
        out = out.filter(F.col("price") >= F.lit(float(min_price)))
    if max_price is not None:
        out = out.filter(F.col("price") <= F.lit(float(max_price)))
    if title_query is not None:
        out = out.filter(F.lower(F.col("title")).contains(title_query.lower()))
    return dedup_keep(out, [*batch_cols, "listing_id"], order, "first")


def capture_coverage(grid: DataFrame, rows: DataFrame) -> DataFrame:
    """Listings per cell of the model x city grid, with empty-cell and sweep warnings.

    The grid is a small fixed table; counts are aggregated first and joined to
    it, so listings outside the grid simply find no cell.
    """
    counts = rows.groupBy("query_model", "query_city").agg(F.count(F.lit(1)).alias("n_listings"))
    cells = grid.select("query_model", "query_city").distinct()
    joined = cells.join(counts, ["query_model", "query_city"], "left").withColumn(
        "n_listings", F.coalesce(F.col("n_listings"), F.lit(0)).cast("long")
    )
    joined = joined.withColumn("is_empty", F.col("n_listings") == 0)
    # The window spans the grid cells only.
    everything = Window.partitionBy()
    share = F.sum(F.col("is_empty").cast("int")).over(everything) / F.count(F.lit(1)).over(everything)
    return joined.withColumn("warn", share > F.lit(MAX_EMPTY_CELL_SHARE))


def price_history(rows: DataFrame, order: Sequence[str] = ("snapshot_date", "row_seq")) -> DataFrame:
    """Per listing_id: rows, snapshots, first/last dates and prices, range and change."""
    key = F.struct(*[F.col(c) for c in order])
    out = rows.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        # At most one entry per weekly snapshot, so the set stays small and no second shuffle is needed.
        F.size(F.collect_set("snapshot_date")).cast("long").alias("n_snapshots"),
        F.min("snapshot_date").alias("first_date"),
        F.max("snapshot_date").alias("last_date"),
        F.min_by("price", key).alias("first_price"),
        F.max_by("price", key).alias("last_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    change = F.try_divide(F.lit(100.0) * (F.col("last_price") - F.col("first_price")), F.col("first_price"))
    return out.withColumn("change_pct", change)


def listings_by_city(rows: DataFrame, top: int = 12) -> DataFrame:
    """The ``top`` cities by listing count (NULL city is 'unknown'), 1-based rank."""
    counts = rows.groupBy(F.coalesce(F.col("city"), F.lit("unknown")).alias("city")).agg(
        F.count(F.lit(1)).alias("n")
    )
    top_rows = counts.orderBy(F.desc("n"), F.asc("city")).limit(top)
    # At most ``top`` rows remain, so a global window is cheap here.
    return top_rows.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("n"), F.asc("city"))).cast("int"))


SLUG_PATTERN = r"/item/([^/?#]*)"
TRAILING_ID = r"(?U)-\d{6,}$"


def url_slug(url) -> F.Column:
    """Text after the first '/item/' up to '/', '?' or '#'; NULL when absent or empty."""
    trimmed = F.regexp_replace(url, r"(?U)^\s+|\s+$", "")
    slug = F.regexp_extract(trimmed, SLUG_PATTERN, 1)
    return F.when(trimmed.contains("/item/") & (slug != ""), slug)


def slug_keywords(slug, max_words: int = 5) -> F.Column:
    """Search keywords: the first slug words, less a trailing numeric id; 'iPhone' when none."""
    words = F.filter(F.split(F.regexp_replace(slug, TRAILING_ID, ""), "-"), lambda w: w != "")
    joined = F.array_join(F.slice(words, 1, max_words), " ")
    return F.when(slug.isNotNull(), F.when(F.size(words) > 0, joined).otherwise(F.lit("iPhone")))


def resolve_listing_urls(urls: DataFrame, rows: DataFrame) -> DataFrame:
    """Match submitted URLs to known listings by slug and classify each.

    Listings are first reduced to one winner per slug (a partial aggregate),
    then joined to the URLs, so a popular slug costs one row per task.
    """
    city_rank = F.coalesce(
        F.array_position(F.array(*[F.lit(c) for c in LOOKUP_CITY_ORDER]), F.col("query_city")),
        F.lit(len(LOOKUP_CITY_ORDER) + 1),
    )
    listings = rows.select(
        url_slug(F.col("url")).alias("slug"),
        "listing_id", "row_seq", "query_city", "title",
        F.struct(city_rank.alias("c"), (-F.unix_date("snapshot_date")).alias("d"), F.col("row_seq").alias("r")).alias("_rank"),
    ).filter(F.col("slug").isNotNull())
    winners = listings.groupBy("slug").agg(
        F.min_by(F.struct("listing_id", "row_seq", "query_city", "title"), "_rank").alias("w")
    )
    u = urls.select("url_id", url_slug(F.col("url")).alias("slug"))
    u = u.withColumn("keywords", slug_keywords(F.col("slug")))
    j = u.join(winners, "slug", "left")
    status = (
        F.when(F.col("slug").isNull(), F.lit("bad_url"))
        .when(F.col("w").isNull(), F.lit("not_found"))
        .when(is_accessory(F.col("w.title")), F.lit("accessory"))
        .otherwise(F.lit("matched"))
    )
    return j.select(
        "url_id", "slug", "keywords", status.alias("status"),
        F.col("w.listing_id").alias("listing_id"), F.col("w.row_seq").alias("row_seq"),
        F.col("w.query_city").alias("query_city"),
    )


def seller_risk_profile(rows: DataFrame) -> DataFrame:
    """Per seller on the newest snapshot: listings, model spread and risk-rule shares."""
    cands = dedup_keep(validate_listings(rows), ["listing_id"], ["row_seq"], "first")
    cands = cands.filter(F.col("seller_id").isNotNull() & (F.col("seller_id") != ""))
    specs = extract_specs(cands, fuzzy=False)
    hits = rule_hits(F.col("price"), F.lit(None).cast("double"), F.col("n_photos"), F.col("battery_pct"),
                     F.col("seller_id"), F.col("title"), F.col("description"))
    flagged = specs.select(
        "seller_id", "model_family", "price",
        *[hits[k].cast("int").alias(k) for k in ("damaged", "no_box", "suspicious", "few_photos", "no_battery")],
    )
    prof = flagged.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("n_listings"),
        F.countDistinct("model_family").alias("n_families"),
        F.avg("damaged").alias("share_damaged"),
        F.avg("no_box").alias("share_no_box"),
        F.avg("suspicious").alias("share_suspicious"),
        F.avg("few_photos").alias("share_few_photos"),
        F.avg("no_battery").alias("share_no_battery"),
    )
    med = grouped_percentiles(flagged, ["seller_id"], "price", {"median_price": 0.5}, count_name=None)
    return prof.join(med, "seller_id", "left")


def price_drops(rows: DataFrame, min_drop_pct: float = 5.0) -> DataFrame:
    """Listings whose asking price fell by at least ``min_drop_pct`` percent from one weekly snapshot to the next.

    Rows are reduced to one price per (listing_id, snapshot_date) first (the
    last row of the day in row order), so the window partitioned by listing
    holds at most one row per weekly snapshot.
    """
    daily = rows.groupBy("listing_id", "snapshot_date").agg(F.max_by("price", "row_seq").alias("price"))
    w = Window.partitionBy("listing_id").orderBy("snapshot_date")
    seq = daily.select(
        "listing_id", "snapshot_date", "price",
        F.lag("snapshot_date").over(w).alias("prev_date"), F.lag("price").over(w).alias("prev_price"),
    )
    drop = F.lit(100.0) * (F.col("prev_price") - F.col("price")) / F.col("prev_price")
    a_week_apart = F.date_diff("snapshot_date", "prev_date") <= 7
    out = seq.filter(a_week_apart & (F.col("prev_price") > 0)).withColumn("drop_pct", drop)
    return out.filter(F.col("drop_pct") >= F.lit(min_drop_pct)).select(
        "listing_id", "prev_date", F.col("snapshot_date").alias("date"), "prev_price", "price", "drop_pct")
