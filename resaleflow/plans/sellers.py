"""What a seller's own listings give away: phones posted again, copied photos, and prices too good to be true.

All take rows of sellers' item pages, on which a listing may have been fetched several times;
the last fetch counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from resaleflow.functions.specs import extract_specs, model_family
from resaleflow.functions.text import blob
from resaleflow.operators.accessories import drop_accessories
from resaleflow.operators.dedup import dedup_keep
from resaleflow.operators.ranking import group_positions
from resaleflow.plans.reference_model import BandModel, decode_point

#: Listings of one group that a task pairs with as many others.
BLOCK = 1000
FAR_TOO_CHEAP = 0.30


def latest_fetch(items: DataFrame) -> DataFrame:
    """The last fetched row of each listing."""
    return dedup_keep(items, ["listing_id"], ["fetched_at", "item_seq"], "last")


def relisted(items: DataFrame) -> DataFrame:
    """Pairs of listings of one seller with the same title, specs and first photo: (seller_id, earlier_id, later_id, days_reset).

    Case and white space of titles don't matter. A listing without a photo matches nothing. ``days_reset`` is
    by how much the later listing looks younger than the phone has been on sale.

    The pairs of a group grow with its square, so a large group is dealt into blocks by a hash of the
    listing, and every pair of blocks is joined as a group of its own.
    """
    title = F.trim(F.regexp_replace(F.lower(F.coalesce("title", F.lit(""))), r"(?U)\s+", " "))
    rows = latest_fetch(items).select("seller_id", "listing_id", "created_at", "description", title.alias("title"),
                                      F.get("photo_hashes", F.lit(0)).alias("photo"))
    specs = extract_specs(rows.filter(F.col("photo").isNotNull() & F.col("seller_id").isNotNull()))
    # Specs that weren't found count as equal; none of them is ever zero or empty.
    group = F.struct("seller_id", "title", "photo", F.coalesce("model_family", F.lit("")).alias("model_family"),
                     F.coalesce("storage_gb", F.lit(0)).alias("storage_gb"), F.coalesce("color", F.lit("")).alias("color"))
    rows = specs.select(group.alias("same"), F.struct("created_at", "listing_id").alias("posted"))
    sizes = rows.groupBy("same").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    blocks = F.ceil(F.col("n") / BLOCK)
    rows = rows.join(sizes, "same").withColumns({
        "block": F.pmod(F.xxhash64("posted.listing_id"), blocks), "others": F.sequence(F.lit(0).cast("long"), blocks - 1)})
    earlier = rows.select("same", F.col("posted").alias("earlier"), F.col("block").alias("a"), F.explode("others").alias("b"))
    later = rows.select("same", F.col("posted").alias("later"), F.explode("others").alias("a"), F.col("block").alias("b"))
    pairs = earlier.join(later, ["same", "a", "b"]).filter(F.col("earlier") < F.col("later"))
    return pairs.select("same.seller_id", F.col("earlier.listing_id").alias("earlier_id"), F.col("later.listing_id").alias("later_id"),
                        ((F.col("later.created_at") - F.col("earlier.created_at")) / 86_400_000).alias("days_reset"))


def copied_photos(items: DataFrame) -> DataFrame:
    """Listings that show photos which another seller posted first, with the listing that most of them come from.

    Columns: listing_id, seller_id, n_photos and n_copied (different photos), original_id and original_seller_id. The original of
    a photo is the earliest listing that shows it.
    """
    photos = F.array_distinct(F.array_compact("photo_hashes"))
    rows = latest_fetch(items.select("item_seq", "fetched_at", "listing_id", "seller_id", "created_at", photos.alias("photos")))
    shown = rows.select("listing_id", "seller_id", "created_at", F.size("photos").cast("long").alias("n_photos"), F.explode("photos").alias("photo"))
    originals = shown.groupBy("photo").agg(
        F.min(F.struct("created_at", "listing_id", "seller_id")).alias("original"), F.min("seller_id").alias("one"), F.max("seller_id").alias("other"))
    # A photo that one seller alone shows, such as a dealer's logo, is no copy and finds no partner in the join.
    originals = originals.filter(F.col("one") < F.col("other")).select("photo", "original")
    copied = shown.join(originals, "photo").filter(F.col("seller_id") != F.col("original.seller_id"))
    sources = copied.groupBy("listing_id", "seller_id", "n_photos", "original").agg(F.count(F.lit(1)).alias("n"))
    found = sources.groupBy("listing_id", "seller_id", "n_photos").agg(
        F.sum("n").alias("n_copied"), F.max_by("original", F.struct("n", "original")).alias("original"))
    return found.select("listing_id", "seller_id", "n_photos", "n_copied", F.col("original.listing_id").alias("original_id"),
                        F.col("original.seller_id").alias("original_seller_id"))


def price_anomalies(items: DataFrame, model: BandModel, below: float = FAR_TOO_CHEAP) -> DataFrame:
    """Sellers who ask less than ``below`` of the fair price for more than half of their phones.

    Columns: seller_id, n_listings, n_cheap, cheap_share and median_ratio, the median of asking to fair price.
    """
    rows = drop_accessories(latest_fetch(items)).filter((F.col("price") > 0) & ~F.isnan("price") & F.col("seller_id").isNotNull())
    rows = rows.select("seller_id", "listing_id", "price", model_family(blob(F.col("title"), F.col("description"))).alias("model_family"))
    priced = model.attach(rows.filter(F.col("model_family").isNotNull())).withColumn("fair", decode_point(F.col("z50")))
    ratios = priced.select("seller_id", "listing_id", (F.col("price") / F.col("fair")).alias("ratio"), (F.col("price") < below * F.col("fair")).alias("cheap"))
    sellers = ratios.groupBy("seller_id").agg(F.count(F.lit(1)).alias("n_listings"), F.count_if("cheap").alias("n_cheap"))
    sellers = sellers.filter(2 * F.col("n_cheap") > F.col("n_listings"))
    # Ranked over range partitions, so a seller with very many listings isn't sorted by one task.
    ranked = group_positions(ratios.join(sellers, "seller_id"), ["seller_id"], ["ratio", "listing_id"])
    middle = ranked.filter(F.col("position").isin(F.floor((F.col("n_listings") + 1) / 2), F.floor(F.col("n_listings") / 2) + 1))
    return middle.groupBy("seller_id", "n_listings", "n_cheap").agg(F.avg("ratio").alias("median_ratio")).select(
        "seller_id", "n_listings", "n_cheap", (F.col("n_cheap") / F.col("n_listings")).alias("cheap_share"), "median_ratio")
