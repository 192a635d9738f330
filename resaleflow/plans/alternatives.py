"""Cheaper phones that are at least as good as one that a user asks about.

Listings are never compared one by one. The specs that users ask for and those on offer have few distinct
values, so offers are counted per specs and price first, and each wish is then matched with those
counts. The work after that grows with the number of different specs and prices, not of listings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Specs of which more is better. An offer must reach each one that the asked listing states.
SPECS = ["storage_gb", "battery_pct", "condition_label"]
WISH = ["model_family", *[f"min_{c}" for c in SPECS]]
ENOUGH = " and ".join(f"{c} >= min_{c}" for c in SPECS)
#: Risk flags of offers that nobody should be sent to.
UNSAFE_FLAGS = ["damaged / for parts", "price too low (possible scam)"]
UNSTATED = -1


def _two_cheapest(offers: DataFrame, keys: list[str]) -> DataFrame:
    """The two cheapest offers per ``keys``; tasks drop most others before the shuffle."""
    order = Window.partitionBy(*keys).orderBy("price", "listing_id")
    return offers.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= 2).drop("place")


def cheaper_alternatives(asked: DataFrame, offers: DataFrame) -> DataFrame:
    """Per asked URL, the number of offers that cost less and are at least as good, and the cheapest of them.

    ``asked`` has url_id and ``offers`` has url, one row per listing; both have listing_id, price, model_family and the specs.
    A listing is no alternative to itself. One without an id, a price or a known model has none.
    """
    offers = offers.filter(F.col("model_family").isNotNull()).select(
        "listing_id", "price", "url", "model_family", *[F.coalesce(c, F.lit(UNSTATED)).alias(c) for c in SPECS])
    limit = F.when(F.col("listing_id").isNotNull() & ~F.isnan("price"), F.col("price"))
    asked = asked.select("url_id", "listing_id", limit.alias("price"), "model_family",
                         *[F.coalesce(c, F.lit(UNSTATED)).alias(f"min_{c}") for c in SPECS])
    limits = asked.filter(F.col("price").isNotNull() & F.col("model_family").isNotNull()).select(*WISH, "price").distinct()
    wishes = limits.select(*WISH).distinct()

    kinds = offers.groupBy("model_family", *SPECS, "price").agg(F.count(F.lit(1)).alias("n"))
    suited = kinds.join(wishes, "model_family").filter(ENOUGH).select(*WISH, "price", "n")
    steps = suited.union(limits.withColumn("n", F.lit(0).cast("long"))).groupBy(*WISH, "price").agg(F.sum("n").alias("n"))
    # One row per price from here on.
    lower = Window.partitionBy(*WISH).orderBy("price").rowsBetween(Window.unboundedPreceding, -1)
    counted = steps.select(*WISH, "price", F.sum("n").over(lower).alias("n_lower"))

    # Two are enough, as at most one of them is the asked listing itself.
    best = _two_cheapest(offers, ["model_family", *SPECS]).join(wishes, "model_family").filter(ENOUGH)
    best = _two_cheapest(best, WISH).groupBy(*WISH).agg(
        F.sort_array(F.collect_list(F.struct("price", "listing_id", "url"))).alias("cheapest"))
    own = offers.select("listing_id", F.struct("price", "model_family", *SPECS).alias("own"))

    found = asked.join(counted, [*WISH, "price"], "left").join(best, WISH, "left").join(own, "listing_id", "left")
    counts_itself = (F.col("own.price") < F.col("price")) & (F.col("own.model_family") == F.col("model_family"))
    for c in SPECS:
        counts_itself &= F.col(f"own.{c}") >= F.col(f"min_{c}")
    itself = F.coalesce(counts_itself.cast("long"), F.lit(0))
    others = F.filter("cheapest", lambda o: (o["price"] < F.col("price")) & (o["listing_id"] != F.col("listing_id")))
    found = found.withColumn("best", F.get(others, F.lit(0)))
    return found.select(
        "url_id", "listing_id", (F.coalesce("n_lower", F.lit(0)) - itself).alias("n_alternatives"),
        F.col("best.listing_id").alias("best_listing_id"), F.col("best.price").alias("best_price"), F.col("best.url").alias("best_url"),
        (F.col("price") - F.col("best.price")).alias("saving"))
