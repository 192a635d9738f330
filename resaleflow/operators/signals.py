"""Per-listing numeric signals and seller activity within a batch."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from resaleflow.functions.catalog import CITY_TIER

DAY_MS = 86_400_000.0
MAX_AGE_DAYS = 3650.0
DEFAULT_AS_OF = _dt.datetime(2026, 6, 22, tzinfo=_dt.timezone.utc)


def epoch_ms(when: _dt.datetime) -> int:
    """UTC epoch milliseconds of an aware datetime."""
    return int(when.timestamp() * 1000)


def city_tier(city: Column) -> Column:
    """1 for the deepest markets, 2 for large cities, 3 for the rest (NULL included)."""
    key = F.lower(F.trim(city))
    tiers = F.create_map(*[F.lit(x) for kv in CITY_TIER.items() for x in kv])
    return F.coalesce(F.try_element_at(tiers, key), F.lit(3)).cast("int")


def days_since_posted(created_at: Column, as_of: _dt.datetime = DEFAULT_AS_OF) -> Column:
    """Age in fractional days, clipped to [0, 3650]; NULL stays NULL."""
    days = (F.lit(float(epoch_ms(as_of))) - created_at.cast("double")) / F.lit(DAY_MS)
    return F.when(days.isNotNull(), F.least(F.greatest(days, F.lit(0.0)), F.lit(MAX_AGE_DAYS)))


def flag01(c: Column) -> Column:
    return F.coalesce(c.cast("int"), F.lit(0))


def listing_signals(df: DataFrame, as_of: _dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Add numeric signals to rows that already carry extracted specs.

    City tier reads ``query_city`` (never ``city``); unknown families and
    colours are named 'unknown'.
    """
    city = F.col("query_city") if "query_city" in df.columns else F.lit(None).cast("string")
    return df.select(
        "*",
        F.coalesce(F.char_length("description"), F.lit(0)).cast("int").alias("description_length"),
        F.coalesce(F.col("n_photos").cast("int"), F.lit(0)).alias("n_photos_signal"),
        days_since_posted(F.col("created_at"), as_of).alias("days_since_posted"),
        city_tier(city).alias("city_tier"),
        flag01(F.col("shipping_available")).alias("shipping_available_01"),
        flag01(F.col("is_refurbished")).alias("is_refurbished_01"),
        flag01(F.col("has_warranty_flag")).alias("has_warranty_flag_01"),
        F.col("battery_pct").isNotNull().cast("int").alias("has_battery_info"),
        F.coalesce(F.col("model_family"), F.lit("unknown")).alias("family_level"),
        F.coalesce(F.col("color"), F.lit("unknown")).alias("color_level"),
    )


def seller_activity(df: DataFrame, batch_cols: Sequence[str] = ("source", "snapshot_date")) -> DataFrame:
    """Add ``seller_n_listings``: rows of the same seller in the same batch.

    Counts are aggregated per (batch, seller) and joined back instead of a
    window, so a seller holding a large share of rows becomes one partially
    aggregated count rather than one huge window partition. NULL sellers get 1
    and never enter the aggregate. As they match nothing, a hash of the row
    deals them out over all tasks of the join instead of to one per batch.
    """
    keys = [*batch_cols, "seller_id"]
    known = df.filter(F.col("seller_id").isNotNull())
    counts = known.groupBy(*keys).agg(F.count(F.lit(1)).alias("seller_n_listings")).withColumn("_deal", F.xxhash64("seller_id"))
    dealt = df.withColumn("_deal", F.when(F.col("seller_id").isNull(), F.xxhash64(*df.columns)).otherwise(F.xxhash64("seller_id")))
    joined = dealt.join(counts, on=[*keys, "_deal"], how="left").drop("_deal")
    return joined.withColumn("seller_n_listings", F.coalesce(F.col("seller_n_listings"), F.lit(1)).cast("long"))
