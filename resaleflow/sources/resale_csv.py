"""The structured US resale export -> listings of source ``ecommerce_us``.

One stored row per CSV line, all fields as text; every rule is a Spark
expression, so the job is a single projection and filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from resaleflow.functions.text import round_half_up
from resaleflow.operators.validate import validate_listings
from resaleflow.sources.snapshots import conform_listings

SOURCE = "ecommerce_us"
USD_TO_EUR = 0.92
DEFAULT_CREATED_AT_MS = 1_767_225_600_000  # 2026-01-01 00:00 UTC, for rows without a usable date
PLAIN_NUMBER = r"^\s*[+-]?\d+(\.\d+)?\s*$"
LOT_PATTERN = r"(?i)lot of|\bbundle\b|x10|pack of|\blote\b"
ISO_DATETIME = r"^(\d{4})-(\d{2})-(\d{2})(?:[T ](\d{2}):(\d{2})(?::(\d{2})(\.\d+)?)?)?Z?$"


def iso_to_epoch_ms(text: Column) -> Column:
    """UTC epoch milliseconds of an ISO date or date-time, NULL when invalid."""
    def part(i: int) -> Column:
        return F.regexp_extract(text, ISO_DATETIME, i)

    matched = text.rlike(ISO_DATETIME)
    hh = F.when(part(4) != "", part(4).cast("int")).otherwise(F.lit(0))
    mi = F.when(part(5) != "", part(5).cast("int")).otherwise(F.lit(0))
    ss = F.when(part(6) != "", part(6)).otherwise(F.lit("0"))
    secs = F.concat(ss, F.when(part(7) != "", part(7)).otherwise(F.lit(""))).try_cast("decimal(18,6)")
    ts = F.try_make_timestamp(
        part(1).try_cast("int"), part(2).try_cast("int"), part(3).try_cast("int"), hh, mi, secs, F.lit("UTC")
    )
    return F.when(matched, F.unix_millis(ts))


def resale_listings(rows: DataFrame, usd_to_eur: float = USD_TO_EUR, source: str = SOURCE) -> DataFrame:
    """Listings from the export before validation; lots and bad prices dropped."""
    title = F.regexp_replace(F.coalesce(F.col("title"), F.lit("")), r"(?U)^\s+|\s+$", "")
    price_ok = F.coalesce(F.col("price").rlike(PLAIN_NUMBER), F.lit(False))
    is_lot = F.coalesce(F.col("title").rlike(LOT_PATTERN), F.lit(False))
    kept = rows.filter(price_ok & ~is_lot & (title != ""))
    created = F.coalesce(iso_to_epoch_ms(F.col("last_updated")), F.lit(DEFAULT_CREATED_AT_MS).cast("long"))
    out = kept.select(
        F.concat(F.lit(f"{source}-"), F.col("row_index").cast("string")).alias("listing_id"),
        F.lit(source).alias("source"),
        title.alias("title"),
        F.when(F.col("condition").isNotNull(), F.concat(F.lit("condition: "), F.col("condition")))
        .otherwise(F.lit(""))
        .alias("description"),
        round_half_up(F.trim(F.col("price")).cast("double") * F.lit(usd_to_eur), 2).alias("price"),
        F.lit("EUR").alias("currency"),
        F.col("item_location").alias("city"),
        F.col("us_state").alias("region"),
        F.lit("US").alias("country_code"),
        F.lit(1).alias("n_photos"),
        F.col("seller").alias("seller_id"),
        created.alias("created_at"),
        F.current_timestamp().alias("scraped_at"),
        F.col("model_family").alias("query_model"),
        F.col("row_index").alias("ingest_order"),
    )
    return conform_listings(out, keep=["ingest_order"])


def ingest_resale_csv(rows: DataFrame, usd_to_eur: float = USD_TO_EUR, source: str = SOURCE) -> DataFrame:
    """Validated listings from the resale export."""
    return validate_listings(resale_listings(rows, usd_to_eur, source))
