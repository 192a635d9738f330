"""The listing table: one fixed schema shared by every source.

Every source job produces these 21 columns in this order, so that sources can
be unioned by name and every downstream job sees the same types.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Listing columns in their fixed order, with their Spark types.
LISTING_FIELDS: list[tuple[str, T.DataType]] = [
    ("listing_id", T.StringType()),
    ("source", T.StringType()),
    ("title", T.StringType()),
    ("description", T.StringType()),
    ("price", T.DoubleType()),
    ("currency", T.StringType()),
    ("city", T.StringType()),
    ("region", T.StringType()),
    ("country_code", T.StringType()),
    ("image_url", T.StringType()),
    ("n_photos", T.IntegerType()),
    ("seller_id", T.StringType()),
    ("category_id", T.LongType()),
    ("created_at", T.LongType()),
    ("shipping_available", T.BooleanType()),
    ("is_refurbished", T.BooleanType()),
    ("has_warranty_flag", T.BooleanType()),
    ("url", T.StringType()),
    ("scraped_at", T.TimestampType()),
    ("query_model", T.StringType()),
    ("query_city", T.StringType()),
]

LISTING_COLUMNS: list[str] = [name for name, _ in LISTING_FIELDS]

# Defaults for columns a source does not provide; absent entries default to NULL.
LISTING_DEFAULTS: dict[str, object] = {
    "description": "",
    "currency": "EUR",
    "country_code": "ES",
    "n_photos": 0,
    "shipping_available": False,
    "is_refurbished": False,
    "has_warranty_flag": False,
}

# Columns without which a listing cannot be validated.
REQUIRED_COLUMNS: tuple[str, ...] = ("listing_id", "source", "title", "price")

LISTING_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in LISTING_FIELDS])

# Sources read by default from the dated listings store.
DEFAULT_SOURCES: tuple[str, ...] = ("wallapop", "backmarket", "ebay", "ebay_archive", "ecommerce_us")
