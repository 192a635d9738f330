"""Exported sold-price CSV files -> listings of source ``ebay_archive``.

Each stored file is one row (file_name, body). A small Arrow-batched Python
helper splits a body into (row index, title cell, price cell) with the
standard CSV reader, because quoting rules and per-file header order are
beyond Spark's line-based CSV reader when files arrive as strings. Everything
after that — cleaning, price parsing, currency conversion, validation and
dedup — is Spark expressions, and files spread across tasks.
"""

from __future__ import annotations

import csv
import io

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from resaleflow.functions.text import round_half_up
from resaleflow.operators.dedup import dedup_keep
from resaleflow.operators.validate import validate_listings
from resaleflow.sources.snapshots import conform_listings

SOURCE = "ebay_archive"
USD_TO_EUR = 0.92
ARCHIVE_CREATED_AT_MS = 1_700_092_800_000  # 2023-11-16 00:00 UTC, when the archive was exported
MONEY_PATTERN = r"(?U)\$\s?([\d,]+(?:\.\d+)?)"

_ROWS = T.ArrayType(
    T.StructType(
        [
            T.StructField("i", T.LongType()),
            T.StructField("title", T.StringType()),
            T.StructField("price_cell", T.StringType()),
        ]
    )
)


def split_csv_body(body: str | None) -> list[dict] | None:
    """(index, title, price) per data row, or None when the header lacks them.

    Header names match case-insensitively. Blank lines are not rows; the index
    counts data rows from 0 before any row is dropped.
    """
    if body is None:
        return None
    reader = csv.reader(io.StringIO(body, newline=""))
    header = None
    for row in reader:
        if row:
            header = row
            break
    if header is None:
        return None
    names = {h.lower(): k for k, h in reversed(list(enumerate(header)))}
    ti, pi = names.get("title"), names.get("price")
    if ti is None or pi is None:
        return None
    out = []
    i = 0
    for row in reader:
        if not row:
            continue
        title = row[ti] if ti < len(row) else None
        price = row[pi] if pi < len(row) else None
        out.append({"i": i, "title": title if title != "" else None, "price_cell": price if price != "" else None})
        i += 1
    return out


@F.pandas_udf(_ROWS)
def _split_bodies(bodies: pd.Series) -> pd.Series:
    return pd.Series([split_csv_body(b) for b in bodies])


def mean_dollar_amount(cell) -> F.Column:
    """Mean of every ``$`` amount in a price cell (commas ignored), or NULL."""
    amounts = F.regexp_extract_all(cell, F.lit(MONEY_PATTERN), 1)
    values = F.filter(
        F.transform(amounts, lambda a: F.regexp_replace(a, ",", "").try_cast("double")),
        lambda v: v.isNotNull(),
    )
    total = F.aggregate(values, F.lit(0.0), lambda acc, v: acc + v)
    return F.when(F.size(values) > 0, total / F.size(values))


def price_csv_rows(files: DataFrame) -> DataFrame:
    """Raw (file_name, i, title, price_cell) rows of the readable files."""
    # Many files fit one partition of the table, yet each holds many rows to parse.
    files = files.select("file_name", "body").repartition(files.sparkSession.sparkContext.defaultParallelism)
    # Declared as not repeatable, the split is made once a file instead of again in the filter that leaves out empty ones.
    parsed = files.select("file_name", _split_bodies.asNondeterministic()(F.col("body")).alias("rows"))
    return parsed.select("file_name", F.explode("rows").alias("r")).select("file_name", "r.*")


def skipped_price_csv_files(files: DataFrame) -> DataFrame:
    """Files whose header lacks a title or price column."""
    parsed = files.select("file_name", _split_bodies(F.col("body")).alias("rows"))
    return parsed.filter(F.col("rows").isNull()).select("file_name")


def price_csv_listings(files: DataFrame, usd_to_eur: float = USD_TO_EUR, source: str = SOURCE) -> DataFrame:
    """Listings from the CSV files before validation, with ``ingest_order``.

    ``ingest_order`` is (file_name, row index), the order rows were exported in.
    """
    rows = price_csv_rows(files)
    title = F.regexp_replace(F.regexp_replace(F.col("title"), "NEW LISTING", ""), r"(?U)^\s+|\s+$", "")
    usd = mean_dollar_amount(F.col("price_cell"))
    stem = F.regexp_replace(F.col("file_name"), r"\.csv$", "")
    out = rows.select(
        F.concat(F.lit(f"{source}-"), stem, F.lit("-"), F.col("i").cast("string")).alias("listing_id"),
        F.lit(source).alias("source"),
        title.alias("title"),
        F.lit("").alias("description"),
        round_half_up(usd * F.lit(usd_to_eur), 2).alias("price"),
        F.lit("EUR").alias("currency"),
        F.lit("US").alias("country_code"),
        F.lit(1).alias("n_photos"),
        F.lit(ARCHIVE_CREATED_AT_MS).cast("long").alias("created_at"),
        F.current_timestamp().alias("scraped_at"),
        F.regexp_replace(F.regexp_replace(stem, "^ebay_", ""), "_", " ").alias("query_model"),
        F.struct(F.col("file_name"), F.col("i")).alias("ingest_order"),
    ).filter(F.col("price").isNotNull() & (F.col("title") != ""))
    return conform_listings(out, keep=["ingest_order"])


def ingest_price_csvs(files: DataFrame, usd_to_eur: float = USD_TO_EUR, source: str = SOURCE) -> DataFrame:
    """Validated listings from the CSV files, first row kept per listing_id."""
    listings = validate_listings(price_csv_listings(files, usd_to_eur, source))
    return dedup_keep(listings, ["listing_id"], ["ingest_order"], "first")
