"""Listing validation: five row rules, quarantine and a per-batch audit.

A row is kept unless one of the rules fails. Each row is judged alone, so the
rules are a single projection with no shuffle; the audit is one partial
aggregation per (source, snapshot_date).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from resaleflow.schema import REQUIRED_COLUMNS

# Rule names, in the order failures are reported.
RULES: tuple[str, ...] = (
    "price_not_numeric",
    "price_out_of_range",
    "title_too_short",
    "missing_id",
    "non_eur",
)

MAX_PRICE = 5000.0
MIN_TITLE_CHARS = 5
MAX_DROP_SHARE = 0.25


def require_columns(df: DataFrame, columns=REQUIRED_COLUMNS) -> None:
    """Fail when a column needed for validation is absent."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"listing input lacks required columns: {missing}")


def rule_columns(df: DataFrame) -> dict[str, Column]:
    """One boolean column per rule: true when the row fails it."""
    require_columns(df)
    price = F.col("price").try_cast("double")
    is_nan = F.coalesce(F.isnan(price), F.lit(False))
    currency = F.coalesce(F.col("currency").cast("string"), F.lit("EUR")) if "currency" in df.columns else F.lit("EUR")
    return {
        "price_not_numeric": price.isNull() | is_nan,
        "price_out_of_range": F.coalesce(~is_nan & ((price <= 0) | (price > MAX_PRICE)), F.lit(False)),
        "title_too_short": F.char_length(F.coalesce(F.col("title").cast("string"), F.lit(""))) < MIN_TITLE_CHARS,
        "missing_id": F.col("listing_id").isNull(),
        "non_eur": F.upper(currency) != F.lit("EUR"),
    }


def is_valid(df: DataFrame) -> Column:
    """True when the row passes every rule."""
    rules = rule_columns(df)
    fails = F.lit(False)
    for name in RULES:
        fails = fails | rules[name]
    return ~fails


def validate_listings(df: DataFrame) -> DataFrame:
    """Keep the rows that pass all five rules; columns are unchanged."""
    return df.filter(is_valid(df))


def failed_rules(df: DataFrame) -> Column:
    """Names of the failed rules, in rule order."""
    rules = rule_columns(df)
    return F.array_compact(F.array(*[F.when(rules[n], F.lit(n)) for n in RULES]))


def quarantine_invalid_listings(df: DataFrame) -> DataFrame:
    """Rows failing at least one rule, with ``failed_rules`` listing them all."""
    return df.withColumn("failed_rules", failed_rules(df)).filter(F.size("failed_rules") > 0)


def validation_audit(df: DataFrame, batch_cols=("source", "snapshot_date")) -> DataFrame:
    """Per batch: rows in, failures per rule, rows kept, and a heavy-loss warning.

    Rules overlap, so failure counts may sum to more than the dropped rows.
    """
    rules = rule_columns(df)
    aggs = [F.count(F.lit(1)).alias("n_in")]
    aggs += [F.count_if(rules[n]).alias(f"n_{n}") for n in RULES]
    aggs.append(F.count_if(is_valid(df)).alias("n_kept"))
    out = df.groupBy(*batch_cols).agg(*aggs)
    return out.withColumn("warn", audit_warning(F.col("n_in"), F.col("n_kept")))


def audit_warning(n_in: Column, n_kept: Column) -> Column:
    """True when a batch is empty or loses more than a quarter of its rows."""
    return (n_in == 0) | ((n_in - n_kept) / n_in > F.lit(MAX_DROP_SHARE))
