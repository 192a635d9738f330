"""Runnable reports on the market over time, from the weekly marketplace snapshots.

Each job takes (spark, data_dir) and returns its result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resaleflow.functions.specs import model_family
from resaleflow.functions.text import blob
from resaleflow.operators.accessories import drop_accessories
from resaleflow.operators.validate import validate_listings
from resaleflow.plans import backtest as B
from resaleflow.plans import listing_versions as V
from resaleflow.plans import market_history as H
from resaleflow.session import job_dir
from resaleflow.sources.tables import read_table
from resaleflow.sources.versions import VersionedTable


def marketplace_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All valid marketplace rows of all snapshots, without accessories."""
    rows = read_table(spark, data_dir, "listing_snapshots").filter(F.col("source") == "wallapop")
    return drop_accessories(validate_listings(rows))


def time_to_sell_by_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """How fast phones of each model sell: the share sold within four weeks and the median days."""
    rows = marketplace_rows(spark, data_dir)
    family = model_family(blob(F.col("title"), F.col("description")))
    return H.time_to_sell(rows.select("listing_id", "snapshot_date", "row_seq", family.alias("model_family")))


def weekly_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price index per model and overall, free of changes in which phones are on sale."""
    return H.price_index(H.priced_phones(marketplace_rows(spark, data_dir)))


def walk_forward_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly error of a price model fitted anew each week, against one never fitted again."""
    return H.walk_forward(H.priced_phones(marketplace_rows(spark, data_dir)))


def deal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per decision of the deal score in past weeks, the share of phones gone four weeks later."""
    seen = read_table(spark, data_dir, "listing_snapshots").filter(F.col("source") == "wallapop").select("listing_id", "snapshot_date")
    return B.deal_backtest(H.priced_phones(marketplace_rows(spark, data_dir), B.RISK_COLUMNS), seen)


def listing_history(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Every version of every listing; a later run with the same ``path`` adds the snapshots that are new."""
    history = VersionedTable(spark, path or os.path.join(job_dir(spark, "listing-history"), "versions"))
    V.add_snapshots(history, read_table(spark, data_dir, "listing_snapshots"))
    return V.read_history(history)
