"""Runnable reports on sellers, from their item pages.

Each job takes (spark, data_dir) and returns its result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from resaleflow.plans import sellers as S
from resaleflow.plans.reference_model import BandModel
from resaleflow.plans.training_context import TrainingContext
from resaleflow.sources.tables import read_table


def relisted_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phones that a seller posted again under a new id, which resets the listing's age."""
    return S.relisted(read_table(spark, data_dir, "seller_items"))


def seller_price_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sellers who ask far less than the market for most of their phones."""
    return S.price_anomalies(read_table(spark, data_dir, "seller_items"), BandModel(TrainingContext(spark, data_dir).bands))


def copied_photo_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings whose photos another seller posted first, a sign of fake offers."""
    return S.copied_photos(read_table(spark, data_dir, "seller_items"))
