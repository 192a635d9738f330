"""Shared inputs of the training-side jobs: corpus, split, engineered rows, fitted state."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resaleflow.plans import corpus as C
from resaleflow.plans import reference_model as RM
from resaleflow.plans import training_data as TD
from resaleflow.sources.tables import read_table
from resaleflow.operators.ranking import cut_lineage


class TrainingContext:
    """Lazily built corpus, time split and fitted state for one input folder.

    The split is checkpointed when it is ranked, and so are the engineered rows,
    so the jobs that read them several times do not recompute the text extraction.
    """

    def __init__(self, spark: SparkSession, data_dir: str, tables: dict[str, DataFrame] | None = None):
        """``tables`` holds input tables that aren't to be read from ``data_dir``."""
        self.spark = spark
        self.data_dir = data_dir
        self.tables = tables or {}

    def table(self, name: str) -> DataFrame:
        return self.tables[name] if name in self.tables else read_table(self.spark, self.data_dir, name)

    @cached_property
    def corpus(self) -> DataFrame:
        c = C.build_training_corpus(self.table("listing_snapshots"), self.table("price_csv_files"),
                                    self.table("resale_rows"), self.table("source_weights"))
        return cut_lineage(c)

    @cached_property
    def split(self) -> DataFrame:
        return TD.time_split(self.corpus)

    @cached_property
    def engineered(self) -> DataFrame:
        return cut_lineage(TD.engineered(self.split))

    @cached_property
    def train(self) -> DataFrame:
        return self.engineered.filter(F.col("split") == "train")

    @cached_property
    def state(self) -> TD.FeatureState:
        return TD.fit_feature_state(self.train)

    @cached_property
    def features(self) -> DataFrame:
        return TD.feature_columns(self.engineered, self.state)

    @cached_property
    def bands(self) -> DataFrame:
        return RM.family_price_bands(self.split.filter(F.col("split") == "train")).persist()

    @cached_property
    def band_model(self) -> RM.BandModel:
        m = RM.BandModel(self.bands)
        val = m.attach(self.split.filter(F.col("split") == "val"))
        _, _, offset = RM.conformal_offset(val)
        m.offset = offset
        return m

    @cached_property
    def predictions(self) -> DataFrame:
        """Reference-model prices and calibrated interval for every split row."""
        return self.band_model.predict(self.split)
