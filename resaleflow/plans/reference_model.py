"""The transparent reference price model: per-family log-price percentiles.

``z = ln(1 + price)``. Per model family (and '*' over all train rows) the
10th, 50th and 90th percentiles of z form the point prediction and an 80%
band. The band is calibrated on the validation split by a conformal offset
(conformalized quantile regression, Romano, Patterson and Candes, 2019) and
decoded back to prices. The fitted table has one row per family, so scoring
joins it by broadcast.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from resaleflow.operators.ranking import exact_quantile, grouped_percentiles

Z_CLIP = 12.0
NOMINAL_COVERAGE = 0.8
BAND_Z = 1.2816
BAND_PROBS = {"z10": 0.1, "z50": 0.5, "z90": 0.9}


def log_price(price: Column) -> Column:
    return F.log1p(price.cast("double"))


def family_price_bands(train: DataFrame) -> DataFrame:
    """(model_family, n, z10, z50, z90) per family in train, plus '*' over all train rows."""
    z = train.select("model_family", log_price(F.col("price")).alias("z"))
    per = grouped_percentiles(z.filter(F.col("model_family").isNotNull()), ["model_family"], "z", BAND_PROBS)
    # Prices are cents within a bounded band, so the '*' group holds a bounded number of distinct values.
    star = grouped_percentiles(z.withColumn("_all", F.lit("*")), ["_all"], "z", BAND_PROBS)
    star = star.withColumnRenamed("_all", "model_family")
    return per.select("model_family", "n", "z10", "z50", "z90").unionByName(star.select("model_family", "n", "z10", "z50", "z90"))


@dataclass
class BandModel:
    """Fitted family bands (a small table, one row per family) and the conformal offset."""

    bands: DataFrame
    offset: float = 0.0
    _star: tuple | None = None

    def star(self) -> tuple:
        """(z10, z50, z90) of the '*' row, used for NULL and unseen families."""
        if self._star is None:
            r = self.bands.filter(F.col("model_family") == "*").first()
            self._star = (r["z10"], r["z50"], r["z90"])
        return self._star

    def attach(self, rows: DataFrame, family: str = "model_family") -> DataFrame:
        """Add z10, z50, z90 of each row's family, '*' for NULL or unseen families."""
        s10, s50, s90 = self.star()
        fam = self.bands.filter(F.col("model_family") != "*").select(
            F.col("model_family").alias("_fam"), F.col("z10").alias("_f10"), F.col("z50").alias("_f50"),
            F.col("z90").alias("_f90"))
        # One row per family: the fitted table is broadcast.
        j = rows.join(F.broadcast(fam), rows[family] == fam["_fam"], "left")
        return j.select(
            *[rows[c] for c in rows.columns],
            F.coalesce("_f10", F.lit(s10)).alias("z10"), F.coalesce("_f50", F.lit(s50)).alias("z50"),
            F.coalesce("_f90", F.lit(s90)).alias("z90"),
        )

    def predict(self, rows: DataFrame, family: str = "model_family", offset: float | None = None) -> DataFrame:
        """Add predicted_price, price_low and price_high."""
        off = self.offset if offset is None else offset
        z = self.attach(rows, family)
        return z.withColumns(decode_interval(F.col("z50"), F.col("z10"), F.col("z90"), off))


def decode_point(z: Column) -> Column:
    """Price from a log-space score, clipped to [0, 12] first."""
    return F.expm1(F.least(F.greatest(z, F.lit(0.0)), F.lit(Z_CLIP)))


def decode_interval(z_point: Column, z_low: Column, z_high: Column, offset: float) -> dict[str, Column]:
    """Point price and calibrated bounds: widened, decoded without clip, ordered, floored at 0."""
    lo = F.expm1(z_low - F.lit(offset))
    hi = F.expm1(z_high + F.lit(offset))
    return {
        "predicted_price": decode_point(z_point),
        "price_low": F.greatest(F.least(lo, hi), F.lit(0.0)),
        "price_high": F.greatest(F.greatest(lo, hi), F.lit(0.0)),
    }


def conformal_offset(val: DataFrame, z_low: str = "z10", z_high: str = "z90",
                     coverage: float = NOMINAL_COVERAGE) -> tuple[int, float | None, float]:
    """(n, level, offset) calibrating [z_low, z_high] on validation rows.

    E = max(lo - y, y - hi); level = min(1, ceil((n + 1) c) / n); offset is the
    exact ``level`` quantile of E, floored at 0.
    """
    e = val.select(F.greatest(F.col(z_low) - log_price(F.col("price")),
                              log_price(F.col("price")) - F.col(z_high)).alias("e"))
    n = e.count()
    if n == 0:
        return 0, None, 0.0
    level = min(1.0, math.ceil((n + 1) * coverage) / n)
    q = exact_quantile(e, "e", level)
    return n, level, max(0.0, q if q is not None else 0.0)


def residual_band(train_with_bands: DataFrame) -> tuple[int, float, float]:
    """(n, sd, half_width) of the fallback band: z50 +- 1.2816 residual deviations."""
    r = train_with_bands.select((log_price(F.col("price")) - F.col("z50")).alias("r"))
    row = r.agg(F.count(F.lit(1)).alias("n"), F.stddev_pop("r").alias("sd")).first()
    sd = row["sd"] if row["sd"] is not None else 0.0
    return row["n"], sd, BAND_Z * sd
