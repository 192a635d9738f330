"""Evaluation metrics and the market report tables.

Aggregates are single partial-aggregation passes. Where a report needs a
global statistic first (histogram ranges, decile edges), that statistic is
one small aggregate read back as scalars, and the second pass is again a
distributed aggregate; rows are never gathered on the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from resaleflow.operators.ranking import exact_quantiles, grouped_percentiles

APPROX_ACCURACY = 10_000  # rank error of at most 1/10,000 of the group size
HIST_BINS = 40
WHISKER = 1.5


def regression_metrics(df: DataFrame, by: Sequence[str], y: str = "price", p: str = "predicted_price") -> DataFrame:
    """n, MAE, MAPE (percent, rows with y > 1e-6) and R-squared per group, unweighted."""
    yc, pc = F.col(y).cast("double"), F.col(p).cast("double")
    err = F.abs(yc - pc)
    agg = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(err).alias("mae"),
        (F.lit(100.0) * F.avg(F.when(yc > 1e-6, err / yc))).alias("mape"),
        F.sum((yc - pc) * (yc - pc)).alias("_sse"),
        F.var_pop(yc).alias("_var"),
    )
    r2 = F.when(F.col("_var") > 0, F.lit(1.0) - F.col("_sse") / (F.col("_var") * F.col("n")))
    return agg.select(*by, "n", "mae", "mape", r2.alias("r2"))


def interval_metrics(df: DataFrame, by: Sequence[str], y: str = "price") -> DataFrame:
    """n, coverage of [price_low, price_high] (inclusive) and mean width per group."""
    yc = F.col(y)
    inside = ((yc >= F.col("price_low")) & (yc <= F.col("price_high"))).cast("double")
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.avg(inside).alias("coverage"),
        F.avg(F.col("price_high") - F.col("price_low")).alias("mean_width"),
    )


def calibration_by_decile(test: DataFrame) -> DataFrame:
    """Mean predicted and actual price per prediction decile (right-closed bins)."""
    spark = test.sparkSession
    edges = exact_quantiles(test, "predicted_price", [i / 10 for i in range(11)])
    schema = "bin int, lower double, upper double, n long, mean_predicted double, mean_actual double"
    if edges[0] is None:
        return spark.createDataFrame([], schema)
    distinct = sorted(set(edges))
    if len(distinct) == 1:
        distinct = distinct * 2
    inner = distinct[1:]
    pred = F.col("predicted_price")
    bin_expr = sum(((pred > F.lit(e)).cast("int") for e in inner), F.lit(0))
    bin_expr = F.least(bin_expr, F.lit(len(inner) - 1))
    stats = test.groupBy(bin_expr.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), F.avg(pred).alias("mean_predicted"), F.avg("price").alias("mean_actual"))
    lowers = F.array(*[F.lit(e) for e in distinct[:-1]])
    uppers = F.array(*[F.lit(e) for e in distinct[1:]])
    return stats.select(
        F.col("bin").cast("int"), F.element_at(lowers, F.col("bin") + 1).alias("lower"),
        F.element_at(uppers, F.col("bin") + 1).alias("upper"), "n", "mean_predicted", "mean_actual")


def residual_histogram(test: DataFrame, bins: int = HIST_BINS) -> DataFrame:
    """Equal-width histogram of price - predicted_price with a Gaussian kernel density per bin."""
    spark = test.sparkSession
    r = test.select((F.col("price") - F.col("predicted_price")).alias("r"))
    s = r.agg(F.min("r").alias("lo"), F.max("r").alias("hi"), F.stddev_samp("r").alias("sd"),
              F.count(F.lit(1)).alias("n")).first()
    schema = "bin int, lower double, upper double, n long, density double"
    if not s["n"]:
        return spark.createDataFrame([], schema)
    lo, hi, n = float(s["lo"]), float(s["hi"]), int(s["n"])
    width = (hi - lo) / bins
    edges = [lo + j * width for j in range(bins)] + [hi]
    if width > 0:
        b = F.least(F.floor((F.col("r") - F.lit(lo)) / F.lit(width)).cast("int"), F.lit(bins - 1))
    else:
        b = F.lit(bins - 1)
    h = s["sd"] * n ** (-0.2) if s["sd"] is not None and s["sd"] > 0 and width > 0 else None
    aggs = [F.count(F.lit(1)).alias("c")]
    counts = {row["b"]: row["c"] for row in r.groupBy(b.alias("b")).agg(*aggs).collect()}
    dens = [None] * bins
    if h is not None:
        centres = [(edges[j] + edges[j + 1]) / 2 for j in range(bins)]
        norm = 1.0 / math.sqrt(2 * math.pi)
        kernel = [F.sum(F.exp(F.lit(-0.5) * F.pow((F.lit(x) - F.col("r")) / F.lit(h), 2))).alias(f"k{j}")
                  for j, x in enumerate(centres)]
        k = r.agg(*kernel).first()
        dens = [norm * k[f"k{j}"] / (n * h) for j in range(bins)]
    rows = [(j, edges[j], edges[j + 1], int(counts.get(j, 0)), dens[j]) for j in range(bins)]
    return spark.createDataFrame(rows, schema)


def predicted_vs_actual_range(test: DataFrame) -> DataFrame:
    """Pooled maximum and 99th percentile of actual and predicted test prices, times 1.05."""
    spark = test.sparkSession
    pooled = test.select(F.col("price").cast("double").alias("v")).unionByName(
        test.select(F.col("predicted_price").alias("v")))
    n = test.count()
    mx = pooled.agg(F.max("v")).first()[0]
    p99 = exact_quantiles(pooled, "v", [0.99])[0]
    row = (n, mx, p99, None if mx is None else 1.05 * mx, None if p99 is None else 1.05 * p99)
    return spark.createDataFrame([row], "n long, max_value double, p99 double, axis_max double, axis_max_robust double")


def price_box(corpus: DataFrame, group: str = "model_family") -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outliers of price per group, ordered by median."""
    q = grouped_percentiles(corpus, [group], "price", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    # One row per group: the statistics are broadcast back to the rows.
    j = corpus.select(group, "price").join(F.broadcast(q), group)
    lo_fence = F.col("q1") - F.lit(WHISKER) * F.col("iqr")
    hi_fence = F.col("q3") + F.lit(WHISKER) * F.col("iqr")
    w = j.groupBy(group).agg(
        F.min(F.when(F.col("price") >= lo_fence, F.col("price"))).alias("whisker_low"),
        F.max(F.when(F.col("price") <= hi_fence, F.col("price"))).alias("whisker_high"),
    )
    j2 = j.join(F.broadcast(w), group)
    out = j2.groupBy(group, "n", "q1", "median", "q3", "iqr", "whisker_low", "whisker_high").agg(
        F.count_if((F.col("price") < F.col("whisker_low")) | (F.col("price") > F.col("whisker_high"))).alias("n_outliers"))
    # The ordering window spans one row per group.
    order = F.row_number().over(Window.orderBy(F.asc("median"), F.asc(group))).cast("int")
    return out.withColumn("order", order)


def median_price_by_storage(specs: DataFrame) -> DataFrame:
    """n and median price per storage tier for rows priced within [50, 2500]."""
    rows = specs.filter(F.col("storage_gb").isNotNull() & F.col("price").between(50, 2500))
    return grouped_percentiles(rows, ["storage_gb"], "price", {"median_price": 0.5})


def spec_price_ladder(specs: DataFrame) -> DataFrame:
    """n, 10th percentile, median and 90th percentile of price per (family, storage, condition)."""
    return grouped_percentiles(specs, ["model_family", "storage_gb", "condition_label"], "price",
                               {"p10": 0.1, "median": 0.5, "p90": 0.9})


def cross_source_price_gap(corpus: DataFrame, local: str = "wallapop") -> DataFrame:
    """Median price per (family, source) and its ratio to the family's local-market median."""
    med = grouped_percentiles(corpus, ["model_family", "source"], "price", {"median_price": 0.5})
    base = med.filter(F.col("source") == local).select("model_family", F.col("median_price").alias("_local"))
    j = med.join(F.broadcast(base), "model_family", "left")
    return j.select("model_family", "source", "n", "median_price",
                    F.try_divide(F.col("median_price"), F.col("_local")).alias("ratio_to_wallapop"))


def approx_quartiles(corpus: DataFrame, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Exact n and approximate price quartiles per family, each a price of the family."""
    q = F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy)
    out = corpus.groupBy("model_family").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select("model_family", "n", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"),
                      F.col("q")[2].alias("q3"))


def approx_medians(train: DataFrame, accuracy: int = APPROX_ACCURACY) -> DataFrame:
    """Exact counts and approximate battery and storage medians per family and overall ('*')."""
    def aggs():
        return [
            F.count("battery_pct").alias("n_battery"), F.count("storage_gb").alias("n_storage"),
            F.percentile_approx(F.col("battery_pct").cast("double"), 0.5, accuracy).alias("battery_median"),
            F.percentile_approx(F.col("storage_gb").cast("double"), 0.5, accuracy).alias("storage_median"),
        ]

    per = train.groupBy(F.col("family_level").alias("model_family")).agg(*aggs())
    star = train.agg(*aggs()).select(F.lit("*").alias("model_family"), "*")
    return per.unionByName(star)
