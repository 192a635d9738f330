"""Runnable training-side jobs: split, features, reference model, metrics and reports.

Each job takes (spark, data_dir) and returns its result DataFrame.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resaleflow.functions.specs import extract_specs
from resaleflow.plans import metrics as M
from resaleflow.plans import reference_model as RM
from resaleflow.plans import training_data as TD
from resaleflow.plans.training_context import TrainingContext

KEY = ["source", "listing_id"]


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-time split of the corpus: oldest 70% train, next 15% val, newest 15% test."""
    return TrainingContext(spark, data_dir).split.select(*KEY, "t", "pos", "split")


def cv_fold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three expanding-window folds over the train rows."""
    s = TrainingContext(spark, data_dir).split.filter(F.col("split") == "train")
    return TD.cv_folds(s).select("fold", *KEY, "role")


def imputation_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-family and global fill values fitted on the train split."""
    return TD.imputation_medians(TrainingContext(spark, data_dir).train)


def impute_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled battery, storage, year, age and condition for every split row."""
    ctx = TrainingContext(spark, data_dir)
    x = TD.impute(ctx.engineered, ctx.state)
    return x.select(*KEY, "battery_pct", "storage_gb", "model_year", "days_since_posted", "condition_label",
                    "has_battery_info")


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Family and colour one-hot codes over the levels seen in train."""
    ctx = TrainingContext(spark, data_dir)
    fi, fo = TD.one_hot(F.col("family_level"), ctx.state.family_levels)
    ci, co = TD.one_hot(F.col("color_level"), ctx.state.color_levels)
    return ctx.engineered.select(*KEY, fi.alias("fam_index"), ci.alias("color_index"),
                                 fo.alias("fam_onehot"), co.alias("color_onehot"))


def tfidf_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 most frequent description words of train rows with their idf."""
    return TD.tfidf_vocabulary(TrainingContext(spark, data_dir).train).select("term", "count", "df", "idf", "rank")


def tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit-length TF-IDF weights per (row, term), positive weights only."""
    ctx = TrainingContext(spark, data_dir)
    vocab = ctx.state.vocabulary
    terms = F.array(*[F.lit(t) for t, _ in vocab])
    w = TD.with_tfidf(ctx.split.select(*KEY, "description"), vocab, out="w")
    z = w.select(*KEY, F.posexplode("w").alias("i", "weight")).filter(F.col("weight") > 0)
    return z.select(*KEY, F.element_at(terms, F.col("i") + 1).alias("term"), "weight")


def target_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed mean-price encoding of model family fitted on train."""
    ctx = TrainingContext(spark, data_dir)
    return TD.target_encoding(ctx.split.filter(F.col("split") == "train"))


def feature_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's input features in their fixed order, with their block."""
    st = TrainingContext(spark, data_dir).state
    rows = [(i, n, b) for i, (n, b) in enumerate(st.feature_names())]
    return spark.createDataFrame(rows, "pos int, name string, block string")


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The assembled numeric feature vector of every corpus row."""
    ctx = TrainingContext(spark, data_dir)
    return ctx.features.select(*KEY, "split", "features")


def feature_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, features per block and values still missing after imputation."""
    ctx = TrainingContext(spark, data_dir)
    names = ctx.state.feature_names()
    blocks = ["numeric", "binary", "family", "color", "tfidf"]
    idx = {b: [i for i, (_, bb) in enumerate(names) if bb == b] for b in blocks}
    f = F.col("features")

    def missing(i):
        v = F.get(f, i)
        return (v.isNull() | F.isnan(v)).cast("long")

    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for b in blocks:
        expr = sum((missing(i) for i in idx[b]), F.lit(0).cast("long"))
        aggs.append(F.sum(expr).alias(f"m_{b}"))
    a = ctx.features.select("features").agg(*aggs).first()
    rows = [(b, len(idx[b]), a["n_rows"], int(a[f"m_{b}"] or 0)) for b in blocks]
    return spark.createDataFrame(rows, "block string, n_features int, n_rows long, n_missing long")


def family_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-family 10th, 50th and 90th percentiles of log price on train."""
    return TrainingContext(spark, data_dir).bands


def residual_band_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fallback band: z50 +- 1.2816 residual standard deviations."""
    ctx = TrainingContext(spark, data_dir)
    train = ctx.band_model.attach(ctx.split.filter(F.col("split") == "train"))
    n, sd, hw = RM.residual_band(train)
    return spark.createDataFrame([(n, sd, hw)], "n long, sd double, half_width double")


def conformal_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation-calibrated widening offset of the 80% band."""
    ctx = TrainingContext(spark, data_dir)
    val = ctx.band_model.attach(ctx.split.filter(F.col("split") == "val"))
    n, level, offset = RM.conformal_offset(val)
    return spark.createDataFrame([(n, level, offset)], "n long, level double, offset double")


def predict_price_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fair price and calibrated 80% interval of every corpus row."""
    p = TrainingContext(spark, data_dir).predictions
    return p.select(*KEY, "split", "price", "predicted_price", "price_low", "price_high")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE, MAPE, R-squared and n of reference-model predictions per split."""
    return M.regression_metrics(TrainingContext(spark, data_dir).predictions, ["split"])


def interval_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interval coverage and width per split, before and after calibration."""
    ctx = TrainingContext(spark, data_dir)
    after = M.interval_metrics(ctx.predictions, ["split"]).withColumn("calibrated", F.lit(True))
    raw = ctx.band_model.predict(ctx.split, offset=0.0)
    before = M.interval_metrics(raw, ["split"]).withColumn("calibrated", F.lit(False))
    return after.unionByName(before).select("split", "calibrated", "n", "coverage", "mean_width")


def _test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return TrainingContext(spark, data_dir).predictions.filter(F.col("split") == "test")


def calibration_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean predicted and actual price per prediction decile on test."""
    return M.calibration_by_decile(_test_predictions(spark, data_dir))


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """40-bin histogram of test residuals with a kernel density per bin."""
    return M.residual_histogram(_test_predictions(spark, data_dir))


def predicted_vs_actual_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared plot range of predicted and actual test prices."""
    return M.predicted_vs_actual_range(_test_predictions(spark, data_dir))


def _corpus_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_specs(TrainingContext(spark, data_dir).corpus.drop("model_family"), fuzzy=False)


def price_box_by_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of corpus prices per family, ordered by median."""
    return M.price_box(TrainingContext(spark, data_dir).corpus)


def median_price_by_storage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median corpus price per storage tier within [50, 2500]."""
    return M.median_price_by_storage(_corpus_specs(spark, data_dir))


def spec_price_ladder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price percentiles by family, storage and condition."""
    return M.spec_price_ladder(_corpus_specs(spark, data_dir))


def cross_source_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median price per family and source relative to the local marketplace."""
    return M.cross_source_price_gap(TrainingContext(spark, data_dir).corpus)


def approx_price_quantiles_by_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate price quartiles per family within 1% rank error."""
    return M.approx_quartiles(TrainingContext(spark, data_dir).corpus)


def approx_imputation_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate per-family battery and storage medians within 1% rank error."""
    return M.approx_medians(TrainingContext(spark, data_dir).train)
