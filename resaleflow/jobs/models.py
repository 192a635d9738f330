"""Runnable model jobs: fits, tuning, importances, training run, artifacts and scans.

Each job takes (spark, data_dir). A job about one model trains that model alone.
The deal jobs load the artifacts saved for the same inputs and settings, training
them once when they do not exist yet.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resaleflow.models import boosting as B
from resaleflow.models import price_models as PM
from resaleflow.models import shap
from resaleflow.operators.ranking import group_positions
from resaleflow.operators.risk import assess_risk
from resaleflow.plans import corpus as C
from resaleflow.plans import listings as L
from resaleflow.plans import metrics as M
from resaleflow.plans import scoring as SC
from resaleflow.plans import training_data as TD
from resaleflow.plans.reference_model import decode_point
from resaleflow.plans.training_context import TrainingContext
from resaleflow.session import job_dir
from resaleflow.sources.tables import read_table
from resaleflow.operators.ranking import cut_lineage

KEY = ["source", "listing_id"]
BATCH = ["query_model", "query_city"]
GRID = {"n_trees": (300, 500), "depth": (4, 6), "learning_rate": (0.03, 0.05, 0.1)}


def _fitted(spark: SparkSession, data_dir: str, *configs: B.BoostConfig) -> tuple[DataFrame, list[str], list[B.Ensemble]]:
    """All split rows with features, the feature names, and one model per setting fitted on train, side by side."""
    ctx = TrainingContext(spark, data_dir)
    rows = PM.training_rows(ctx)
    train = rows.filter(F.col("split") == "train")
    with ThreadPoolExecutor(max_workers=len(configs)) as pool:
        found = list(pool.map(lambda cfg: B.fit(train, cfg), configs))
    return rows, [n for n, _ in ctx.state.feature_names()], found


def fit_ridge_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intercept and per-feature coefficients of the weighted ridge baseline."""
    ctx = TrainingContext(spark, data_dir)
    model = PM.fit_ridge(PM.training_rows(ctx).filter(F.col("split") == "train"), label="y")
    names = [n for n, _ in ctx.state.feature_names()]
    rows = [("(intercept)", float(model.intercept))] + [(n, float(c)) for n, c in zip(names, model.coef)]
    return spark.createDataFrame(rows, "name string, coef double")


def _point_predictions(spark: SparkSession, data_dir: str, cfg: B.BoostConfig) -> DataFrame:
    rows, _, (model,) = _fitted(spark, data_dir, cfg)
    z = B.score(model, rows.filter(F.col("split").isin("val", "test")), "z")
    return z.select(*KEY, "split", decode_point(F.col("z")).alias("predicted_price"))


def fit_boosted_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main boosted model predictions for validation and test rows."""
    return _point_predictions(spark, data_dir, B.MAIN)


def fit_challenger_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Challenger boosted model predictions for validation and test rows."""
    return _point_predictions(spark, data_dir, B.CHALLENGER)


def fit_quantile_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw log-space 10th and 90th percentile bounds of every split row."""
    rows, _, (low, high) = _fitted(spark, data_dir, *(B.QUANTILE.replace(alpha=a) for a in (0.1, 0.9)))
    return B.score(high, B.score(low, rows, "z_low"), "z_high").select(*KEY, "split", "z_low", "z_high")


def rank_settings(train: DataFrame, main: B.BoostConfig = B.MAIN, grid: dict = GRID, parallelism: int = 8) -> list[tuple]:
    """(n_trees, depth, learning_rate, mean fold MAE in log space, rank) of each grid setting, best first.

    One fit per (depth, rate, fold) at the largest tree count serves every tree
    count of the grid, since the first k trees of a boosted run are the k-tree model.
    """
    folds = cut_lineage(TD.cv_folds(train))
    jobs = [(d, lr, f) for d in grid["depth"] for lr in grid["learning_rate"] for f in (1, 2, 3)]

    def run(job):
        d, lr, f = job
        part = folds.filter(F.col("fold") == f)
        cfg = main.replace(n_trees=max(grid["n_trees"]), depth=d, learning_rate=lr)
        model = B.fit(part.filter(F.col("role") == "train"), cfg)
        scored = part.filter(F.col("role") == "test")
        for n in grid["n_trees"]:
            scored = B.score(model.first(n), scored, f"z{n}")
        errors = scored.agg(*(F.avg(F.abs(F.col(f"z{n}") - F.col("y"))).alias(str(n)) for n in grid["n_trees"])).first()
        return job, {n: errors[str(n)] for n in grid["n_trees"]}

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        results = list(pool.map(run, jobs))
    rows = []
    for n in grid["n_trees"]:
        for d in grid["depth"]:
            for lr in grid["learning_rate"]:
                maes = [r[n] for (dd, ll, _), r in results if dd == d and ll == lr]
                rows.append((n, d, lr, sum(maes) / len(maes)))
    rows.sort(key=lambda r: (r[3], r[0], r[1], r[2]))
    return [(n, d, lr, m, i + 1) for i, (n, d, lr, m) in enumerate(rows)]


def _with_setting(cfg: B.BoostConfig, setting: tuple) -> B.BoostConfig:
    return cfg.replace(n_trees=setting[0], depth=setting[1], learning_rate=setting[2])


def tune_boosted_grid(spark: SparkSession, data_dir: str, grid: dict = GRID) -> DataFrame:
    """Mean fold MAE (log space) of each grid setting, ranked; the best is refit on train and saved."""
    data = PM.training_rows(TrainingContext(spark, data_dir)).filter(F.col("split") == "train")
    ranked = rank_settings(data, grid=grid)
    B.fit(data, _with_setting(B.MAIN, ranked[0])).save(spark, os.path.join(job_dir(spark, "tuned-model"), "model"))
    return spark.createDataFrame(ranked, "n_trees int, depth int, learning_rate double, mean_mae double, rank int")


def promote_tuned_model(spark: SparkSession, data_dir: str, grid: dict = GRID, main: B.BoostConfig = B.MAIN,
                        **others: B.BoostConfig) -> DataFrame:
    """Compare tuned settings of the main model with the default ones on newer rows, and put the better one to use.

    Settings are tuned on train rows only. The version with the lower error on test rows gets its interval and feature state, is
    saved with them and published for the deal scans; the default wins a tie. ``others`` are the settings
    of the challenger and quantile models.
    """
    ctx = TrainingContext(spark, data_dir)
    PM.require_rows(ctx)
    rows = PM.training_rows(ctx)
    train = rows.filter(F.col("split") == "train")
    with ThreadPoolExecutor(max_workers=1) as pool:
        # The default version needs nothing from the tuning, so it is fitted meanwhile.
        default = pool.submit(B.fit, train, main)
        configs = {"default": main, "tuned": _with_setting(main, rank_settings(train, main, grid)[0])}
        fitted = {"default": default.result()}
    fitted["tuned"] = fitted["default"] if configs["tuned"] == main else B.fit(train, configs["tuned"])

    scored = rows.filter(F.col("split") != "train")
    for name, model in fitted.items():
        scored = B.score(model, scored, name)
    mae = {n: F.avg(F.abs(F.col("price") - decode_point(F.col(n)))).alias(n) for n in fitted}
    errors = {r["split"]: r for r in scored.groupBy("split").agg(F.count(F.lit(1)).alias("n"), *mae.values()).collect()}
    best = "tuned" if errors["test"]["tuned"] < errors["test"]["default"] else "default"

    store = PM.model_store(spark, data_dir)
    version = store.new_version()
    PM.train_price_models(ctx, version, main=configs[best], fitted=fitted[best], **others)
    store.publish(version)
    return spark.createDataFrame(
        [(name, c.n_trees, c.depth, c.learning_rate, errors["val"]["n"], errors["test"]["n"], errors["val"][name], errors["test"][name], name == best)
         for name, c in configs.items()],
        "version string, n_trees int, depth int, learning_rate double, n_val long, n_test long, val_mae double, test_mae double, promoted boolean")


def compare_training_sources(spark: SparkSession, data_dir: str, lists: Sequence[Sequence[str]] = (C.ALL_SOURCES, ("wallapop",)),
                             cfg: B.BoostConfig = B.MAIN, market: str = "wallapop") -> DataFrame:
    """Error of the main model on the local market's newest rows, for each list of sources it may learn from.

    Features and model are fitted anew for each list, on its own train rows and weights. All are tested on the same rows.
    """
    ctx = TrainingContext(spark, data_dir)
    names = ["listing_snapshots", "price_csv_files", "resale_rows", "source_weights"]
    test = cut_lineage(ctx.engineered.filter((F.col("split") == "test") & (F.col("source") == market)))

    def run(sources: Sequence[str]) -> tuple:
        allowed = C.build_training_corpus(*[ctx.table(n) for n in names], sources=sources).select(*KEY, "sample_weight")
        train = cut_lineage(ctx.train.drop("sample_weight").join(allowed, KEY))
        state = TD.fit_feature_state(train)
        y = F.log1p(F.col("price").cast("double")).alias("y")
        data = cut_lineage(TD.feature_columns(train, state).select("features", "sample_weight", y))
        unseen = cut_lineage(TD.feature_columns(test, state).select("price", "features"))
        priced = B.score(B.fit(data, cfg), unseen, "z").select("price", decode_point(F.col("z")).alias("predicted_price"))
        found = M.regression_metrics(priced, []).first()
        return ",".join(sorted(set(sources))), data.count(), found["n"], found["mae"], found["mape"], found["r2"]

    return spark.createDataFrame([run(sources) for sources in lists],
                                 "sources string, n_train long, n_test long, mae double, mape double, r2 double")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most important features of the main model."""
    _, names, (model,) = _fitted(spark, data_dir, B.MAIN)
    return spark.createDataFrame(B.importances(model, names, 20), "rank int, name string, importance double")


def train_price_models(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the training job and return its per (model, split) metrics."""
    store = PM.model_store(spark, data_dir)
    path = out_dir or store.new_version()
    run = PM.train_price_models(TrainingContext(spark, data_dir), path)
    if out_dir is None:
        store.publish(path)
    return run.metrics


def model_artifact_roundtrip(spark: SparkSession, data_dir: str, **configs: B.BoostConfig) -> DataFrame:
    """Test-row predictions from artifacts reloaded in a new session, flagged when equal to the freshly trained ones."""
    path = job_dir(spark, "roundtrip")
    run = PM.train_price_models(TrainingContext(spark, data_dir), os.path.join(path, "artifacts"), **configs)
    test = run.predictions.select(*KEY, "split", "features").filter(F.col("split") == "test").drop("split")
    prices = ["predicted_price", "price_low", "price_high"]
    before = PM.predict(run.artifacts, test).withColumn("_before", F.struct(*prices)).drop(*prices)
    before.select(*KEY, "features", "_before").write.parquet(os.path.join(path, "before"))
    fresh = spark.newSession()
    after = PM.predict(PM.Artifacts.load(fresh, os.path.join(path, "artifacts")),
                       fresh.read.parquet(os.path.join(path, "before")))
    return after.select(*KEY, *prices, (F.struct(*prices) == F.col("_before")).alias("same"))


def _model_scored(art: PM.Artifacts, rows: DataFrame, batch_cols) -> DataFrame:
    """Specs, features with seller counts in ``batch_cols``, model prices, risk and deal columns."""
    eng = TD.engineered(rows, batch_cols)
    # Every model reads the features, so they are computed and written once.
    feats = cut_lineage(TD.feature_columns(eng, art.state))
    priced = PM.predict(art, feats)
    return assess_risk(priced)


def scan_deals(spark: SparkSession, data_dir: str, title_query: str | None = None, min_price: float | None = None,
               max_price: float | None = None, out_dir: str | None = None, top: int = 10) -> DataFrame:
    """Score and rank every scan candidate with the saved models; write top deals and reports."""
    art = PM.ensure_artifacts(spark, data_dir)
    rows = L.newest_source_rows(read_table(spark, data_dir, "listing_snapshots"), "wallapop")
    cands = L.scan_candidates(rows, title_query, min_price, max_price)
    scored = SC.score_deals(_model_scored(art, cands, BATCH), keep=[*BATCH, "row_seq"])
    ranked = cut_lineage(group_positions(scored, BATCH, [-F.col("investment_score"), F.col("row_seq")]))
    out_dir = out_dir or job_dir(spark, "scan")
    top_rows = ranked.filter(F.col("position") <= top)
    top_rows.write.mode("overwrite").parquet(os.path.join(out_dir, "top_deals"))
    SC.write_deal_reports(ranked, BATCH, os.path.join(out_dir, "reports"), top,
                       {"title_query": title_query, "min_price": min_price, "max_price": max_price})
    return ranked.select(*BATCH, "position", *SC.DEAL_COLUMNS)


def analyze_listing_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve submitted URLs and score each matched listing alone with the saved models."""
    art = PM.ensure_artifacts(spark, data_dir)
    snaps = read_table(spark, data_dir, "listing_snapshots")
    wal = snaps.filter(F.col("source") == "wallapop")
    res = L.resolve_listing_urls(read_table(spark, data_dir, "lookup_urls"), wal)
    matched = res.filter(F.col("status") == "matched").select("url_id", "row_seq")
    rows = wal.join(matched, "row_seq")
    scored = SC.score_deals(_model_scored(art, rows, ["url_id"]), keep=["url_id"])
    out = res.select("url_id", "status", "listing_id").join(
        scored.select("url_id", "predicted_fair_price", "price_low", "price_high", "investment_score", "decision",
                      "risk_flags"), "url_id", "left")
    return out


def feature_contributions(spark: SparkSession, data_dir: str, top: int = 12) -> DataFrame:
    """Features with the largest mean absolute Shapley contribution over all test rows."""
    rows, names, (model,) = _fitted(spark, data_dir, B.MAIN)
    return shap.top_contributions(shap.contributions(rows.filter(F.col("split") == "test"), model), names, top)
