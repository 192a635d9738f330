"""The training job and the saved artifacts that scoring jobs load.

``train_price_models`` builds the corpus, splits it out of time, fits the
feature state on train, fits ridge, the main and challenger boosted models and
the two quantile models (the four boosted fits run side by side), calibrates the
interval on validation and scores val and test.

Artifacts (feature state, ridge, boosted models, offset, report) are written
under one folder per version. A version takes effect when it is published: a
small file that names it is added to a list, in one step, after all else is written. Scoring jobs load the
version published last; so a run that breaks off leaves the models in use as they
were. When nothing is published for the same inputs yet, the default models are trained first.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import json
import logging
import os
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from resaleflow.models import boosting as B
from resaleflow.models.ridge import RidgeModel, fit_ridge
from resaleflow.plans import metrics as M
from resaleflow.plans import reference_model as RM
from resaleflow.plans import training_data as TD
from resaleflow.plans.training_context import TrainingContext
from resaleflow.session import shared_dir
from resaleflow.sources.versions import VersionLog
from resaleflow.operators.ranking import cut_lineage

log = logging.getLogger(__name__)

MIN_CORPUS_ROWS = 100
KEY = ["source", "listing_id"]
INPUT_TABLES = ("listing_snapshots", "price_csv_files", "resale_rows", "source_weights")


@dataclass
class Artifacts:
    """Everything needed to score new listings.

    Without quantile models the interval is the point score plus or minus ``band``.
    """

    state: TD.FeatureState
    ridge: RidgeModel
    main: B.Ensemble
    challenger: B.Ensemble | None
    q_low: B.Ensemble | None
    q_high: B.Ensemble | None
    band: float
    offset: float

    def _models(self) -> dict[str, B.Ensemble]:
        named = {"main": self.main, "challenger": self.challenger, "q_low": self.q_low, "q_high": self.q_high}
        return {name: model for name, model in named.items() if model is not None}

    def save(self, spark: SparkSession, path: str) -> None:
        models = self._models()
        meta = {"state": self.state.to_json(), "ridge": self.ridge.to_json(), "band": self.band, "offset": self.offset,
                "models": list(models)}
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite").text(
            os.path.join(path, "meta"))
        for name, model in models.items():
            model.save(spark, os.path.join(path, name))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Artifacts":
        meta = json.loads(spark.read.text(os.path.join(path, "meta")).first()[0])
        models = {name: B.Ensemble.load(spark, os.path.join(path, name)) for name in meta["models"]}
        return cls(
            state=TD.FeatureState.from_json(meta["state"]),
            ridge=RidgeModel.from_json(meta["ridge"]),
            **{name: models.get(name) for name in ("main", "challenger", "q_low", "q_high")},
            band=float(meta["band"]),
            offset=float(meta["offset"]),
        )


class ModelStore:
    """Versions of the saved models under one folder, and which of them is in use."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        self.published = VersionLog(spark, os.path.join(root, "published"))

    def new_version(self) -> str:
        """Folder for a version that isn't in use yet."""
        return os.path.join(self.root, "versions", uuid.uuid4().hex[:12])

    def publish(self, path: str) -> None:
        """Put the version saved at ``path`` to use, in one step."""
        self.published.add(path)

    def current(self) -> str | None:
        """Folder of the version in use, or None."""
        return self.published.latest()


def model_store(spark: SparkSession, data_dir: str) -> ModelStore:
    """The store of the models trained on these input tables, as told by path, size and modification time."""
    h = hashlib.sha1()
    for t in INPUT_TABLES:
        # Without the content column, only the file listing is read.
        files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                 .load(os.path.join(data_dir, f"{t}.parquet")).select("path", "length", "modificationTime"))
        for f in sorted(files.collect()):
            h.update(repr(tuple(f)).encode())
    return ModelStore(spark, os.path.join(shared_dir(spark), "artifacts", h.hexdigest()[:16]))


def training_rows(ctx: TrainingContext) -> DataFrame:
    """Every split row with its features, ``y = ln(1 + price)`` and weight, computed once."""
    return cut_lineage(ctx.features.select(*KEY, "split", "pos", "price", "features", "sample_weight",
                                           F.log1p(F.col("price").cast("double")).alias("y")))


def decode_scores(df: DataFrame, offset: float, point: str = "z_point", low: str = "z_low", high: str = "z_high") -> DataFrame:
    """Add predicted_price, price_low and price_high from log-space scores."""
    return df.withColumns(RM.decode_interval(F.col(point), F.col(low), F.col(high), offset))


def with_scores(art: Artifacts, features: DataFrame) -> DataFrame:
    """Add the log-space scores ``z_point``, ``z_low`` and ``z_high`` for rows with a ``features`` array."""
    x = B.score(art.main, features, "z_point")
    if art.q_low is None or art.q_high is None:
        return x.withColumns({"z_low": F.col("z_point") - art.band, "z_high": F.col("z_point") + art.band})
    return B.score(art.q_high, B.score(art.q_low, x, "z_low"), "z_high")


def predict(art: Artifacts, features: DataFrame) -> DataFrame:
    """Main-model price and calibrated interval for rows with a ``features`` array."""
    return decode_scores(with_scores(art, features), art.offset)


@dataclass
class TrainingRun:
    """Result of a training job. ``predictions`` of all split rows are worked out when they are read."""

    artifacts: Artifacts
    metrics: DataFrame
    predictions: DataFrame
    report: dict


def require_rows(ctx: TrainingContext) -> int:
    """The size of the corpus; fails when it is too small to train on."""
    n_corpus = ctx.corpus.count()
    if n_corpus < MIN_CORPUS_ROWS:
        raise ValueError(f"training corpus has {n_corpus} rows; at least {MIN_CORPUS_ROWS} are needed")
    return n_corpus


def train_price_models(ctx: TrainingContext, out_dir: str, main: B.BoostConfig = B.MAIN, challenger: B.BoostConfig = B.CHALLENGER,
                       quantile: B.BoostConfig = B.QUANTILE, fitted: B.Ensemble | None = None) -> TrainingRun:
    """Run the whole training job; saves artifacts and a JSON report under ``out_dir``.

    ``fitted`` is the main model, if it has been fitted with the settings ``main`` on the train rows before.

    A challenger that fails is left out. If the quantile models fail, the interval is
    the main model's score plus or minus 1.2816 standard deviations of its residuals.
    """
    spark = ctx.spark
    n_corpus = require_rows(ctx)
    ctx.corpus.write.mode("overwrite").parquet(os.path.join(out_dir, "corpus"))
    data = training_rows(ctx)
    train = data.filter(F.col("split") == "train")
    ridge = fit_ridge(train, label="y")

    notes: dict = {}

    def optional(name: str, cfg: B.BoostConfig) -> B.Ensemble | None:
        try:
            return B.fit(train, cfg)
        except Exception as exc:
            notes[f"{name}_error"] = f"{type(exc).__name__}: {exc}"
            log.warning("%s model failed: %s", name, exc)
            return None

    with ThreadPoolExecutor(max_workers=4) as pool:
        point = pool.submit(lambda: fitted or B.fit(train, main))
        others = [pool.submit(optional, name, cfg) for name, cfg in (
            ("challenger", challenger), ("q_low", quantile.replace(alpha=0.1)), ("q_high", quantile.replace(alpha=0.9)))]
        art = Artifacts(ctx.state, ridge, point.result(), *(f.result() for f in others), band=0.0, offset=0.0)
    _, _, art.band = RM.residual_band(B.score(art.main, train, "z50"))

    def score_all(rows: DataFrame) -> DataFrame:
        x = with_scores(art, rows).withColumn("z_ridge", ridge.score(F.col("features")))
        return x if art.challenger is None else B.score(art.challenger, x, "z_chal")

    # Offset and metrics need no scores of train rows, most of the corpus.
    scored = cut_lineage(score_all(data.filter(F.col("split") != "train")))
    _, _, art.offset = RM.conformal_offset(scored.filter(F.col("split") == "val"), "z_low", "z_high")
    metrics = training_metrics(decode_scores(scored, art.offset), art.challenger is not None)
    names = [n for n, _ in ctx.state.feature_names()]
    counts = {r["split"]: r["count"] for r in data.groupBy("split").count().collect()}
    report = {
        "generated_at": _dt.datetime.now(_dt.timezone.utc).isoformat(timespec="seconds"),
        "rows": {"corpus": n_corpus, **counts},
        "n_features": len(names),
        "settings": asdict(main),
        "offset": art.offset,
        "metrics": [r.asDict() for r in metrics.collect()],
        "top_features": [{"rank": r, "name": n, "importance": v} for r, n, v in B.importances(art.main, names, 20)],
        **notes,
    }
    art.save(spark, out_dir)
    spark.createDataFrame([(json.dumps(report),)], "report string").coalesce(1).write.mode("overwrite").text(
        os.path.join(out_dir, "report"))
    return TrainingRun(art, metrics, decode_scores(score_all(data), art.offset), report)


def training_metrics(preds: DataFrame, has_challenger: bool) -> DataFrame:
    """Per (model, split) regression metrics for val and test, plus interval rows."""
    ev = preds.filter(F.col("split").isin("val", "test"))
    models = {"ridge": "z_ridge", "boosted": "z_point"}
    if has_challenger:
        models["challenger"] = "z_chal"
    parts = []
    for name, col in models.items():
        p = ev.withColumn("_p", RM.decode_point(F.col(col)))
        m = M.regression_metrics(p, ["split"], p="_p").withColumn("model", F.lit(name))
        parts.append(m.withColumn("coverage", F.lit(None).cast("double")).withColumn("mean_width", F.lit(None).cast("double")))
    iv = M.interval_metrics(ev, ["split"]).select(
        F.lit("interval").alias("model"), "split", "n", F.lit(None).cast("double").alias("mae"),
        F.lit(None).cast("double").alias("mape"), F.lit(None).cast("double").alias("r2"), "coverage", "mean_width")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    cols = ["model", "split", "n", "mae", "mape", "r2", "coverage", "mean_width"]
    return out.select(*cols).unionByName(iv.select(*cols))


def ensure_artifacts(spark: SparkSession, data_dir: str) -> Artifacts:
    """The models in use for these inputs; default ones are trained and published first if there are none."""
    store = model_store(spark, data_dir)
    path = store.current()
    if path is None:
        path = store.new_version()
        train_price_models(TrainingContext(spark, data_dir), path)
        store.publish(path)
    return Artifacts.load(spark, path)
