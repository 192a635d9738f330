"""Properties the training-side and scoring jobs promise, checked on the regular tables."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from resaleflow.jobs import listings, training


@pytest.fixture(scope="module")
def split(spark, sf001):
    return training.time_split(spark, sf001).toPandas()


def test_time_split_sizes_and_order(split):
    n = len(split)
    counts = split["split"].value_counts()
    assert counts.get("test", 0) == math.floor(0.15 * n) and counts.get("val", 0) == math.floor(0.15 * n)
    assert sorted(split["pos"]) == list(range(n))
    t = split.groupby("split")["t"]
    assert t.max()["train"] <= t.min()["val"] and t.max()["val"] <= t.min()["test"]
    assert split[["source", "listing_id"]].duplicated().sum() == 0


def test_cv_folds_expand_forward(spark, sf001, split):
    folds = training.cv_fold_assignment(spark, sf001).toPandas().merge(split, on=["source", "listing_id"])
    for f, g in folds.groupby("fold"):
        assert g[g.role == "train"]["pos"].max() < g[g.role == "test"]["pos"].min()
    n = int((split["split"] == "train").sum())
    last = folds[(folds.fold == 3) & (folds.role == "test")]["pos"]
    assert last.max() == n - 1 and len(last) == n // 4


def test_merge_weights_average_one(spark, sf001):
    w = listings.merge_sources_weighted(spark, sf001).toPandas()["sample_weight"]
    assert w.mean() == pytest.approx(1.0, abs=1e-9)


def test_calibration_widens_to_nominal_coverage(spark, sf001):
    im = training.interval_metrics(spark, sf001).toPandas()
    for s, g in im.groupby("split"):
        cal = g[g.calibrated].iloc[0]
        raw = g[~g.calibrated].iloc[0]
        assert cal.coverage >= raw.coverage and cal.mean_width >= raw.mean_width
    assert im[(im.split == "val") & im.calibrated].iloc[0].coverage >= 0.8


def test_tfidf_rows_have_unit_length(spark, sf001):
    v = training.tfidf_vectors(spark, sf001).toPandas()
    norms = v.groupby(["source", "listing_id"])["weight"].apply(lambda w: float(np.sum(np.square(w))))
    assert np.allclose(norms.to_numpy(), 1.0)


def test_approx_quartiles_within_rank_error(spark, sf001):
    from resaleflow.plans.training_context import TrainingContext

    approx = training.approx_price_quantiles_by_family(spark, sf001).toPandas()
    corpus = TrainingContext(spark, sf001).corpus.select("model_family", "price").toPandas()
    for _, r in approx.iterrows():
        prices = np.sort(corpus[corpus.model_family == r.model_family]["price"].to_numpy())
        n = len(prices)
        assert r.n == n
        for col, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            lo = prices[max(1, math.ceil(max(p - 0.01, 1 / n) * n)) - 1]
            hi = prices[min(n, math.ceil(min(p + 0.01, 1.0) * n)) - 1]
            assert lo <= r[col] <= hi and r[col] in prices
        assert r["q1"] <= r["median"] <= r["q3"]
