"""Distributed positions and percentiles against pandas and NumPy on made-up data."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from resaleflow.operators.dedup import dedup_keep
from resaleflow.operators.ranking import cut_lineage, exact_quantiles, global_positions, group_positions, grouped_percentiles


def test_global_positions_are_a_total_order(spark):
    rnd = np.random.default_rng(3)
    pdf = pd.DataFrame({"k": rnd.integers(0, 50, 2000), "id": np.arange(2000)})
    df = spark.createDataFrame(pdf).repartition(7)
    got = global_positions(df, ["k", "id"], "pos", n_buckets=5).toPandas().sort_values("pos")
    want = pdf.sort_values(["k", "id"]).reset_index(drop=True)
    assert got["pos"].tolist() == list(range(2000))
    assert got["id"].tolist() == want["id"].tolist()


def test_group_positions_with_a_hot_group(spark):
    rnd = np.random.default_rng(5)
    # A third of the rows share one group, as a hot key would.
    g = np.where(rnd.random(3000) < 0.34, "hot", rnd.choice(list("abcdef"), 3000))
    pdf = pd.DataFrame({"g": g, "s": rnd.integers(0, 20, 3000).astype(float), "id": np.arange(3000)})
    got = group_positions(spark.createDataFrame(pdf), ["g"], [-F.col("s"), F.col("id")]).toPandas()
    want = pdf.sort_values(["g", "s", "id"], ascending=[True, False, True])
    want["position"] = want.groupby("g").cumcount() + 1
    m = got.merge(want, on="id", suffixes=("", "_w"))
    assert (m["position"] == m["position_w"]).all()


@settings(max_examples=15, deadline=None)
@given(st.lists(st.floats(-1e6, 1e6, allow_nan=False), min_size=1, max_size=60))
def test_exact_quantiles_match_numpy(spark, values):
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "x double")
    probs = [0.0, 0.1, 0.5, 0.9, 1.0]
    got = exact_quantiles(df, "x", probs)
    want = np.quantile(np.array(values), probs, method="linear")
    assert np.allclose(got, want, rtol=1e-9, atol=1e-6)


def test_grouped_percentiles_match_numpy(spark):
    rnd = np.random.default_rng(11)
    pdf = pd.DataFrame({"g": rnd.choice(["a", "b", None], 500), "v": rnd.integers(0, 30, 500).astype(float)})
    pdf.loc[::17, "v"] = np.nan
    got = grouped_percentiles(spark.createDataFrame(pdf), ["g"], "v", {"p10": 0.1, "med": 0.5, "p90": 0.9}).toPandas()
    for _, r in got.iterrows():
        vals = pdf[(pdf["g"].isna() if r["g"] is None else pdf["g"] == r["g"])]["v"].dropna().to_numpy()
        assert r["n"] == len(vals)
        for name, p in (("p10", 0.1), ("med", 0.5), ("p90", 0.9)):
            assert r[name] == pytest.approx(np.quantile(vals, p), rel=1e-9)


def test_dedup_first_last_and_repartition_invariance(spark):
    # Made-up listing rows: repeated ids, exact copies and a NULL id.
    rows = [("a", "s", 1, 10.0), ("a", "s", 2, 11.0), ("a", "s", 2, 11.0), ("b", "s", 5, 1.0),
            (None, "s", 3, 2.0), (None, "s", 4, 3.0), ("a", "t", 9, 7.0)]
    df = spark.createDataFrame(rows, "listing_id string, source string, row_seq int, price double")
    for parts in (1, 3, 8):
        d = df.repartition(parts)
        first = {(r.source, r.listing_id): r.row_seq for r in dedup_keep(d, ["source", "listing_id"], ["row_seq"], "first").collect()}
        last = {(r.source, r.listing_id): r.row_seq for r in dedup_keep(d, ["source", "listing_id"], ["row_seq"], "last").collect()}
        assert first == {("s", "a"): 1, ("s", "b"): 5, ("s", None): 3, ("t", "a"): 9}
        assert last == {("s", "a"): 2, ("s", "b"): 5, ("s", None): 4, ("t", "a"): 9}


def test_a_checkpoint_merges_small_partitions(spark):
    counts = spark.range(1000).groupBy((F.col("id") % 10).alias("k")).count()
    kept = cut_lineage(counts)
    assert kept.count() == 10 and kept.rdd.getNumPartitions() < int(spark.conf.get("spark.sql.shuffle.partitions"))
