"""Seller reports against hand-worked cases and a plain Python version."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics

import pytest

from resaleflow.plans import sellers as S
from resaleflow.plans.reference_model import BandModel

SCHEMA = ("item_seq long, listing_id string, seller_id string, title string, description string, price double, "
          "created_at long, photo_hashes array<string>, fetched_at timestamp")
DAY = 86_400_000
NOON = dt.datetime(2026, 3, 2, 12)


def _items(spark, rows):
    """Rows of (listing, seller, title, description, price, day posted, photos, days until fetched)."""
    return spark.createDataFrame([(n, i, s, t, d, p, day * DAY, photos, NOON + dt.timedelta(days=later))
                                  for n, (i, s, t, d, p, day, photos, later) in enumerate(rows)], SCHEMA)


def _pairs(spark, rows):
    return {(r["earlier_id"], r["later_id"], r["days_reset"]) for r in S.relisted(_items(spark, rows)).collect()}


def test_reposts_match_on_cleaned_title_specs_and_first_photo(spark):
    title = "iPhone 13 128GB negro"
    rows = [("b", "s", title, None, 9.0, 3, ["x", "y"], 1), ("a", "s", "  IPHONE 13  128gb Negro ", None, 1.0, 5, ["x"], 1),
            ("c", "s", title, "", None, 3, ["x", None], 1),
            ("other seller", "S", title, None, 9.0, 1, ["x"], 1), ("other photo", "s", title, None, 9.0, 1, ["y", "x"], 1),
            ("other storage", "s", title, "256 GB", 9.0, 1, ["x"], 1), ("accent", "s", "iPhóne 13 128GB negro", None, 9.0, 1, ["x"], 1),
            ("no photo", "s", title, None, 9.0, 1, None, 1), ("empty", "s", title, None, 9.0, 1, [], 1), ("null", "s", title, None, 9.0, 1, [None, "x"], 1),
            ("changed", "s", title, None, 9.0, 1, ["x"], 1), ("changed", "s", "iPhone 14", None, 9.0, 1, ["x"], 2),
            ("n1", "s", None, None, 9.0, 1, ["z"], 1), ("n2", "s", "", None, 9.0, 2, ["z"], 1)]
    got = _pairs(spark, rows)
    # The first storage named counts, so a later one in the description changes nothing.
    assert {("b", "c", 0.0), ("b", "a", 2.0), ("c", "a", 2.0), ("n1", "n2", 1.0)} <= got
    assert {i for p in got for i in p[:2]} == {"a", "b", "c", "n1", "n2", "other storage"}


def test_large_groups_give_every_pair_once(spark, monkeypatch):
    monkeypatch.setattr(S, "BLOCK", 7)
    rows = [(f"l{i}", "s", "iPhone 12", None, 5.0, i // 3, ["logo"], 1) for i in range(60)]
    got = S.relisted(_items(spark, rows + rows[:9])).collect()
    assert len(got) == len({frozenset((r["earlier_id"], r["later_id"])) for r in got}) == 60 * 59 // 2
    assert all(r["days_reset"] >= 0 for r in got)


def test_sellers_far_below_the_market(spark):
    bands = spark.createDataFrame([("*", 9, 1.0, math.log1p(100), 9.0), ("iPhone 13", 5, 1.0, math.log1p(400), 9.0)],
                                  "model_family string, n long, z10 double, z50 double, z90 double")
    rng = random.Random(1)
    rows = [("h1", "half", "iPhone 13", None, 10.0, 1, None, 1), ("h2", "half", "iPhone 13", None, 120.1, 1, None, 1),
            ("e1", "edge", "iPhone 13", None, 121.0, 1, None, 1), ("e1", "edge", "iPhone 13", None, 119.0, 1, None, 2),
            ("x1", "odd", "iPhone 13", None, None, 1, None, 1), ("x2", "odd", "iPhone 13", None, float("nan"), 1, None, 1),
            ("x3", "odd", "iPhone 13", None, 0.0, 1, None, 1), ("x4", "odd", "funda iPhone 13", None, 1.0, 1, None, 1), ("x5", "odd", "Nokia", None, 1.0, 1, None, 1)]
    rows += [(f"m{i}", f"s{i % 6}", rng.choice(["iPhone 13", "iPhone 11"]), None, float(rng.randrange(1, 160)), 1, None, 1) for i in range(90)]
    fair = {"iPhone 13": 400, "iPhone 11": 100}
    ratios = {}
    for i, s, t, _, p, *_ in rows[9:]:
        ratios.setdefault(s, []).append(p / fair[t])
    want = {s: (len(r), sum(x < 0.3 for x in r), sum(x < 0.3 for x in r) / len(r), statistics.median(r)) for s, r in ratios.items()
            if 2 * sum(x < 0.3 for x in r) > len(r)}
    want["edge"] = (1, 1, 1.0, 119 / 400)
    got = {r["seller_id"]: tuple(r)[1:] for r in S.price_anomalies(_items(spark, rows + rows[20:30]), BandModel(bands)).collect()}
    assert len(want) > 1 and got.keys() == want.keys() and all(got[s] == pytest.approx(want[s]) for s in want)


def test_copied_photos_equal_a_plain_version(spark):
    rng = random.Random(6)
    rows = [(f"l{i}", f"s{rng.randrange(7)}", None, None, None, rng.randrange(20),
             rng.choice([None, [], [rng.choice(["a", "b", "c", "A", None, f"own{i % 40}"]) for _ in range(rng.randrange(1, 6))]]), 1) for i in range(120)]
    # A dealer's logo is on that dealer's listings alone.
    rows += [(f"dealer{i}", "dealer", None, None, None, i, ["logo"], 1) for i in range(9)]
    shown = {i: (day, i, s, {p for p in photos or [] if p}) for i, s, _, _, _, day, photos, _ in rows}
    first = {}
    for day, i, s, photos in shown.values():
        for p in photos:
            first[p] = min(first.get(p, (99, "", "")), (day, i, s))
    want = {}
    for _, i, s, photos in shown.values():
        copied = [first[p] for p in photos if first[p][2] != s]
        if copied:
            most = max(copied, key=lambda o: (copied.count(o), o))
            want[i] = (s, len(photos), len(copied), most[1], most[2])
    got = S.copied_photos(_items(spark, rows)).collect()
    assert len(want) > 20 and len(got) == len(want) and {r[0]: tuple(r)[1:] for r in got} == want
