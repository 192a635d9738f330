"""Cheaper alternatives against a plain comparison of every asked listing with every offer."""

from __future__ import annotations

import random

from resaleflow.plans import alternatives as A

SPECS = "model_family string, storage_gb int, battery_pct int, condition_label int"


def _specs(rng):
    return (rng.choice(["A", "A", "B", None]), rng.choice([None, 64, 128]), rng.choice([None, 80, 90]), rng.choice([None, 0, 2]))


def test_equals_a_plain_comparison(spark):
    rng = random.Random(4)
    offers = [(f"l{i:03}", float(rng.randrange(1, 40)), f"/item/{i}", *_specs(rng)) for i in range(200)]
    asked = [(n, rng.choice([f"l{rng.randrange(250):03}", None]) if n % 9 else None, rng.choice([float(rng.randrange(1, 45)), None, float("nan")]) if n % 5 else 50.0,
              *_specs(rng)) for n in range(150)]
    # Asked listings that are offers themselves, now at a lower price, don't count themselves.
    asked += [(1000 + n, i, p + 5, *specs) for n, (i, p, _, *specs) in enumerate(offers[:60])]
    want = {}
    for url_id, i, price, family, *least in asked:
        good = []
        if i is not None and price is not None and price == price and family is not None:
            good = sorted((p, o, u) for o, p, u, f, *have in offers if o != i and f == family and p < price
                          and all(a is None or (b is not None and b >= a) for a, b in zip(least, have)))
        best = (good[0][1], good[0][0], good[0][2], price - good[0][0]) if good else (None,) * 4
        want[url_id] = (i, len(good), *best)
    got = A.cheaper_alternatives(spark.createDataFrame(asked, f"url_id long, listing_id string, price double, {SPECS}"),
                                 spark.createDataFrame(offers, f"listing_id string, price double, url string, {SPECS}")).collect()
    assert len(got) == len(asked) and {r[0]: tuple(r)[1:] for r in got} == want
    assert sum(w[1] > 0 for w in want.values()) > 40


def test_no_offers(spark):
    asked = spark.createDataFrame([(1, "a", 9.0, "A", None, None, None)], f"url_id long, listing_id string, price double, {SPECS}")
    offers = spark.createDataFrame([], f"listing_id string, price double, url string, {SPECS}")
    assert [tuple(r) for r in A.cheaper_alternatives(asked, offers).collect()] == [(1, "a", 0, None, None, None, None)]
