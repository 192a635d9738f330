"""Market history reports against hand-worked tables and plain Python versions."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from resaleflow.plans import backtest as B
from resaleflow.plans import market_history as H

SCHEMA = "listing_id string, snapshot_date date, row_seq long, model_family string, storage_gb int, price double"
WEEKS = [dt.date(2026, 3, 2) + dt.timedelta(days=7 * i) for i in range(9)]


def _table(spark, rows):
    return spark.createDataFrame([(i, WEEKS[w], seq, f, s, p) for seq, (i, w, f, s, p) in enumerate(rows)], SCHEMA)


def test_time_to_sell_equals_a_hand_worked_table(spark):
    seen = {  # listing: weeks in which it is on sale
        "old": [0, 1], "a": [1], "b": [1, 2], "c": [1, 3], "d": [2, 3, 4], "e": [3, 4], "f": [4]}
    rows = [(i, w, "A", None, 100.0) for i, weeks in seen.items() for w in weeks]
    rows += [("g", 3, "B", None, 100.0), ("g", 4, "B", None, 100.0), ("h", 2, None, None, 100.0), ("i", 2, "B", None, 1.0), ("i", 4, "C", None, 1.0)]
    rows += rows[:5]
    got = {r["model_family"]: tuple(r)[1:] for r in H.time_to_sell(_table(spark, rows)).collect()}
    # Family A: a sells after 7 days, b after 14, c after 21; d, e and f are open at 14, 7 and 0 days.
    # Open at 7: 5 of the 6, at 14: b, c, d; at 21: c. Unsold shares: 4/5, 4/5 * 2/3, 0.
    assert got["A"] == (6, 3, pytest.approx(1.0), 21)
    assert got["B"] == (1, 0, 0.0, None) and got["C"] == (1, 0, 0.0, None) and len(got) == 3


def test_median_at_exactly_half(spark):
    rows = [("x", 0, "A", None, 1.0)] + [(i, 1, "A", None, 1.0) for i in "abcd"] + [(i, 2, "A", None, 1.0) for i in "cd"]
    (row,) = H.time_to_sell(_table(spark, rows)).collect()
    assert (row["n_sold"], row["sold_in_4_weeks"], row["median_days"]) == (2, 0.5, 7)


def _random_rows(rng, listings=150):
    rows = []
    for i in range(listings):
        price, family = rng.choice([80.0, 200.0, 250.5, 999.99]), rng.choice("ABC")
        start = rng.randrange(len(WEEKS))
        for w in range(start, min(len(WEEKS), start + rng.randrange(1, 6))):
            if rng.random() < 0.8:
                for _ in range(rng.choice([1, 1, 2])):
                    price = price if rng.random() < 0.7 else round(price * 0.9 + 10, 2)
                    family = family if rng.random() < 0.95 else "D"
                    rows.append((f"l{i}", w, family, rng.choice([None, 64, 128]), price))
    rng.shuffle(rows)
    return rows


def test_price_index_equals_a_plain_version(spark):
    rows = _random_rows(random.Random(1))
    last = {(w, i): (f, s, p) for i, w, f, s, p in rows}
    want = {}
    for group in "ABCD*":
        index, before = 100.0, None
        for w in range(len(WEEKS)):
            held = [x for (week, _), x in last.items() if week == w and group in (x[0], "*")]
            if not held:
                continue
            cells = defaultdict(list)
            for f, s, p in held:
                cells[f, s].append(math.log(p))
            if before:
                both = [(len(cells[c]) / len(held) + len(before[0][c]) / before[1], np.mean(cells[c]) - np.mean(before[0][c]))
                        for c in cells if c in before[0]]
                index *= math.exp(sum(a * b for a, b in both) / sum(a for a, _ in both)) if both else 1
            before = dict(cells), len(held)
            want[group, WEEKS[w]] = (len(held), float(np.median([p for *_, p in held])), index)
    got = {(r[0], r[1]): tuple(r)[2:] for r in H.price_index(_table(spark, rows)).collect()}
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k]) for k in want)


def test_a_change_of_mix_leaves_the_index_unchanged(spark):
    price = {("A", 64): 100.0, ("A", None): 300.0, ("B", 64): 900.0}
    rng = random.Random(2)
    rows = [(f"{w}-{i}", w, *cell, price[cell]) for w in range(4) for cell in price for i in range(rng.randrange(1, 30))]
    assert all(r["price_index"] == pytest.approx(100) for r in H.price_index(_table(spark, rows)).collect())


def _walk(rows):
    out, frozen = {}, None
    first_week = min(w for _, w, *_ in rows)
    for day in range(first_week + 1, len(WEEKS)):
        held, new = {}, {}
        for i, w, f, _, p in sorted(rows, key=lambda r: r[1]):
            if w < day:
                held[i] = (f, p)
            elif w == day:
                new.setdefault(i, (f, p))
        new = [x for i, x in new.items() if i not in held]
        if not new:
            continue

        def bands(family, held=tuple(held.values())):
            z = [math.log1p(p) for f, p in held if f == family] or [math.log1p(p) for _, p in held]
            return [math.expm1(q) for q in np.quantile(z, [0.1, 0.5, 0.9])]

        frozen = frozen or bands
        errors = [abs(p - bands(f)[1]) for f, p in new]
        inside = [bands(f)[0] - 1e-9 <= p <= bands(f)[2] + 1e-9 for f, p in new]
        out[WEEKS[day]] = (len(held), len(new), np.mean(errors), 100 * np.mean([e / p for e, (_, p) in zip(errors, new)]),
                           np.mean(inside), np.mean([abs(p - frozen(f)[1]) for f, p in new]))
    return out


def test_walk_forward_equals_a_fit_per_date(spark):
    rows = _random_rows(random.Random(3))
    want = _walk(rows)
    got = {r[0]: tuple(r)[1:] for r in H.walk_forward(_table(spark, rows)).collect()}
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k]) for k in want)
    # Later rows never change an earlier date's result.
    short = {r[0]: tuple(r)[1:] for r in H.walk_forward(_table(spark, rows).filter(f"snapshot_date <= date'{WEEKS[5]}'")).collect()}
    assert all(short[k] == pytest.approx(want[k]) for k in short) and len(short) == 5


def test_empty_tables(spark):
    none = _table(spark, [])
    assert H.time_to_sell(none).count() == H.price_index(none).count() == H.walk_forward(none).count() == 0


def _judged(spark, rows):
    """Rows with the texts, photos and sellers that the risk rules read."""
    return _table(spark, rows).selectExpr("*", "'iPhone con caja, bateria 90%' title", "'' description", "5 n_photos", "'s' seller_id")


def test_backtest_of_hand_worked_deals(spark):
    rows = [(f"old{i}", 0, "A", None, 400.0) for i in range(5)]
    # New in the second week: a bargain gone at once, one still there four weeks later, and one far too dear.
    rows += [("gone", 1, "A", None, 250.0), ("stays", 1, "A", None, 260.0), ("stays", 5, "A", None, 260.0), ("dear", 1, "A", None, 900.0), ("dear", 4, "A", None, 900.0)]
    rows += [("too late", 2, "A", None, 250.0)]
    phones = _judged(spark, rows + rows[5:8])
    got = {r["decision"]: tuple(r)[1:] for r in B.deal_backtest(phones, phones.select("listing_id", "snapshot_date")).collect()}
    margins = [(400 - p - 17) / p for p in (250, 260, 900)]
    assert got == {"STRONG BUY": (2, 1, 0.5, pytest.approx(sum(margins[:2]) / 2)), "HOLD": (1, 1, 1.0, pytest.approx(margins[2]))}


def test_later_rows_never_change_a_decision(spark):
    rows = _random_rows(random.Random(7))
    dates = WEEKS[1:5]
    long, short = (sorted(map(tuple, B.past_decisions(_judged(spark, r), dates).collect())) for r in (rows, [r for r in rows if r[1] < 5]))
    assert long == short and len({r[0] for r in long}) == len(long) > 30
