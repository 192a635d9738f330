"""Whitening against numpy's own decompositions and exact integer sums."""

from __future__ import annotations

import numpy as np
import pytest

from resaleflow.llm.whitening import OFFSET, bidiagonal, integer_vectors, principal_axes, singular_values, whiten


def _matrices():
    rng = np.random.default_rng(1)
    graded = np.triu(rng.normal(size=(20, 20))) * np.logspace(0, -12, 20)[:, None]
    twice = np.linalg.qr(rng.normal(size=(12, 12)))[0] @ np.diag([5.0, 5, 5, 3, 3, 2, 1, 1, 1, 1, 0, 0]) @ np.linalg.qr(rng.normal(size=(12, 12)))[0]
    return {"random": np.triu(rng.normal(size=(40, 40))), "graded": graded, "equal values": twice, "identity": np.eye(7),
            "zero": np.zeros((4, 4)), "one": np.array([[3.0]]), "rank one": np.outer(np.ones(9), np.arange(9.0))}


@pytest.mark.parametrize("name", _matrices())
def test_solver_equals_a_dense_decomposition(name):
    r = _matrices()[name]
    want = np.linalg.svd(r, compute_uv=False) ** 2
    got = singular_values(*bidiagonal(r)[:2])
    assert np.allclose(got, want, rtol=1e-9, atol=1e-13 * (want[0] or 1))
    values, axes, whole = principal_axes(r, 32)
    assert np.isclose(whole, want.sum()) and len(values) <= len(r)
    assert np.allclose(axes.T @ axes, np.eye(len(values)), atol=1e-9)
    assert np.allclose(r.T @ (r @ axes), axes * values, atol=1e-11 * (want[0] or 1))


def test_rows_are_whitened_and_deviations_exact(spark):
    rng = np.random.default_rng(3)
    held = rng.normal(size=(300, 5)) @ rng.normal(size=(5, 5)) + 2
    held = np.hstack([held, np.full((300, 1), 0.5), held[:, :1]])  # a constant component and a repeated one
    rows = [(i, [float(c) for c in v], "w") for i, v in enumerate(held)] + [(7, [float(c) for c in held[7]], "w")]
    rows += [(900, None, "w"), (901, [], "w"), (902, [None] * 7, "w"), (903, [float("nan")] * 7, "w"), (904, [float("-inf")] * 7, "w"), (905, [1.0], "w")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, whitened string").repartition(40)
    got = whiten(integer_vectors(table)).collect()

    ids = [*range(300), 7]
    x = np.floor(held[ids] * 64).astype(int) + OFFSET
    centred = x - x.mean(axis=0)
    e, v = np.linalg.eigh(centred.T @ centred / len(x))
    e, v = e[::-1][:5], v[:, ::-1][:, :5]
    # The repeated component is equal after rounding too, so five axes are left.
    assert len(got) == 301 * 5 and {r["component"] for r in got} == set(range(1, 6)) and {r["n"] for r in got} == {301}
    deviation = {i: sum((301 * int(a) - int(s)) ** 2 for a, s in zip(row, x.sum(axis=0))) for i, row in zip(ids, x)}
    assert all(r["deviation"] == deviation[r["vec_id"]] for r in got)
    want = dict(zip(ids, centred @ v / np.sqrt(e)))
    sign = {c: np.sign(want[0][c - 1]) * np.sign(next(r["whitened"] for r in got if (r["vec_id"], r["component"]) == (0, c))) for c in range(1, 6)}
    assert all(abs(r["whitened"] * sign[r["component"]] - want[r["vec_id"]][r["component"] - 1]) < 1e-8 for r in got)
    assert all(abs(r["explained"] - e[r["component"] - 1] / np.trace(centred.T @ centred / len(x))) < 1e-10 for r in got)
    assert len({r["identity_error"] for r in got}) == 1 and got[0]["identity_error"] < 1e-9


def test_tables_without_variance_give_no_rows(spark):
    schema = "vec_id long, embedding array<float>"
    for rows in [[], [(1, None)], [(1, [0.5, 0.25])], [(i, [0.5, 0.25]) for i in range(9)]]:
        out = whiten(integer_vectors(spark.createDataFrame(rows, schema)))
        assert out.count() == 0 and out.columns[0] == "vec_id"
