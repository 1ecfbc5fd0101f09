"""Per-firm revenue models checked against direct numpy solutions on the same model rows."""

from __future__ import annotations

import numpy as np
import pytest

from ledgercast.operators.linear import solve_row, solve_rows
from ledgercast.plans.features import FEATURES, TARGET, read_model_rows


@pytest.fixture(scope="module")
def model_rows(spark, sf001):
    rows = read_model_rows(spark, sf001)
    return rows, rows.select("firm_id", "month", TARGET, *FEATURES).toPandas().sort_values(["firm_id", "month"])


def _std(x):
    m, s = x.mean(0), x.std(0)
    return (x - m) / np.where(s == 0, 1, s)


def _ridge(z, y, alpha):
    zc, yc = z - z.mean(0), y - y.mean()
    w = np.linalg.solve(zc.T @ zc + alpha * np.eye(z.shape[1]), zc.T @ yc)
    return y.mean() - w @ z.mean(0), w


def _coefs(df):
    return {(r.firm_id, r.term): r.coef for r in df.itertuples()}


def test_elastic_net_sets_weak_features_to_zero():
    # Made-up moments: a strong penalty drives the weaker feature exactly to zero.
    cxx = [1.0, 0.0, 0.0, 1.0]
    b, w, _, _ = solve_row(10, [0.0, 0.0], 5.0, cxx, [3.0, 0.2], "enet", 1.0, 0.5, False)
    assert w[1] == 0.0 and w[0] == pytest.approx((3.0 - 0.5) / 1.5)


@pytest.mark.parametrize("method, alpha, l1_ratio", [("ols", 0.0, 0.0), ("ridge", 2.0, 0.0), ("enet", 0.5, 0.5), ("enet", 5.0, 0.9)])
def test_fits_solved_together_meet_their_optimality_conditions(method, alpha, l1_ratio):
    draw = np.random.default_rng(3)
    x = draw.normal(size=(40, 30, 4)) * [1, 10, 100, 1000]
    x[::5, :, 1] = 2 * x[::5, :, 0]  # some fits have no single least-squares solution
    y = x @ [3.0, 0.0, 0.02, 0.001] + draw.normal(size=(40, 30))
    xc, yc = x - x.mean(1, keepdims=True), y - y.mean(1, keepdims=True)
    cxx, cxy = np.einsum("fni,fnj->fij", xc, xc) / 30, np.einsum("fni,fn->fi", xc, yc) / 30
    b, w, centres, scales = solve_rows(np.full(40, 30.0), x.mean(1), y.mean(1), cxx, cxy, method, alpha, l1_ratio, True)
    z = xc / scales[:, None]
    left = np.einsum("fni,fn->fi", z, yc - np.einsum("fni,fi->fn", z, w)) / 30
    l1, l2 = {"ols": (0, 0), "ridge": (0, alpha / 30), "enet": (alpha * l1_ratio, alpha * (1 - l1_ratio))}[method]
    assert np.allclose(b, y.mean(1)) and np.allclose(centres, x.mean(1))
    assert np.allclose((left - l2 * w)[w != 0], (l1 * np.sign(w))[w != 0], atol=1e-8)
    assert (np.abs(left[w == 0]) <= l1 + 1e-8).all()
