"""Linear models for many series at once, fitted from moments that Spark aggregates.

A least-squares, ridge or elastic-net fit needs only the row count, the means
and the population covariances of the features and the target. Spark computes
those with ordinary aggregates (one model per key) or with expanding windows
(one model per key and origin, for walk-forward backtests) using its numerically
stable ``avg``, ``var_pop`` and ``covar_pop``. The small k x k solves then run in
Arrow batches inside ``mapInPandas``: a batch of moment rows becomes a batch of
coefficient rows, so thousands of fits cost one distributed pass and never go
through the driver.

Conventions
* ``standardize``: features are scaled as (x - mean) / population std (1 when
  the std is 0), learnt on the training rows; coefficients are on that scale.
* ridge minimises SSE + alpha * |w|^2; the intercept is not penalised.
* elastic net minimises SSE / (2n) + alpha * l1_ratio * |w|_1
  + alpha * (1 - l1_ratio) * |w|^2 / 2, solved exactly by checking the
  optimality conditions of every sign pattern (few features) or by coordinate
  descent (many features).
* ols without standardisation takes the minimum-norm solution when the
  minimum is not unique.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

MOMENT_FIELDS = ["n", "mx", "my", "cxx", "cxy"]


def moment_columns(features: Sequence[str], target: str, window: Window | None = None) -> list[Column]:
    """Aggregate columns n, mx, my, cxx (flattened k x k) and cxy over rows or a window frame."""

    def agg(col: Column) -> Column:
        return col.over(window) if window is not None else col

    k = len(features)
    cov = {}
    for i in range(k):
        for j in range(i, k):
            a, b = features[i], features[j]
            cov[(i, j)] = agg(F.var_pop(a) if i == j else F.covar_pop(a, b))
    cxx = [cov[(min(i, j), max(i, j))] for i in range(k) for j in range(k)]
    return [
        agg(F.count(F.lit(1))).alias("n"),
        F.array(*[agg(F.avg(f)) for f in features]).alias("mx"),
        agg(F.avg(target)).alias("my"),
        F.array(*cxx).alias("cxx"),
        F.array(*[agg(F.covar_pop(f, target)) for f in features]).alias("cxy"),
    ]


# ---------------------------------------------------------------- solvers (run in tasks)


def _min_norm(g: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Solution of g w = c of least norm, g symmetric positive semi-definite."""
    d = np.sqrt(np.clip(np.diag(g), 0.0, None))
    eq = np.where(d > 0, d, 1.0)
    ge = g / np.outer(eq, eq)
    lam = np.linalg.eigvalsh(ge)
    if lam.size and lam.min() > lam.max() * 1e-12:
        return np.linalg.solve(ge, c / eq) / eq
    vals, vecs = np.linalg.eigh(g)
    keep = vals > vals.max() * 1e-11 if vals.size and vals.max() > 0 else np.zeros_like(vals, bool)
    inv = np.where(keep, 1.0 / np.where(keep, vals, 1.0), 0.0)
    return vecs @ (inv * (vecs.T @ c))


def _min_norm_weights(g: np.ndarray, c: np.ndarray) -> np.ndarray:
    """:func:`_min_norm` of many fits at once: ``g`` is (fits, k, k) and ``c`` (fits, k)."""
    d = np.sqrt(np.clip(np.diagonal(g, axis1=-2, axis2=-1), 0.0, None))
    eq = np.where(d > 0, d, 1.0)
    ge = g / (eq[:, :, None] * eq[:, None, :])
    lam = np.linalg.eigvalsh(ge)
    regular = lam.min(axis=-1) > lam.max(axis=-1) * 1e-12
    w = np.empty_like(c)
    w[regular] = np.linalg.solve(ge[regular], (c / eq)[regular][..., None])[..., 0] / eq[regular]
    for at in np.flatnonzero(~regular):
        w[at] = _min_norm(g[at], c[at])
    return w


def ridge_weights(g: np.ndarray, c: np.ndarray, n: np.ndarray, alpha: float) -> np.ndarray:
    """Ridge weights of many fits at once: ``g`` is (..., k, k), ``c`` (..., k) and ``n`` (..., 1)."""
    if alpha > 0:
        return np.linalg.solve(n[..., None] * g + alpha * np.eye(c.shape[-1]), (n * c)[..., None])[..., 0]
    w = np.empty_like(c)
    for at in np.ndindex(c.shape[:-1]):
        w[at] = _min_norm(g[at], c[at])
    return w


def _enet_exact(g: np.ndarray, c: np.ndarray, l1: float, l2: float) -> np.ndarray | None:
    """argmin 1/2 w'gw - c'w + l1 |w|_1 + l2/2 |w|^2 by checking every sign pattern.

    The objective is strictly convex, so exactly one pattern meets the optimality
    conditions; ``None`` when rounding hides it.
    """
    k = len(c)
    h = g + l2 * np.eye(k)
    slack = l1 * 1e-9 + 1e-12 * (1.0 + np.abs(c).max())
    for signs in itertools.product((0, 1, -1), repeat=k):
        s = np.array(signs, dtype=float)
        act = s != 0
        w = np.zeros(k)
        if act.any():
            try:
                wa = np.linalg.solve(h[np.ix_(act, act)], c[act] - l1 * s[act])
            except np.linalg.LinAlgError:
                continue
            if np.any(np.sign(wa) != s[act]):
                continue
            w[act] = wa
        grad = c - h @ w
        if np.all(np.abs(grad[~act]) <= l1 + slack):
            return w
    return None


def _enet_active(g: np.ndarray, c: np.ndarray, l1: float, l2: float, sweeps: int = 25, rounds: int = 400):
    """Coordinate descent that, after every few sweeps, solves its current sign pattern exactly
    and stops as soon as that solution meets the optimality conditions."""
    k = len(c)
    h = g + l2 * np.eye(k)
    diag = np.diag(h)
    slack = l1 * 1e-9 + 1e-12 * (1.0 + np.abs(c).max())
    w = np.zeros(k)
    for _ in range(rounds):
        for _ in range(sweeps):
            for j in range(k):
                if diag[j] <= 0:
                    w[j] = 0.0
                    continue
                rho = c[j] - h[j] @ w + diag[j] * w[j]
                w[j] = np.sign(rho) * max(abs(rho) - l1, 0.0) / diag[j]
        act = w != 0
        cand = np.zeros(k)
        if act.any():
            sgn = np.sign(w[act])
            try:
                wa = np.linalg.solve(h[np.ix_(act, act)], c[act] - l1 * sgn)
            except np.linalg.LinAlgError:
                continue
            if np.any(np.sign(wa) != sgn):
                continue
            cand[act] = wa
        grad = c - h @ cand
        if np.all(np.abs(grad[~act]) <= l1 + slack):
            return cand
    return w


def _enet_signs(g: np.ndarray, c: np.ndarray, l1: float, l2: float, rounds: int = 60) -> np.ndarray | None:
    """Active-set iteration from the ridge solution: solve the current sign pattern, drop
    coordinates whose sign flips, add inactive ones that violate optimality. Usually done
    in one or two solves when the L1 penalty is small next to the correlations."""
    k = len(c)
    h = g + l2 * np.eye(k)
    slack = l1 * 1e-9 + 1e-12 * (1.0 + np.abs(c).max())
    try:
        w = np.linalg.solve(h, c) if l2 > 0 else np.linalg.lstsq(h, c, rcond=None)[0]
    except np.linalg.LinAlgError:
        return None
    s = np.sign(w)
    for _ in range(rounds):
        act = s != 0
        cand = np.zeros(k)
        if act.any():
            try:
                cand[act] = np.linalg.solve(h[np.ix_(act, act)], c[act] - l1 * s[act])
            except np.linalg.LinAlgError:
                return None
        flipped = act & (np.sign(cand) != s)
        grad = c - h @ cand
        violating = ~act & (np.abs(grad) > l1 + slack)
        if not flipped.any() and not violating.any():
            return cand
        s = np.where(flipped, 0.0, s)
        s = np.where(violating, np.sign(grad), s)
    return None


def _enet(g: np.ndarray, c: np.ndarray, alpha: float, l1_ratio: float) -> np.ndarray:
    l1, l2 = alpha * l1_ratio, alpha * (1 - l1_ratio)
    w = _enet_signs(g, c, l1, l2)
    if w is not None:
        return w
    if len(c) <= 6:
        w = _enet_exact(g, c, l1, l2)
        if w is not None:
            return w
    return _enet_active(g, c, l1, l2)


def _enet_weights(g: np.ndarray, c: np.ndarray, alpha: float, l1_ratio: float, rounds: int = 60) -> np.ndarray:
    """:func:`_enet` of many fits at once: the sign patterns of all of them move together, and the few
    fits that do not settle that way are solved one by one."""
    k, l1, l2 = c.shape[1], alpha * l1_ratio, alpha * (1 - l1_ratio)
    w, open_ = np.empty_like(c), np.arange(len(c))
    if l2 > 0:
        h = g + l2 * np.eye(k)
        slack = l1 * 1e-9 + 1e-12 * (1.0 + np.abs(c).max(axis=1, keepdims=True))
        s = np.sign(np.linalg.solve(h, c[..., None])[..., 0])
        for _ in range(rounds):
            act = s != 0
            # an inactive coordinate keeps an equation of its own, whose solution is 0
            system = np.where(act[:, :, None] & act[:, None, :], h[open_], np.eye(k) * ~act[:, :, None])
            cand = np.linalg.solve(system, np.where(act, c[open_] - l1 * s, 0.0)[..., None])[..., 0]
            flipped = act & (np.sign(cand) != s)
            grad = c[open_] - (h[open_] @ cand[..., None])[..., 0]
            violating = ~act & (np.abs(grad) > l1 + slack[open_])
            moving = (flipped | violating).any(axis=1)
            w[open_[~moving]] = cand[~moving]
            s = np.where(violating, np.sign(grad), np.where(flipped, 0.0, s))[moving]
            open_ = open_[moving]
            if not len(open_):
                break
    for at in open_:
        w[at] = _enet(g[at], c[at], alpha, l1_ratio)
    return w


def solve_rows(n, mx, my, cxx, cxy, method: str, alpha: float, l1_ratio: float, standardize: bool):
    """Intercepts, coefficients, centres and scales for many sets of moments, a row each.

    A row is predicted as intercept + sum coef * (x - centre) / scale; with
    standardisation the centres are the feature means (so the intercept is the
    target mean), without it they are 0 and the intercept is the usual one.
    """
    k = mx.shape[1]
    cxx = cxx.reshape(-1, k, k)
    scale = np.ones_like(mx)
    if standardize:
        var = np.clip(np.diagonal(cxx, axis1=1, axis2=2), 0.0, None)
        scale = np.where(var > 0, np.sqrt(var), 1.0)
    g, c = cxx / (scale[:, :, None] * scale[:, None, :]), cxy / scale
    if method == "enet":
        w = _enet_weights(g, c, alpha, l1_ratio)
    elif method == "ridge" and alpha > 0:
        w = ridge_weights(g, c, n[:, None], alpha)
    else:
        w = _min_norm_weights(g, c)
    centres = mx if standardize else np.zeros_like(mx)
    return my - (w * ((mx - centres) / scale)).sum(axis=1), w, centres, scale


def solve_row(n, mx, my, cxx, cxy, method: str, alpha: float, l1_ratio: float, standardize: bool):
    """:func:`solve_rows` for one set of moments."""
    one = [np.asarray(v, dtype=float)[None] for v in (n, mx, my, np.ravel(cxx), cxy)]
    intercept, w, centres, scale = solve_rows(*one, method, alpha, l1_ratio, standardize)
    return float(intercept[0]), w[0], centres[0], scale[0]


FIT_SCHEMA_FIELDS = [
    T.StructField("intercept", T.DoubleType()),
    T.StructField("coefs", T.ArrayType(T.DoubleType())),
    T.StructField("means", T.ArrayType(T.DoubleType())),
    T.StructField("scales", T.ArrayType(T.DoubleType())),
]


def fit_from_moments(
    moments: DataFrame,
    keys: Sequence[str],
    method: str = "ridge",
    alpha: float | str = 1.0,
    l1_ratio: float | str = 0.5,
    standardize: bool = True,
    score: str | None = None,
) -> DataFrame:
    """Solve one model per moment row.

    ``method`` is ``ols``, ``ridge``, ``enet`` or the name of a column holding one of them;
    ``alpha`` and ``l1_ratio`` are numbers or names of columns carrying them. With ``score`` naming an
    array column of feature values, the row is also scored (``prediction``), as in a
    walk-forward backtest where each row holds the moments of the rows before it.
    """
    passthrough = [moments.schema[k] for k in keys]
    extra = [T.StructField("prediction", T.DoubleType())] if score else []
    schema = T.StructType(passthrough + [T.StructField("n", T.LongType())] + FIT_SCHEMA_FIELDS + extra)
    alpha_col = F.col(alpha) if isinstance(alpha, str) else F.lit(float(alpha))
    l1_col = F.col(l1_ratio) if isinstance(l1_ratio, str) else F.lit(float(l1_ratio))
    method_col = F.lit(method) if method in ("ols", "ridge", "enet") else F.col(method)
    cols = [
        *keys, *MOMENT_FIELDS, alpha_col.cast("double").alias("fit_alpha"),
        l1_col.cast("double").alias("fit_l1"), method_col.alias("fit_method"),
    ]
    if score:
        cols.append(F.col(score).alias("fit_x"))
    names = [f.name for f in schema.fields]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            # the fits of one method and penalty are solved together
            kinds = pdf.groupby(["fit_method", "fit_alpha", "fit_l1"], sort=False, dropna=False)
            for (how, penalty, ratio), part in kinds:
                n, my = part["n"].to_numpy(float), part["my"].to_numpy(float)
                mx, cxx, cxy = (np.stack(part[m].to_numpy()).astype(float) for m in ("mx", "cxx", "cxy"))
                b, w, m, s = solve_rows(n, mx, my, cxx, cxy, how, penalty, ratio, standardize)
                out = part[list(keys)].assign(n=part["n"], intercept=b, coefs=list(w), means=list(m), scales=list(s))
                if score:
                    x = np.stack(part["fit_x"].to_numpy()).astype(float)
                    out["prediction"] = b + (w * ((x - m) / s)).sum(axis=1)
                yield out[names]

    return moments.select(*cols).mapInPandas(run, schema)


def coefficient_rows(fits: DataFrame, keys: Sequence[str], features: Sequence[str]) -> DataFrame:
    """Long form: one row per key and term (``intercept`` first, then the features)."""
    terms = F.array(
        F.struct(F.lit("intercept").alias("term"), F.col("intercept").alias("coef")),
        *[F.struct(F.lit(f).alias("term"), F.col("coefs")[i].alias("coef")) for i, f in enumerate(features)],
    )
    return fits.select(*keys, "n", F.explode(terms).alias("t")).select(*keys, "t.term", "t.coef", "n")


def predict(
    rows: DataFrame, fits: DataFrame, keys: Sequence[str], features: Sequence[str], carry: Sequence[str] = ()
) -> DataFrame:
    """Rows scored by the model of their key: intercept + sum coef * (x - centre) / scale.

    ``carry`` names further model columns (such as a penalty) kept on the scored rows.
    """
    j = rows.join(fits.select(*keys, *carry, "intercept", "coefs", "means", "scales"), list(keys))
    pred = F.col("intercept")
    for i, f in enumerate(features):
        pred = pred + F.col("coefs")[i] * (F.col(f) - F.col("means")[i]) / F.col("scales")[i]
    return j.withColumn("prediction", pred).drop("intercept", "coefs", "means", "scales")


def fit_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    target: str,
    method: str = "ridge",
    alpha: float = 1.0,
    l1_ratio: float = 0.5,
    standardize: bool = True,
) -> DataFrame:
    """One model per key over all of its rows."""
    moments = rows.groupBy(*keys).agg(*moment_columns(features, target))
    return fit_from_moments(moments, keys, method, alpha, l1_ratio, standardize)


def expanding_moments(
    rows: DataFrame, keys: Sequence[str], features: Sequence[str], target: str, order: str = "month", gap: int = 0
) -> DataFrame:
    """Each row with the moments of the rows of its key strictly before it (``gap`` more rows
    left out), its own feature values as ``x`` and ``train_rows``."""
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1 - gap)
    out = rows.select("*", *moment_columns(features, target, w))
    return out.withColumn("x", F.array(*[F.col(f) for f in features])).withColumn(
        "train_rows", F.col("n")
    )
