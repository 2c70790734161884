"""Least-squares models from distributed moment matrices.

A linear model needs only the moments of its columns: counts, sums and
cross-products.  One grouped aggregation computes them across the cluster
(partial sums combine map-side); the driver receives a (k+1) x (k+1) matrix
per group and solves it.  Many models over the same rows (screening,
stepwise search, penalty paths, cross-validation folds) therefore share a
single pass over the data.  Predictions go back to Spark as a linear Column
expression, so scoring stays JVM-side.

Moments are taken about shift values (the column means from a first pass),
which keeps the sums well conditioned; shifted raw moments stay additive,
so fold totals can be subtracted to get training moments."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class Moments:
    """Shifted raw moments of columns ``names`` (the last may be a target)."""

    names: list[str]
    shift: np.ndarray
    n: float
    s1: np.ndarray              # sum of (z - shift)
    s2: np.ndarray              # sum of (z - shift)(z - shift)'

    def __add__(self, other: "Moments") -> "Moments":
        return Moments(self.names, self.shift, self.n + other.n, self.s1 + other.s1,
                       self.s2 + other.s2)

    def __sub__(self, other: "Moments") -> "Moments":
        return Moments(self.names, self.shift, self.n - other.n, self.s1 - other.s1,
                       self.s2 - other.s2)

    @property
    def mean(self) -> np.ndarray:
        return self.shift + self.s1 / self.n

    def centered(self) -> np.ndarray:
        """Centred cross-product sums ``sum (z - mean)(z - mean)'``."""
        d = self.s1 / self.n
        return self.s2 - self.n * np.outer(d, d)

    def index(self, names: Sequence[str]) -> list[int]:
        return [self.names.index(c) for c in names]


def _exprs(cols: Mapping[str, Column]) -> dict[str, Column]:
    return {k: v.cast("double") for k, v in cols.items()}


def column_means(df: DataFrame, cols: Mapping[str, Column]) -> np.ndarray:
    row = df.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(_exprs(cols).values())]).first()
    return np.array([row[f"m{i}"] if row[f"m{i}"] is not None else 0.0
                     for i in range(len(cols))], dtype=float)


# Above this many columns the cross-products are summed by NumPy inside the
# tasks: one aggregate expression per product would make a generated method
# too large to compile, and Spark would fall back to interpreting it.
JVM_MOMENT_COLUMNS = 12


def _partial_moments(batches, k: int):
    """Per task: count, sums and upper-triangle cross-products of the
    shifted columns ``_z0 .. _z{k-1}`` per group ``_g``, as (group, position,
    value) rows; the positions are those of ``_moment_layout``."""
    import pyarrow as pa
    acc: dict = {}
    upper = np.triu_indices(k)
    for batch in batches:
        pdf, g_type = batch.to_pandas(), batch.schema.field("_g").type
        for g, part in pdf.groupby("_g", dropna=False, sort=False):
            x = part[[f"_z{i}" for i in range(k)]].to_numpy(dtype="float64")
            vec = np.concatenate([[len(x)], x.sum(axis=0), (x.T @ x)[upper]])
            key = None if (isinstance(g, float) and np.isnan(g)) else g
            acc[key] = acc[key] + vec if key in acc else vec
    for g, vec in acc.items():
        # Arrow arrays keep NaN apart from null; frames would not.
        yield pa.RecordBatch.from_arrays(
            [pa.array([g] * len(vec), g_type), pa.array(np.arange(len(vec)), pa.int32()), pa.array(vec, pa.float64())],
            ["_g", "_pos", "_v"])


def moments(df: DataFrame, cols: Mapping[str, Column], by: Column | None = None,
            shift: np.ndarray | None = None) -> dict[object, Moments] | Moments:
    """Moments of the named column expressions over ``df`` (rows are expected
    to be complete).  With ``by``, one ``Moments`` per group value."""
    exprs = _exprs(cols)
    names = list(exprs)
    if shift is None:
        shift = column_means(df, exprs)
    z = [(e - F.lit(float(s))) for e, s in zip(exprs.values(), shift)]
    k = len(z)
    if k > JVM_MOMENT_COLUMNS:
        rows = _numpy_moment_rows(df, z, by)
    else:
        aggs = [F.count(F.lit(1)).alias("_n")]
        aggs += [F.sum(z[i]).alias(f"s{i}") for i in range(k)]
        aggs += [F.sum(z[i] * z[j]).alias(f"p{i}_{j}") for i in range(k) for j in range(i, k)]
        grouped = df.groupBy(by.alias("_g")) if by is not None else df.groupBy()
        rows = [r.asDict() for r in grouped.agg(*aggs).collect()]
    out = {}
    for r in rows:
        s1 = np.array([r[f"s{i}"] or 0.0 for i in range(k)])
        s2 = np.zeros((k, k))
        for i in range(k):
            for j in range(i, k):
                s2[i, j] = s2[j, i] = r[f"p{i}_{j}"] or 0.0
        out[r["_g"] if by is not None else None] = Moments(names, np.asarray(shift, float),
                                                           float(r["_n"]), s1, s2)
    if by is None:
        return out.get(None, Moments(names, np.asarray(shift, float), 0.0,
                                     np.zeros(k), np.zeros((k, k))))
    return out


def _numpy_moment_rows(df: DataFrame, z: list[Column], by: Column | None) -> list[dict]:
    """The aggregate rows of ``moments`` (``_g``, ``_n``, ``s{i}``,
    ``p{i}_{j}``) from per-task NumPy partials summed by Spark per position:
    the shuffle carries one small vector per group and task."""
    k = len(z)
    g = by.alias("_g") if by is not None else F.lit(None).cast("string").alias("_g")
    # A null adds nothing to a sum, as in the aggregate path; NaN and infinity count in both.
    data = df.select(g, *[F.coalesce(c, F.lit(0.0)).alias(f"_z{i}") for i, c in enumerate(z)])
    g_type = data.schema["_g"].dataType.simpleString()
    parts = data.mapInArrow(lambda it: _partial_moments(it, k),
                             schema=f"_g {g_type}, _pos int, _v double")
    totals = parts.groupBy("_g", "_pos").agg(F.sum("_v").alias("_v")).collect()
    names = ["_n", *[f"s{i}" for i in range(k)], *[f"p{i}_{j}" for i in range(k) for j in range(i, k)]]
    rows: dict = {}
    for r in totals:
        rows.setdefault(r["_g"], {"_g": r["_g"]})[names[r["_pos"]]] = r["_v"]
    return list(rows.values())


@dataclass
class LinearFit:
    """A fitted linear model on raw (unscaled) features."""

    features: list[str]
    coef: np.ndarray
    intercept: float
    n: float
    rss: float
    tss: float
    dropped: list[str] = field(default_factory=list)
    scaled_coef: np.ndarray | None = None     # penalised fits: standardised scale
    cov_unscaled: np.ndarray | None = None   # (X'X)^-1 of centred kept features
    mean_x: np.ndarray | None = None

    @property
    def p(self) -> int:
        """Fitted coefficients including the intercept."""
        return len(self.features) + 1

    @property
    def r2(self) -> float | None:
        return 1.0 - self.rss / self.tss if self.tss > 0 else None

    def predict(self, cols: Mapping[str, Column]) -> Column:
        expr = F.lit(float(self.intercept))
        for name, w in zip(self.features, self.coef):
            expr = expr + F.lit(float(w)) * cols[name].cast("double")
        return expr


def _sweep_select(s: np.ndarray, tol: float = 1e-9) -> list[int]:
    """Indices of columns that are not linear combinations of earlier ones
    (Gram-Schmidt on the centred cross-product matrix, in column order)."""
    keep: list[int] = []
    for j in range(s.shape[0]):
        if s[j, j] <= 0:
            continue
        if keep:
            a = s[np.ix_(keep, keep)]
            b = s[keep, j]
            resid = s[j, j] - b @ np.linalg.solve(a, b)
        else:
            resid = s[j, j]
        if resid > tol * s[j, j]:
            keep.append(j)
    return keep


def ols(m: Moments, features: Sequence[str], target: str) -> LinearFit:
    """Ordinary least squares with intercept; aliased features are dropped."""
    fi = m.index(features)
    ti = m.names.index(target)
    c = m.centered()
    sxx = c[np.ix_(fi, fi)]
    keep = _sweep_select(sxx)
    kept = [features[i] for i in keep]
    dropped = [f for i, f in enumerate(features) if i not in keep]
    kx = [fi[i] for i in keep]
    a = c[np.ix_(kx, kx)]
    b = c[kx, ti]
    coef = np.linalg.solve(a, b) if kx else np.zeros(0)
    mean = m.mean
    intercept = mean[ti] - (mean[kx] @ coef if kx else 0.0)
    tss = c[ti, ti]
    rss = max(tss - (coef @ b if kx else 0.0), 0.0)
    if rss <= 1e-10 * tss:
        rss = 0.0   # an exact fit; what remains is rounding
    return LinearFit(kept, coef, float(intercept), m.n, float(rss), float(tss), dropped=dropped,
                     cov_unscaled=np.linalg.inv(a) if kx else np.zeros((0, 0)), mean_x=mean[kx])


def ols_summary(fit: LinearFit) -> list[tuple[str, float, float | None, float | None]]:
    """Rows ``(term, estimate, std_error, t)``: intercept, kept terms, and a
    ``_model`` row carrying R², residual standard error and adjusted R²."""
    dof = fit.n - fit.p
    sigma2 = fit.rss / dof if dof > 0 else float("nan")
    rows = []
    if fit.cov_unscaled is not None and len(fit.features):
        var_b = sigma2 * np.diag(fit.cov_unscaled)
        var_a = sigma2 * (1.0 / fit.n + fit.mean_x @ fit.cov_unscaled @ fit.mean_x)
    else:
        var_b = np.zeros(0)
        var_a = sigma2 / fit.n
    se_a = float(np.sqrt(var_a)) if dof > 0 else None
    rows.append(("intercept", fit.intercept, se_a, fit.intercept / se_a if se_a else None))
    for name, w, v in zip(fit.features, fit.coef, var_b):
        se = float(np.sqrt(v)) if dof > 0 else None
        rows.append((name, float(w), se, float(w) / se if se else None))
    r2 = fit.r2
    adj = 1 - (1 - r2) * (fit.n - 1) / dof if (r2 is not None and dof > 0) else None
    rows.append(("_model", r2, float(np.sqrt(sigma2)) if dof > 0 else None, adj))
    return rows


def information_criteria(fit: LinearFit) -> tuple[float, float]:
    """AIC and BIC of a Gaussian linear model: ``n ln(2 pi RSS/n) + n + c(p+1)``
    with c = 2 or ln n, where p counts the intercept."""
    n = fit.n
    with np.errstate(divide="ignore"):   # an exact fit has AIC and BIC of -inf
        base = n * np.log(2 * np.pi * fit.rss / n) + n
    return float(base + 2 * (fit.p + 1)), float(base + np.log(n) * (fit.p + 1))


def backward_aic(m: Moments, features: Sequence[str], target: str) -> list[tuple[int, str | None, float, int]]:
    """Leave out one feature after the other, always that which lowers AIC most (the
    first of equal ones), while any does.  Returns step, feature left out, AIC
    and number of features left, from the full model on.

    One fit tells what each removal would cost: the squared coefficient over its
    place in the inverse.  Only where features are aliased is every removal fitted."""
    left, trace, removed = list(features), [], None
    while True:
        fit = ols(m, left, target)
        aic = information_criteria(fit)[0]
        trace.append((len(trace), removed, aic, len(left)))
        if fit.dropped:
            after = {f: information_criteria(ols(m, [x for x in left if x != f], target))[0] for f in left}
        else:
            cost = fit.coef ** 2 / np.diag(fit.cov_unscaled)
            after = {f: information_criteria(replace(fit, features=left[1:], rss=fit.rss + c))[0] for f, c in zip(left, cost)}
        removed = min(after, key=after.__getitem__, default=None)
        if removed is None or not after[removed] < aic - 1e-10 * abs(aic):  # beyond rounding
            return trace
        left.remove(removed)


def standardized(m: Moments, features: Sequence[str], ddof: int = 1):
    """Means and deviations of features from moments (sample by default)."""
    fi = m.index(features)
    c = m.centered()
    var = np.diag(c)[fi] / (m.n - ddof)
    return m.mean[fi], np.sqrt(np.maximum(var, 0.0))


def ridge(m: Moments, features: Sequence[str], target: str, alpha: float) -> LinearFit:
    """Ridge on standardised features: minimises ``RSS + alpha * |w|^2``
    (w on the standardised scale, intercept unpenalised); coefficients are
    returned on the raw scale.  Features are standardised with the population
    deviation of the rows in ``m``."""
    return _penalised(m, features, target, alpha, l1_ratio=0.0, ridge_form=True)


def elastic_net(m: Moments, features: Sequence[str], target: str, alpha: float,
                l1_ratio: float = 1.0, iters: int = 10_000, tol: float = 1e-10,
                start: np.ndarray | None = None) -> LinearFit:
    """Minimises ``RSS/(2n) + alpha*l1_ratio*|w|_1 + alpha*(1-l1_ratio)/2*|w|^2``
    on standardised features by covariance coordinate descent (lasso when
    ``l1_ratio`` is 1)."""
    return _penalised(m, features, target, alpha, l1_ratio, False, iters, tol, start)


def _penalised(m, features, target, alpha, l1_ratio, ridge_form, iters=10_000, tol=1e-10,
               start=None):
    fi = m.index(features)
    ti = m.names.index(target)
    c = m.centered()
    sd = np.sqrt(np.maximum(np.diag(c)[fi] / m.n, 0.0))
    sd_safe = np.where(sd > 0, sd, 1.0)
    sxx = c[np.ix_(fi, fi)] / np.outer(sd_safe, sd_safe)
    sxy = c[fi, ti] / sd_safe
    k = len(fi)
    if ridge_form or alpha == 0:
        # Ridge, or an unpenalised fit, has a closed form.
        w = np.linalg.solve(sxx + alpha * np.eye(k), sxy) if k else np.zeros(0)
    else:
        a = sxx / m.n
        b = sxy / m.n
        l1 = alpha * l1_ratio
        l2 = alpha * (1 - l1_ratio)
        w = _lasso_active_set(a, b, l1, l2)
        if w is None:   # fall back to coordinate descent
            w = np.zeros(k) if start is None else np.array(start, dtype=float)
            scale_b = max(np.abs(b).max(), 1e-300) if k else 1.0
            for _ in range(iters):
                delta = 0.0
                for j in range(k):
                    if a[j, j] <= 0:
                        continue
                    rho = b[j] - a[j] @ w + a[j, j] * w[j]
                    new = np.sign(rho) * max(abs(rho) - l1, 0.0) / (a[j, j] + l2)
                    delta = max(delta, abs(new - w[j]))
                    w[j] = new
                if delta < tol * scale_b:
                    break
    w = np.where(sd > 0, w, 0.0)
    coef = w / sd_safe
    mean = m.mean
    intercept = mean[ti] - mean[fi] @ coef
    tss = c[ti, ti]
    rss = float(c[ti, ti] - 2 * coef @ c[fi, ti] + coef @ c[np.ix_(fi, fi)] @ coef)
    return LinearFit(list(features), coef, float(intercept), m.n, max(rss, 0.0), float(tss),
                     scaled_coef=w)


def _lasso_active_set(a: np.ndarray, b: np.ndarray, l1: float, l2: float,
                      max_iter: int = 1000) -> np.ndarray | None:
    """Exact minimiser of ``w'aw/2 - b'w + l1|w|_1 + l2|w|^2/2`` for a small
    positive semi-definite ``a`` by an active-set method: solve on the
    active set with fixed signs, step back to the first sign change when a
    coefficient crosses zero, and add the inactive coordinate that violates
    the optimality condition most.  Returns None if it does not settle."""
    k = len(b)
    w = np.zeros(k)
    active: list[int] = []
    signs = np.zeros(k)
    tol = 1e-12 * max(1.0, float(np.abs(b).max()) if k else 1.0)
    for _ in range(max_iter):
        if active:
            idx = np.array(active)
            sub = a[np.ix_(idx, idx)] + l2 * np.eye(len(idx))
            try:
                target = np.linalg.solve(sub, b[idx] - l1 * signs[idx])
            except np.linalg.LinAlgError:
                return None
            cur = w[idx]
            wrong = target * signs[idx] <= 0
            if wrong.any():
                d = target - cur
                with np.errstate(divide="ignore", invalid="ignore"):
                    t = np.where(wrong & (d != 0), -cur / d, np.inf)
                t = np.clip(t, 0.0, 1.0)
                step = float(t.min())
                w[idx] = cur + step * d
                drop = [active[i] for i in range(len(idx)) if wrong[i] and t[i] <= step + 1e-15]
                for j in drop:
                    w[j] = 0.0
                    signs[j] = 0.0
                    active.remove(j)
                continue
            w[idx] = target
        g = b - a @ w - l2 * w
        best, best_j = l1 + tol, -1
        for j in range(k):
            if j not in active and abs(g[j]) > best and a[j, j] > 0:
                best, best_j = abs(g[j]), j
        if best_j < 0:
            return w
        active.append(best_j)
        signs[best_j] = np.sign(g[best_j])
    return None


def sse_from_moments(m: Moments, fit: LinearFit, target: str) -> float:
    """Sum of squared errors of ``fit`` over the rows summarised by ``m``."""
    idx = m.index(fit.features)
    ti = m.names.index(target)
    # e = (y - sy) - (b + (x - sx).w + sx.w - sy) ... expand about the shifts.
    w = np.zeros(len(m.names))
    w[idx] = fit.coef
    w[ti] = -1.0
    const = fit.intercept + m.shift @ w     # e = -(const + (z - shift).w)
    q = w @ m.s2 @ w + 2 * const * (w @ m.s1) + m.n * const * const
    return float(max(q, 0.0))


def pca_from_moments(m: Moments, features: Sequence[str]):
    """Eigen-decomposition of the sample correlation matrix of ``features``
    (constant columns removed).  Returns kept names, eigenvalues (descending)
    and vectors (columns), signed so each vector's largest entry is positive."""
    fi = m.index(features)
    c = m.centered()[np.ix_(fi, fi)] / (m.n - 1)
    sd = np.sqrt(np.maximum(np.diag(c), 0.0))
    keep = [i for i in range(len(fi)) if sd[i] > 0]
    names = [features[i] for i in keep]
    r = c[np.ix_(keep, keep)] / np.outer(sd[keep], sd[keep])
    vals, vecs = np.linalg.eigh(r)
    order = np.argsort(-vals, kind="stable")
    vals, vecs = vals[order], vecs[:, order]
    for j in range(vecs.shape[1]):
        i = int(np.argmax(np.abs(vecs[:, j])))
        if vecs[i, j] < 0:
            vecs[:, j] = -vecs[:, j]
    return names, vals, vecs, m.mean[fi][keep], sd[keep]


def cell_regression(cells: "list[tuple[tuple, float, float, float]]", n_factors: int):
    """Least squares of y on an intercept plus one indicator per level of
    each factor, from cell sufficient statistics ``(levels, n, sum_y,
    sum_y2)`` (one cell per distinct level combination, so the input is
    bounded by the product of the factors' level counts).  Returns ``(n,
    p, r2, adj_r2)`` where p is the design rank minus one (aliased
    indicators add nothing)."""
    levels = [sorted({c[0][f] for c in cells}, key=lambda v: (v is None, str(v)))
              for f in range(n_factors)]
    index = []
    offset = 1
    for lv in levels:
        index.append({v: offset + i for i, v in enumerate(lv)})
        offset += len(lv)
    m = len(cells)
    x = np.zeros((m, offset))
    x[:, 0] = 1.0
    w = np.zeros(m)
    sy = np.zeros(m)
    syy = 0.0
    for r, (key, n, s, ss) in enumerate(cells):
        for f in range(n_factors):
            x[r, index[f][key[f]]] = 1.0
        w[r], sy[r] = n, s
        syy += ss
    n = float(w.sum())
    xtx = (x * w[:, None]).T @ x
    xty = x.T @ sy
    rank = int(np.linalg.matrix_rank(xtx, tol=1e-8 * max(1.0, np.abs(xtx).max())))
    b = np.linalg.pinv(xtx, rcond=1e-10, hermitian=True) @ xty
    tss = syy - sy.sum() ** 2 / n
    rss = max(syy - b @ xty, 0.0)
    p = rank - 1
    r2 = 1 - rss / tss if tss > 0 else None
    dof = n - p - 1
    adj = 1 - (1 - r2) * (n - 1) / dof if (r2 is not None and dof > 0) else None
    return n, p, r2, adj


def fixed_effects(df: DataFrame, target: str, features: Sequence[str], factor: str) -> dict:
    """Least squares of ``target`` on numeric ``features`` plus one effect
    per level of ``factor`` (within transformation: features and target are
    centred on their level means, slopes come from the centred moments, and
    each level's effect from its means).  Level means are an aggregate over
    the factor's levels; the centring join is broadcast.  Returns slopes,
    per-level effects and the row-weighted mean effect used for levels not
    seen in fitting."""
    cols = [*features, target]
    means = df.groupBy(factor).agg(F.count(F.lit(1)).alias("_n"),
                                   *[F.avg(F.col(c).cast("double")).alias(f"_m_{c}") for c in cols])
    centred = df.join(F.broadcast(means), factor).select(
        *[(F.col(c).cast("double") - F.col(f"_m_{c}")).alias(c) for c in cols])
    mom = moments(centred, {c: F.col(c) for c in cols}, shift=np.zeros(len(cols)))
    s = mom.s2
    k = len(features)
    sxx, sxy = s[:k, :k], s[:k, k]
    keep = _sweep_select(sxx)
    coef = np.zeros(k)
    if keep:
        coef[keep] = np.linalg.solve(sxx[np.ix_(keep, keep)], sxy[keep])
    rows = means.collect()
    effects, total, weighted = {}, 0.0, 0.0
    for r in rows:
        eff = r[f"_m_{target}"] - sum(coef[i] * r[f"_m_{c}"] for i, c in enumerate(features))
        effects[r[factor]] = eff
        total += r["_n"]
        weighted += r["_n"] * eff
    return {"features": list(features), "coef": coef, "effects": effects,
            "default": weighted / total if total else 0.0, "factor": factor}


def fixed_effects_predict(model: dict, cols: Mapping[str, Column], level: Column) -> Column:
    """Prediction column of a ``fixed_effects`` model."""
    effects = model["effects"]
    expr = F.lit(float(model["default"]))
    if effects:
        mapping = F.create_map(*[x for k, v in effects.items() if k is not None
                                 for x in (F.lit(k), F.lit(float(v)))])
        expr = F.coalesce(mapping[level], expr)
    for name, w in zip(model["features"], model["coef"]):
        expr = expr + F.lit(float(w)) * cols[name].cast("double")
    return expr
