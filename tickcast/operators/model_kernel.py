"""Per-key solver of the additive trend-plus-seasonality model.

The model (Taylor and Letham, "Forecasting at Scale", 2018) on a series
scaled to ``y / max|y|`` and ``t`` in ``[0, 1]``::

    y(t) = m + k t + sum_j delta_j max(0, t - s_j) + sum_i beta_i x_i(t) + noise

with priors ``k, m ~ N(0, 5^2)``, ``delta ~ Laplace(0, 0.05)``,
``beta ~ N(0, 10^2)`` and ``sigma ~ HalfNormal(0.5)``.  The fit is the
posterior mode, found by alternating a penalised least-squares solve (ridge
on ``k, m, beta``; the Laplace term by an exact active-set solve after a
short reweighted warm start) with the closed-form update of ``sigma``.  Design columns are built by Spark; this
module only solves one key's small system (at most ~720 x 57).
"""

from __future__ import annotations

import numpy as np

# Seasonal components: (period in days, Fourier order).  Daily, weekly, and an
# extra component of period one day and order 8; no yearly component.
SEASONALITIES = ((1.0, 4), (7.0, 3), (1.0, 8))
MAX_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
MICROS_PER_DAY = 86_400_000_000

TREND_PRIOR = 5.0
CHANGEPOINT_PRIOR = 0.05
SEASONALITY_PRIOR = 10.0
SIGMA_PRIOR = 0.5
# Noise floor in scaled units: keeps the priors effective when a short series
# has more columns than rows and would otherwise be interpolated exactly.
SIGMA_FLOOR = 1e-3
WARM_ROUNDS = 8
ROUNDS = 50
# Share of the series held out to measure how errors grow past its end.
HOLDOUT_SHARE = 0.2
MIN_TRAIN = 8
_EPS = 1e-9


def _sigma_mode(rss: float, n: int) -> float:
    """Mode of sigma given the residual sum of squares.

    Setting d/ds [rss / (2 s^2) + n log s + s^2 / (2 p^2)] to zero gives
    s^4 / p^2 + n s^2 - rss = 0; the root is written in a cancellation-free form.
    """
    s2 = 2.0 * rss / (n + np.sqrt(n * n + 4.0 * rss / SIGMA_PRIOR ** 2))
    return float(np.sqrt(max(s2, 0.0)))


def _active_set(XtX, Xty, w, sigma, ridge, n_cp, cp_prior):
    """Exact minimiser, for fixed sigma, of
    ``|y - Xw|^2 / 2 + sigma^2 (sum ridge_i w_i^2 / 2 + sum |delta_j| / b)``.

    On a fixed sign pattern of the changepoint block the objective is smooth,
    so one linear solve gives its optimum; changepoints whose sign flips are
    dropped, and zero ones that violate the optimality condition
    ``|x_j' r| <= sigma^2 / b`` are added, until the pattern is stable.
    Returns the coefficients and whether that was reached.
    """
    p = len(w)
    cp = np.arange(2, 2 + n_cp)
    thresh = sigma ** 2 / cp_prior
    sign = np.zeros(p)
    sign[cp] = np.sign(w[cp]) * (np.abs(w[cp]) > 1e-12)
    for _ in range(4 * n_cp + 10):
        keep = np.ones(p, dtype=bool)
        keep[cp] = sign[cp] != 0
        idx = np.flatnonzero(keep)
        A = XtX[np.ix_(idx, idx)] + sigma ** 2 * np.diag(ridge[idx])
        rhs = Xty[idx] - thresh * sign[idx]
        w_new = np.zeros(p)
        w_new[idx] = np.linalg.solve(A, rhs)
        flipped = cp[(sign[cp] != 0) & (np.sign(w_new[cp]) != sign[cp])]
        if len(flipped):
            sign[flipped[0]] = 0.0
            continue
        grad = Xty - XtX @ w_new
        off = cp[sign[cp] == 0]
        viol = off[np.abs(grad[off]) > thresh * (1 + 1e-9)]
        if len(viol):
            j = viol[np.argmax(np.abs(grad[viol]))]
            sign[j] = np.sign(grad[j])
            continue
        return w_new, True
    return w_new, False


def _solve(XtX, Xty, X, ys, base_prec, n_cp, cp_prior):
    """Posterior mode: a short reweighted warm start, then exact active-set
    solves alternating with the closed-form sigma update."""
    n = len(ys)
    sigma = max(float(np.std(ys)), SIGMA_FLOOR)
    prec = base_prec.copy()
    w = np.zeros(X.shape[1])
    for _ in range(WARM_ROUNDS):
        w = np.linalg.solve(XtX + sigma ** 2 * np.diag(prec), Xty)
        sigma = max(_sigma_mode(float(np.sum((ys - X @ w) ** 2)), n), SIGMA_FLOOR)
        prec[2:2 + n_cp] = 1.0 / (cp_prior * (np.abs(w[2:2 + n_cp]) + _EPS))
    ridge = base_prec.copy()
    ridge[2:2 + n_cp] = 0.0
    for _ in range(ROUNDS):
        w, stable = _active_set(XtX, Xty, w, sigma, ridge, n_cp, cp_prior)
        new_sigma = max(_sigma_mode(float(np.sum((ys - X @ w) ** 2)), n), SIGMA_FLOOR)
        done = stable and abs(new_sigma - sigma) <= 1e-8 * sigma
        sigma = new_sigma
        if done:
            break
    # Effective degrees of freedom of the fit (trace of the hat matrix on the
    # active columns), so the noise scale of the band is not shrunk by what
    # the fit absorbed.
    active = np.ones(len(w), dtype=bool)
    active[2:2 + n_cp] = w[2:2 + n_cp] != 0
    idx = np.flatnonzero(active)
    A = XtX[np.ix_(idx, idx)] + sigma ** 2 * np.diag(ridge[idx])
    dof = float(np.trace(np.linalg.solve(A, XtX[np.ix_(idx, idx)])))
    rss = float(np.sum((ys - X @ w) ** 2))
    sigma_band = max(np.sqrt(rss / max(n - dof, 1.0)), sigma)
    return w, sigma, sigma_band, done


def fit(t: np.ndarray, y: np.ndarray, hinge: np.ndarray, seasonal: np.ndarray,
        periods: int = 24, cp_prior: float = CHANGEPOINT_PRIOR,
        seasonality_prior: float = SEASONALITY_PRIOR) -> dict:
    """Fit one series; returns scaled coefficients and noise scales.

    ``t`` (n,), ``y`` (n,), ``hinge`` (n, S) = max(0, t - s_j), ``seasonal`` (n, F).
    Smaller priors allow less change of the trend and weaker seasons.

    Besides the noise scale, the band needs to know how fast errors grow past
    the end of the history, which in-sample residuals cannot show.  The last
    ``HOLDOUT_SHARE`` of the series (at most the ``periods`` to forecast) is
    therefore forecast from a fit on the rest, and ``drift`` is the
    least-squares rate at which the squared out-of-sample error exceeds the
    noise variance per unit of scaled time.
    """
    n = len(y)
    y_scale = float(np.max(np.abs(y)))
    if not np.isfinite(y_scale):
        raise ValueError("non-finite series")
    if y_scale == 0.0:
        y_scale = 1.0
    ys = y / y_scale
    n_cp, n_seas = hinge.shape[1], seasonal.shape[1]
    if np.ptp(ys) <= 1e-12:  # equal but for rounding of the means
        return {"y_scale": y_scale, "m": float(ys[0]), "k": 0.0, "delta": [0.0] * n_cp,
                "beta": [0.0] * n_seas, "sigma": 0.0, "sigma_band": 0.0, "lam": 0.0,
                "drift": 0.0, "converged": True}
    X = np.column_stack([np.ones(n), t, hinge, seasonal])
    base_prec = np.concatenate([np.full(2, 1.0 / TREND_PRIOR ** 2),
                                np.full(n_cp, 1.0 / (2.0 * cp_prior ** 2)),
                                np.full(n_seas, 1.0 / seasonality_prior ** 2)])
    w, sigma, sigma_band, converged = _solve(X.T @ X, X.T @ ys, X, ys, base_prec, n_cp,
                                             cp_prior)
    drift = 0.0
    hold = min(int(n * HOLDOUT_SHARE), max(periods, 1))
    if hold >= 1 and n - hold >= MIN_TRAIN:
        Xa, ya = X[:n - hold], ys[:n - hold]
        wa, _, band_a, _ = _solve(Xa.T @ Xa, Xa.T @ ya, Xa, ya, base_prec, n_cp, cp_prior)
        err2 = (ys[n - hold:] - X[n - hold:] @ wa) ** 2
        h = t[n - hold:] - t[n - hold - 1]
        drift = max(float(np.sum((err2 - band_a ** 2) * h) / np.sum(h * h)), 0.0)
    delta = w[2:2 + n_cp]
    out = {"y_scale": y_scale, "m": float(w[0]), "k": float(w[1]),
           "delta": [float(v) for v in delta], "beta": [float(v) for v in w[2 + n_cp:]],
           "sigma": float(sigma), "sigma_band": float(sigma_band),
           "lam": float(np.mean(np.abs(delta))) if n_cp else 0.0, "drift": drift,
           "converged": bool(converged)}
    if not np.all(np.isfinite(w)) or not np.isfinite(sigma_band) or not np.isfinite(drift):
        raise ValueError("fit did not converge to finite coefficients")
    return out


def fourier_terms(ds_us: np.ndarray) -> np.ndarray:
    """The seasonal columns of timestamps given in epoch microseconds (n, 30)."""
    t = ds_us.astype(float) / MICROS_PER_DAY
    cols = []
    for period, order in SEASONALITIES:
        for k in range(1, order + 1):
            arg = 2.0 * np.pi * k * t / period
            cols += [np.sin(arg), np.cos(arg)]
    return np.column_stack(cols)


def changepoint_positions(t: np.ndarray) -> np.ndarray:
    """Scaled positions of the potential changepoints of a sorted series.

    m = floor(0.8 n), S = min(25, m - 1); the j-th sits at row
    round(j (m - 1) / S), halves to even, for j = 1..S.
    """
    m = int(np.floor(len(t) * CHANGEPOINT_RANGE))
    s = min(MAX_CHANGEPOINTS, m - 1)
    if s < 1:
        return np.zeros(0)
    idx = np.round(np.arange(1, s + 1) * (m - 1) / s).astype(int)
    return t[idx]


def fit_series(ds_us: np.ndarray, y: np.ndarray, periods: int = 24, **priors: float) -> dict:
    """Scale one bucketed series, build its design columns and fit it with ``fit``'s priors.

    Adds ``first_us``, ``span_us`` and ``cp_t`` to the result of ``fit``.
    """
    order = np.argsort(ds_us, kind="stable")
    ds_us, y = ds_us[order], y[order]
    first, span = int(ds_us[0]), int(ds_us[-1] - ds_us[0])
    t = (ds_us - first) / span if span > 0 else np.zeros(len(ds_us))
    cp_t = changepoint_positions(t)
    hinge = np.maximum(t[:, None] - cp_t[None, :], 0.0)
    out = fit(t, y, hinge, fourier_terms(ds_us), periods, **priors)
    out.update(first_us=first, span_us=span, cp_t=[float(v) for v in cp_t])
    return out


def band_variance(out: dict, h, n_cp: int):
    """Scaled variance of the band at scaled time ``h`` past the history."""
    return (out["sigma_band"] ** 2 + out["drift"] * h
            + 2.0 * out["lam"] ** 2 * n_cp * h ** 3 / 3.0)


def predict(out: dict, t: np.ndarray, hinge: np.ndarray, seasonal: np.ndarray,
            n_cp: int, z: float):
    """Point forecast and band at scaled times ``t`` past the history (t > 1)."""
    trend = out["m"] + out["k"] * t + (hinge @ np.asarray(out["delta"]) if n_cp else 0.0)
    seas = seasonal @ np.asarray(out["beta"]) if seasonal.shape[1] else 0.0
    yhat = (trend + seas) * out["y_scale"]
    h = np.maximum(t - 1.0, 0.0)
    sd = out["y_scale"] * np.sqrt(band_variance(out, h, n_cp))
    return yhat, yhat - z * sd, yhat + z * sd


def predict_series(out: dict, ds_us: np.ndarray, z: float):
    """Point forecast and band of a ``fit_series`` result at later times."""
    t = (ds_us - out["first_us"]) / out["span_us"]
    cp_t = np.asarray(out["cp_t"])
    hinge = np.maximum(t[:, None] - cp_t[None, :], 0.0)
    return predict(out, t, hinge, fourier_terms(ds_us), len(cp_t), z)
