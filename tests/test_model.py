"""Forecast model on synthetic series with known structure."""

import math
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickcast.operators import model as M
from tickcast.operators import series as S
from tickcast.plans.forecasting import fit_and_predict

T0 = datetime(2030, 6, 1)


def _series(spark, data, plan="hour", periods=24):
    rows = [(k, ds, float(y)) for k, pts in data.items() for ds, y in pts]
    df = spark.createDataFrame(rows, "symbol string, ds timestamp, y double")
    return df.withColumn("plan", F.lit(plan)).withColumn("periods", F.lit(periods))


def _synthetic(seed, n=744, noise=0.002, scale=100.0):
    """A line with one slope change, daily and weekly sines and seeded noise."""
    rng = np.random.default_rng(seed)
    i = np.arange(n)
    hours = i.astype(float)
    trend = 1.0 + 0.0002 * hours - 0.0004 * np.maximum(hours - 400, 0)
    season = 0.01 * np.sin(2 * math.pi * hours / 24) + 0.005 * np.cos(2 * math.pi * hours / 168)
    y = scale * (trend + season + noise * rng.standard_normal(n))
    return [(T0 + timedelta(hours=int(h)), v) for h, v in zip(i, y)]


def _forecast(spark, data, **kw):
    series = _series(spark, data, **kw)
    models, preds = fit_and_predict(series, S.future_grid(series))
    return models, preds


def test_recovers_planted_structure_and_calibrated_band(spark):
    keys = {f"K{i:02d}": _synthetic(i) for i in range(24)}
    train = {k: v[:720] for k, v in keys.items()}
    held = {k: dict(v[720:]) for k, v in keys.items()}
    _, preds = _forecast(spark, train)
    rows = preds.collect()
    assert len(rows) == 24 * 24
    errs, inside = [], []
    for r in rows:
        actual = held[r.symbol][r.ds]
        errs.append(abs(r.yhat - actual) / actual)
        inside.append(r.yhat_lower <= actual <= r.yhat_upper)
        assert r.yhat_lower <= r.yhat <= r.yhat_upper
    # Noise is 0.2% of the level: the point error stays near that scale.
    assert np.mean(errs) < 0.01
    assert 0.6 <= np.mean(inside) <= 0.97


def test_scaling_prices_scales_forecast_and_band(spark):
    base = _synthetic(7)[:720]
    tiny = [(ds, y * 1e-8) for ds, y in base]
    _, p1 = _forecast(spark, {"A": base})
    _, p2 = _forecast(spark, {"A": tiny})
    a = {r.ds: r for r in p1.collect()}
    for r in p2.collect():
        for col in ("yhat", "yhat_lower", "yhat_upper"):
            assert getattr(r, col) == pytest.approx(getattr(a[r.ds], col) * 1e-8, rel=1e-6)


def test_constant_and_short_series(spark):
    const = [(T0 + timedelta(hours=h), 5.0) for h in range(100)]
    short = [(T0 + timedelta(hours=h), 10.0 + (h % 3)) for h in range(10)]
    zeros = [(T0 + timedelta(hours=h), 0.0) for h in range(30)]
    _, preds = _forecast(spark, {"C": const, "S": short, "Z": zeros})
    rows = preds.collect()
    assert {r.symbol for r in rows} == {"C", "S", "Z"}
    for r in rows:
        assert all(math.isfinite(v) for v in (r.yhat, r.yhat_lower, r.yhat_upper))
        assert r.yhat_lower <= r.yhat <= r.yhat_upper
        if r.symbol == "C":
            assert r.yhat == pytest.approx(5.0, rel=1e-12)
        if r.symbol == "Z":
            assert r.yhat == 0.0


def test_band_never_narrows(spark):
    _, preds = _forecast(spark, {"A": _synthetic(3)[:720]})
    rows = sorted(preds.collect(), key=lambda r: r.ds)
    widths = [r.yhat_upper - r.yhat_lower for r in rows]
    assert all(b >= a - 1e-12 for a, b in zip(widths, widths[1:]))


def test_gaps_keep_the_future_grid_regular(spark):
    rng = np.random.default_rng(1)
    pts = [p for p in _synthetic(5)[:720] if rng.random() > 0.3]
    series = _series(spark, {"G": pts})
    grid = sorted(r.ds for r in S.future_grid(series).collect())
    last = max(ds for ds, _ in pts)
    assert grid == [last + timedelta(hours=h) for h in range(1, 25)]


def test_failure_is_isolated(spark):
    bad = [(T0 + timedelta(hours=h), float("nan") if h == 5 else 1.0 + h) for h in range(50)]
    models, preds = _forecast(spark, {"BAD": bad, "OK": _synthetic(2)[:200]})
    status = {r.symbol: r.status for r in models.collect()}
    assert status == {"BAD": "failed", "OK": "ok"}
    assert {r.symbol for r in preds.collect()} == {"OK"}


def test_partitioning_does_not_change_results(spark):
    data = {f"P{i}": _synthetic(i, n=300)[:300] for i in range(6)}
    series = _series(spark, data)
    _, p1 = fit_and_predict(series, S.future_grid(series))
    s2 = series.repartition(5, "ds")
    _, p2 = fit_and_predict(s2, S.future_grid(s2))
    a = {(r.symbol, r.ds): r.yhat for r in p1.collect()}
    b = {(r.symbol, r.ds): r.yhat for r in p2.collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert a[k] == pytest.approx(b[k], rel=1e-9)


def test_changepoints_follow_the_index_rule(spark):
    for n in (10, 13, 29, 720):
        pts = [(T0 + timedelta(hours=3 * h), 1.0) for h in range(n)]
        rows = M.trend_changepoints(_series(spark, {"A": pts})).orderBy("j").collect()
        m = int(math.floor(0.8 * n))
        s = min(25, m - 1)
        want = [int(np.round(j * (m - 1) / s)) for j in range(1, s + 1)]
        assert [r.j for r in rows] == list(range(1, s + 1))
        assert [(r.cp_ds - T0) // timedelta(hours=3) for r in rows] == want
        assert [r.cp_t for r in rows] == pytest.approx([w / (n - 1) for w in want])


def test_seasonal_terms_match_formula(spark):
    ds = T0 + timedelta(hours=7, minutes=30)
    row = spark.createDataFrame([(ds,)], "ds timestamp").select(M.seasonal_terms("ds")).first()[0]
    t = (ds - datetime(1970, 1, 1)).total_seconds() / 86400
    want = []
    for period, order in ((1, 4), (7, 3), (1, 8)):
        for k in range(1, order + 1):
            want += [math.sin(2 * math.pi * k * t / period), math.cos(2 * math.pi * k * t / period)]
    assert row == pytest.approx(want, abs=1e-9)


def test_solver_design_matches_spark_definitions(spark):
    from tickcast.operators import model_kernel as K
    rng = np.random.default_rng(9)
    hours = np.sort(rng.choice(np.arange(900), size=300, replace=False))
    pts = [(T0 + timedelta(hours=int(h)), 1.0) for h in hours]
    series = _series(spark, {"A": pts})
    spark_cp = [r.cp_t for r in M.trend_changepoints(series).orderBy("j").collect()]
    ds_us = np.array([int((ds - datetime(1970, 1, 1)).total_seconds()) * 1_000_000
                      for ds, _ in pts])
    t = (ds_us - ds_us[0]) / (ds_us[-1] - ds_us[0])
    assert list(K.changepoint_positions(t)) == pytest.approx(spark_cp, rel=1e-12)
    spark_f = np.array([r.features for r in M.seasonal_features(series).orderBy("ds").collect()])
    assert np.allclose(K.fourier_terms(ds_us), spark_f, atol=1e-9)
