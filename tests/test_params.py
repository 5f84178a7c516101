"""Non-default parameters, checked against brute-force pandas computations."""

import math

import pandas as pd
import pytest

from tests.conftest import sf_dir
from tickcast.plans import reports as R
from tickcast.plans import series_jobs as SJ

AS_OF = pd.Timestamp("2030-07-06 00:00:00", tz="UTC")


def _load(name):
    return pd.read_parquet(f"{sf_dir('sf0.01')}/{name}.parquet")


def test_chart_series_day_grain_two_metrics_two_dimensions(spark):
    start, end = "2030-07-02 00:00:00", "2030-07-07 00:00:00"
    df = R.chart_series_job(spark, sf_dir("sf0.01"), metrics=("actual_price", "predicted_price"),
                            grain="day", start=start, end=end,
                            dimensions=("symbol", "data_type"))
    assert df.columns == ["bucket", "symbol", "data_type", "actual_price", "predicted_price"]
    t, f = _load("coin_ticks"), _load("coin_forecasts")
    view = pd.concat([
        pd.DataFrame({"symbol": t.symbol, "time": t.event_time, "actual_price": t.price.astype(float),
                      "predicted_price": math.nan, "data_type": "actual"}),
        pd.DataFrame({"symbol": f.symbol, "time": f.forecast_time, "actual_price": math.nan,
                      "predicted_price": f.predicted_price.astype(float), "data_type": "forecast"})])
    lo, hi = pd.Timestamp(start, tz="UTC"), pd.Timestamp(end, tz="UTC")
    view = view[(view.time >= lo) & (view.time < hi)]
    view["bucket"] = view.time.dt.floor("D")
    want = view.groupby(["bucket", "symbol", "data_type"])[["actual_price", "predicted_price"]].mean()
    got = {(pd.Timestamp(r.bucket).tz_localize("UTC"), r.symbol, r.data_type):
           (r.actual_price, r.predicted_price) for r in df.collect()}
    assert len(got) == len(want)
    for key, row in want.iterrows():
        a, p = got[key]
        for x, y in ((a, row.actual_price), (p, row.predicted_price)):
            assert (x is None and math.isnan(y)) or x == pytest.approx(y, rel=1e-9)


def test_minute_eligibility_uses_the_fallback_series(spark):
    el = {r.symbol: r for r in SJ.forecast_eligibility_job(
        spark, sf_dir("sf0.01"), granularity="minute", hours=3).collect()}
    t, m = _load("coin_ticks"), _load("markets")
    tracked = set(m[m.tracked].symbol)
    w = t[(t.event_time >= AS_OF - pd.Timedelta(hours=3)) & t.symbol.isin(tracked)]
    us = w.event_time.astype("int64") // 1000 if w.event_time.dt.unit == "ns" else w.event_time.astype("int64")
    floors = (us // 60_000_000).groupby(w.symbol).nunique()
    nearest = (us / 60_000_000).round().groupby(w.symbol).nunique()
    assert set(el) == tracked
    for s in tracked:
        n = floors.get(s, 0)
        want = n if n >= 10 else nearest.get(s, 0)
        assert (el[s].required_points, el[s].available_points, el[s].eligible) == (10, want, want >= 10)


def test_tick_range_scan_chosen_symbols_and_lookback(spark):
    syms = ["ZORQUSDT", "KOBAUSDT", "zorqusdt"]
    df = SJ.tick_range_scan_job(spark, sf_dir("sf0.01"), days=2, symbols=syms)
    t = _load("coin_ticks")
    w = t[t.symbol.isin(syms) & (t.event_time >= AS_OF - pd.Timedelta(days=2))]
    want = sorted(zip(w.symbol, w.event_time.dt.tz_convert(None)))
    got = [(r.symbol, pd.Timestamp(r.event_time)) for r in df.collect()]
    assert got == want and got


def test_chart_series_rejects_unknown_options(spark):
    with pytest.raises(ValueError):
        R.chart_series_job(spark, sf_dir("sf0.01"), grain="week")
    with pytest.raises(ValueError):
        R.chart_series_job(spark, sf_dir("sf0.01"), metrics=("volume",))
