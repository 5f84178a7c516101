"""Tuning of the forecast model on past cutoffs."""

import math
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.conftest import sf_dir
from tests.test_cases import AS_OF, markets, ticks
from tickcast.operators import model as M
from tickcast.operators import series as S
from tickcast.plans import tuning
from tickcast.sources.tables import Tables


def _hours(symbol, price, hours, until=AS_OF):
    return [(symbol, until - timedelta(hours=h, minutes=-5), price(h)) for h in range(1, hours + 1)]


def test_settings_are_scored_and_one_is_chosen(spark, tmp_path):
    wave = lambda h: round(100 + 10 * math.sin(h / 24 * 2 * math.pi) + h / 50, 4)
    rows = _hours("WAVEUSDT", wave, 300) + _hours("TENXUSDT", lambda h: wave(h) * 10, 300)
    rows += _hours("NEWXUSDT", lambda h: 5, 60)  # long enough at one cutoff
    rows += _hours("TINYUSDT", lambda h: 5, 40)
    rows += _hours("GONEUSDT", lambda h: h, 100, AS_OF - timedelta(days=9))  # no actual prices
    symbols = sorted({r[0] for r in rows})
    got = defaultdict(list)
    for r in tuning.forecast_tuning(spark, ticks(spark, rows), markets(spark, symbols),
                                    str(tmp_path / "a"), AS_OF).collect():
        got[r.symbol].append(r)
    assert sorted(got) == sorted(set(symbols) - {"TINYUSDT"})
    for found in got.values():
        assert len(found) == 6 and sum(r.chosen for r in found) == 1
        best = next(r for r in found if r.chosen)
        assert all(r.rmse is None or (best.rmse <= r.rmse and 0 <= r.mae <= r.rmse * (1 + 1e-12))
                   for r in found)
    assert {r.points for r in got["WAVEUSDT"]} == {72}
    assert {r.points for r in got["NEWXUSDT"]} == {24} and got["NEWXUSDT"][0].rmse == 0
    gone = next(r for r in got["GONEUSDT"] if r.chosen)
    assert (gone.points, gone.mae, gone.rmse) == (0, None, None)
    assert (gone.changepoint_prior_scale, gone.seasonality_prior_scale) == (0.05, 10)
    key = lambda r: (r.changepoint_prior_scale, r.seasonality_prior_scale)
    for one, ten in zip(sorted(got["WAVEUSDT"], key=key), sorted(got["TENXUSDT"], key=key)):
        assert ten.rmse == pytest.approx(10 * one.rmse, rel=1e-6)


def test_default_setting_is_the_forecast_model(spark):
    t = Tables(spark, sf_dir())
    series = S.hourly_series(t.coin_ticks, t.markets)
    own = series.withColumns({"cp_prior": F.lit(0.05), "seasonality_prior": F.lit(10.0)})
    plain = {r.symbol: r for r in M.fit_models(series).collect()}
    assert plain == {r.symbol: r for r in M.fit_models(own).collect()}
    loose = own.withColumn("cp_prior", F.lit(0.5))
    assert any(r.delta != plain[r.symbol].delta for r in M.fit_models(loose).collect())
