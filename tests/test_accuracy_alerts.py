"""Accuracy alerts against a plain loop over each symbol's errors."""

import random
from collections import defaultdict
from datetime import timedelta

import pytest

from tests.conftest import sf_dir
from tests.test_cases import AS_OF, forecasts, ticks
from tickcast.plans import accuracy as A
from tickcast.sources.tables import Tables


def _plainly(pairs):
    """symbol -> (judged, alert times, open, score)."""
    errors, out = defaultdict(lambda: defaultdict(list)), {}
    for r in pairs:
        if r.percentage_error is not None:
            errors[r.symbol][r.forecast_time].append(r.percentage_error)
    for symbol, times in errors.items():
        means = sorted((at, sum(e) / len(e)) for at, e in times.items())
        judged, score, is_open, raised = 0, 0.0, False, []
        for at, error in means:
            week = [e for t, e in means if at - timedelta(days=7) <= t < at]
            if len(week) < 24 or sum(week) <= 0:
                continue
            judged += 1
            score = max(0.0, score + min(4, error / (sum(week) / len(week))) - 1.5)
            if score == 0:
                is_open = False
            elif score > 8 and not is_open:
                is_open = True
                raised.append(at)
        if judged:
            out[symbol] = (judged, raised, is_open, pytest.approx(score, abs=1e-9))
    return out


def _found(df):
    return {r.symbol: (r.judged, r.raised_at, r.alert_open, r.score) for r in df.collect()}


def test_alerts_are_raised_once_per_fall_in_accuracy(spark):
    rng, hours = random.Random(1), 24 * 16
    errors = {"STEADY": lambda h: 2, "WORSE": lambda h: 2 if h < 300 else 9,
              "TWICE": lambda h: 12 if 200 <= h < 210 or 300 <= h < 312 else rng.uniform(1, 3),
              "EXACT": lambda h: 0}
    start = AS_OF - timedelta(hours=hours + 2)
    f, t = [("NEW", start, 1)], [("NEW", start, 1)]
    for symbol, error in errors.items():
        for h in range(hours):
            at = start + timedelta(hours=h)
            f.append((symbol, at, round(100 + error(h), 6)))
            t += [(symbol, at, 100), (symbol, at + timedelta(minutes=2), 0 if h % 5 else 100)]
    f, t = forecasts(spark, f), ticks(spark, t)
    got = _found(A.accuracy_alerts(f, t, None, AS_OF))
    assert got == _plainly(A.forecast_errors(f, t, None, AS_OF).collect())
    assert {s: len(r[1]) for s, r in got.items()} == {"STEADY": 0, "WORSE": 1, "TWICE": 2}


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_stored_forecasts(spark, data):
    t = Tables(spark, sf_dir(data))
    want = _plainly(A.forecast_errors(t.coin_forecasts, t.coin_ticks).collect())
    assert want and _found(A.accuracy_alerts_job(spark, sf_dir(data))) == want
