"""Chart indicators against a plain loop over each symbol's closes."""

import random
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from tests.conftest import sf_dir
from tests.test_cases import ticks
from tickcast.operators.indicators import hourly_closes, technical_indicators
from tickcast.plans.indicators import technical_indicators_job
from tickcast.sources.tables import Tables


def _plainly(closes):
    """(middle, lower, upper, macd, signal, rsi) of each close."""
    out, fast, slow, signal, g, l = [], closes[0], closes[0], 0.0, 0.0, 0.0
    for i, x in enumerate(closes):
        fast += (x - fast) * 2 / 13
        slow += (x - slow) * 2 / 27
        signal += (fast - slow - signal) * 2 / 10
        bands, rsi = (None, None, None), None
        if i >= 19:
            window = closes[i - 19:i + 1]
            mean = sum(window) / 20
            spread = 2 * (sum((v - mean) ** 2 for v in window) / 20) ** 0.5
            bands = (mean, mean - spread, mean + spread)
        if i:
            rise, fall = max(x - closes[i - 1], 0), max(closes[i - 1] - x, 0)
            g, l = (g + rise / 14, l + fall / 14) if i <= 14 else (
                (13 * g + rise) / 14, (13 * l + fall) / 14)
        if i >= 14 and g + l > 0:
            rsi = 100 * g / (g + l)
        out.append((*bands, fast - slow, signal, rsi))
    return out


def _check(rows):
    series = {}
    for r in sorted(rows, key=lambda r: (r.symbol, r.hour)):
        series.setdefault(r.symbol, []).append(r)
    for found in series.values():
        closes = [float(r.close) for r in found]
        size = max(closes)
        for r, want in zip(found, _plainly(closes)):
            got = (r.band_middle, r.band_lower, r.band_upper, r.macd, r.macd_signal, r.rsi)
            assert [v is None for v in got] == [v is None for v in want]
            for g, w, scale in zip(got, want, [size] * 5 + [100]):
                assert w is None or abs(g - w) <= 1e-9 * scale
    return series


@pytest.mark.parametrize("piece_hours", [3, 16, 512])
def test_pieces_of_any_length_agree_with_a_loop(spark, tmp_path, piece_hours):
    rng, start, rows = random.Random(2), datetime(2030, 1, 1), []
    for symbol, hours, gap in [("LONG", 400, 1), ("GAPS", 60, 9), ("SHORT", 14, 1), ("ONE", 1, 1)]:
        at, price = start, 100.0
        for _ in range(hours):
            at += timedelta(hours=rng.randint(1, gap))
            price = max(0.0, price + rng.choice([-3, -1, 0, 0, 1, 2.5]))
            rows += [(symbol, at + timedelta(minutes=1), 7), (symbol, at + timedelta(minutes=9), price)]
    rows += [("FLAT", start + timedelta(hours=h), 5) for h in range(40)]
    closes = hourly_closes(ticks(spark, rows).repartition(3))
    series = _check(technical_indicators(closes, str(tmp_path / "a"), piece_hours).collect())
    assert {s: len(r) for s, r in series.items()} == {
        "LONG": 400, "GAPS": 60, "SHORT": 14, "ONE": 1, "FLAT": 40}
    assert series["LONG"][0].close != Decimal(7) and series["FLAT"][30].rsi is None


def test_stored_ticks(spark):
    rows = technical_indicators_job(spark, sf_dir()).collect()
    _check(rows)
    hours = Tables(spark, sf_dir()).coin_ticks.selectExpr(
        "symbol", "date_trunc('hour', event_time)").distinct().count()
    assert len(rows) == hours


def test_no_ticks(spark, tmp_path):
    assert technical_indicators(hourly_closes(ticks(spark, [])), str(tmp_path / "a")).collect() == []
