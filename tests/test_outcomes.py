"""Outliers, signal outcomes and calibrated bands on small made-up histories."""

import random
from datetime import timedelta
from decimal import Decimal

import pytest

from tests.test_cases import AS_OF, forecasts, ticks
from tickcast.operators.surroundings import ticks_around
from tickcast.plans import monitoring as MO
from tickcast.plans import outcomes as OU


def _gappy_times(rng, count):
    """Distinct times with gaps from a second to days, so that ticks cross many hours."""
    at, times = AS_OF - timedelta(days=60), []
    for _ in range(count):
        at += timedelta(seconds=rng.choice([1, 40, 900, 3600, 90_000]))
        times.append(at)
    return times


def test_ticks_around_equal_a_plain_search(spark):
    rng = random.Random(3)
    times = _gappy_times(rng, 60)
    asked = rng.sample(times, 10) + [t + timedelta(seconds=7) for t in rng.sample(times, 10)]
    asked += [times[0] - timedelta(days=3), times[-1] + timedelta(days=3), None]
    rows = spark.createDataFrame([("A", at, n) for n, at in enumerate(asked)] + [("B", AS_OF, 99)],
                                 "symbol string, at timestamp, tick int")
    history = ticks(spark, [("A", t, i + 1) for i, t in enumerate(times)])
    got = {r.tick: (r.before and r.before.event_time, r.after and r.after.event_time)
           for r in ticks_around(rows, history).collect()}
    want = {n: (max((t for t in times if t <= at), default=None),
                min((t for t in times if t > at), default=None))
            for n, at in enumerate(asked) if at}
    assert got == {**want, 99: (None, None)}


def test_outliers_equal_a_plain_search(spark):
    rng = random.Random(5)
    rows = [(s, t, rng.choice([0, 5, 10, 10, 11, 20, 21, 1000]))
            for s, n in (("A", 120), ("B", 4), ("C", 3)) for t in _gappy_times(rng, n)]
    want = {}
    for i, (symbol, at, price) in enumerate(rows):
        near = sorted(p for s, _, p in rows[max(0, i - 5):i] + rows[i + 1:i + 6] if s == symbol)
        usual = near[(len(near) - 1) // 2] if len(near) >= 3 else 0
        if usual > 0 and (price > 2 * usual or 2 * price < usual):
            want[symbol, at] = (price, usual)
    rng.shuffle(rows)
    got = {(r.symbol, r.event_time): (r.price, r.usual_price)
           for r in MO.price_outliers(ticks(spark, rows)).collect()}
    assert got == want and {"A", "B"} >= {s for s, _ in got}


def test_one_wrong_price_spoils_no_neighbour_even_when_huge(spark):
    start = AS_OF - timedelta(hours=2)
    rows = [("A", start + timedelta(minutes=10 * i), "9" * 30 if i == 6 else 100) for i in range(13)]
    found = MO.price_outliers(ticks(spark, rows)).collect()
    assert [(r.event_time, r.usual_price) for r in found] == [(rows[6][1], Decimal(100))]


def test_signal_takes_the_last_known_price_and_the_nearest_outcome(spark):
    due, written = AS_OF - timedelta(hours=5), AS_OF - timedelta(hours=30)
    minute = timedelta(minutes=1)
    t = ticks(spark, [("A", written - timedelta(days=9), 100), ("A", written + minute, 50),
                      ("A", due - 10 * minute, 110), ("A", due + 10 * minute, 90),
                      ("ZERO", written, 0), ("ZERO", due, 1),
                      ("LATE", written, 100), ("LATE", due + 30 * minute, 1),
                      ("SOON", due - 3 * minute, 100), ("SOON", due + 5 * minute, 100)])
    f = forecasts(spark, [("A", due, "102.005", None, None, written),
                          ("A", due - minute, 100, None, None, due),  # written after its time
                          ("A", AS_OF, 100, None, None, written),  # not due yet
                          ("ZERO", due, 1, None, None, written), ("LATE", due, 1, None, None, written),
                          # The tick known at the start isn't an outcome, though it is nearer.
                          ("SOON", due, 99, None, None, due - 2 * minute)])
    got = sorted(tuple(r) for r in OU.signal_outcomes(f, t, None, AS_OF).collect())
    assert got == [("A", "Strong Bull", 1, 1, 0, pytest.approx(2.005), 10.0),
                   ("SOON", "Bearish", 1, 0, 0, -1.0, 0.0)]


def test_bands_hold_four_in_five(spark):
    due = [AS_OF - timedelta(hours=h) for h in range(2, 12)]
    moves = [0, 1, -2, 3, -4, 5, -6, 8, -40, 50]  # the eighth of ten by size is 8
    t = ticks(spark, [("A", at, 100 + m) for at, m in zip(due, moves)]
              + [("FLAT", at, 100 + m) for at, m in zip(due, moves)])
    coming = AS_OF + timedelta(hours=1)
    f = forecasts(spark, [("A", at, 100, 90, 104) for at in due] + [("A", AS_OF, 200, 190, 230)]
                  + [("FLAT", at, 100, 100, 100) for at in due] + [("FLAT", coming, 50, 40, 60)]
                  + [("NEW", coming, 50, 40, 60), ("NEW", AS_OF, 50, 51, 60), ("NEW", AS_OF, 50)])
    got = {r.symbol: (r.lower_bound, r.upper_bound, r.factor, r.judged)
           for r in OU.band_calibration(f, t, None, AS_OF).collect()}
    # Reaches of A: 0, 1/4, 2/10, 3/4, 4/10, 5/4, 6/10, 8/4, 40/10, 50/4.
    assert got == {"A": (180.0, 260.0, 2.0, 10), "FLAT": (40.0, 60.0, None, 10),
                   "NEW": (40.0, 60.0, None, 0)}
