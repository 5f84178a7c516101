"""Correlation of all pairs of series against a plain loop over their shared hours."""

import random
from datetime import timedelta
from itertools import combinations
from statistics import correlation

import pytest

from tests.test_cases import AS_OF, markets, ticks
from tickcast.operators.correlation import pair_correlations
from tickcast.plans.indicators import symbol_correlation


def _plainly(series):
    found = {}
    for a, b in combinations(sorted(series), 2):
        hours = sorted(series[a].keys() & series[b].keys())
        x, y = [series[a][h] for h in hours], [series[b][h] for h in hours]
        if len(hours) >= 2:
            moved = max(x) - min(x) > 1e-9 and max(y) - min(y) > 1e-9
            found[a, b] = len(hours), correlation(x, y) if moved else None
    return found


def _made_up_changes():
    rng = random.Random(4)
    market = [rng.gauss(0, 0.01) for _ in range(60)]
    series = {f"S{i}": {h: market[h] * i / 5 + rng.gauss(0, 0.01) for h in range(60)
                        if rng.random() < 0.7} for i in range(9)}
    series["FLAT"] = {h: 0.25 for h in range(60)}
    series["NEARLY"] = {h: 0.25 + 4e-10 * (h % 2) for h in range(60)}
    series["BARELY"] = {h: 0.25 + 4e-9 * (h % 2) for h in range(60)}
    series["JUMP"] = {h: 1e20 if h == 7 else market[h] for h in range(60)}
    series["NO_JUMP"] = {h: market[h] + rng.gauss(0, 0.01) for h in range(60) if h != 7}
    # Still in the hours that it shares with LATE, and there far from its usual value.
    series["STEP"] = {h: market[h] if h < 40 else 3.0 for h in range(60)}
    series["SHIFT"] = {h: market[h] if h < 40 else 3000 + market[h] for h in range(60)}
    series["LATE"] = {h: rng.gauss(0, 0.01) for h in range(40, 60)}
    series["ONCE"] = {50: 0.5}
    series["TWICE"] = {3: 0.5, 50: 0.25}
    return series


@pytest.mark.parametrize("block_series", [1, 4, 512])
def test_blocks_of_any_size_agree_with_a_loop(spark, block_series):
    series = _made_up_changes()
    rows = [(s, h, c) for s, changes in series.items() for h, c in changes.items()]
    random.Random(1).shuffle(rows)
    changes = spark.createDataFrame(rows, "symbol string, hour int, change double")
    found = pair_correlations(changes, len(series), block_series).collect()
    want = _plainly(series)
    assert len(found) == len(want) and want["LATE", "STEP"] == (20, None)
    for r in found:
        hours, expected = want[r.symbol_a, r.symbol_b]
        assert r.hours == hours and (r.correlation is None) == (expected is None), r
        assert expected is None or r.correlation == pytest.approx(expected, abs=1e-9), r


def test_symbols_do_not_meet_hour_by_hour(spark):
    """A row per pair and hour would outgrow any disk with thousands of symbols."""
    rows = [(s, AS_OF - timedelta(hours=h), 5 + h % k) for s, k in [("AUSDT", 2), ("BUSDT", 3)]
            for h in range(1, 9)]
    pairs = symbol_correlation(ticks(spark, rows), markets(spark, ["AUSDT", "BUSDT"]), spark, AS_OF)
    assert [(r.symbol_a, r.symbol_b, r.hours) for r in pairs.collect()] == [("AUSDT", "BUSDT", 7)]
    plan = pairs._jdf.queryExecution().optimizedPlan().toString()
    assert [line.split("Join ")[1].split(",")[0] for line in plan.splitlines()
            if "Join " in line] == ["LeftSemi"]


def test_no_ticks(spark):
    assert symbol_correlation(ticks(spark, []), markets(spark, []), spark, AS_OF).collect() == []
