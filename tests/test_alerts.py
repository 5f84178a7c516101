"""Price alerts: nearest forecast, any arrival order, once each across restarts."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.test_cases import forecasts, ticks
from tickcast.streaming import alerts

NOON = datetime(2030, 7, 1, 12)


def at(minutes: float, seconds: float = 0) -> datetime:
    return NOON + timedelta(minutes=minutes, seconds=seconds)


def test_a_tick_is_judged_by_its_nearest_forecast(spark):
    f = forecasts(spark, [("A", at(0), 5, 4, 6), ("A", at(20), 50, 40, 60), ("B", at(0), 5, None, 6),
                          ("A", at(12 * 60), 5, 4, 6), ("A", at(12 * 60 - 3), 5, 0, 99)])
    t = ticks(spark, [
        ("A", at(10), 7),            # halfway: the earlier forecast, above
        ("A", at(10, 0.001), 7),     # nearer to the later one, below
        ("A", at(1), 6),             # on the bound
        ("A", at(-30), 99), ("A", at(50), 99),  # exactly 30 minutes away
        ("A", at(-29), 0),           # a price of zero counts
        ("B", at(5), 0), ("B", at(6), 7), ("a", at(0), 99), ("C", at(0), 99),
        ("A", at(12 * 60 - 1), 7)])  # the neighbours lie on two sides of midnight
    found = alerts.breaches(t, alerts.forecast_spans(f)).collect()
    got = sorted((r.symbol, r.forecast_time, r.event_time, r.above) for r in found)
    assert got == [("A", at(0), at(-29), False), ("A", at(0), at(10), True),
                   ("A", at(20), at(10, 0.001), False), ("A", at(12 * 60), at(12 * 60 - 1), True),
                   ("B", at(0), at(6), True)]


@pytest.mark.parametrize("seed", [1, 2])
def test_alerts_are_raised_once_whatever_the_order(spark, tmp_path, seed):
    rng = random.Random(seed)
    rows = [(s, at(rng.uniform(0, 600)), rng.randint(1, 9)) for s in "AB" for _ in range(60)]
    bands = [(s, at(60 * h), 5, 3, 7) for s in "AB" for h in range(10)]
    folder = tmp_path / "tables"
    forecasts(spark, bands).write.parquet(str(folder / "coin_forecasts.parquet"))
    plain = (alerts.breaches(ticks(spark, rows), alerts.forecast_spans(forecasts(spark, bands)))
             .withColumn("arrived_at", F.current_timestamp()))
    want = {tuple(r) for r in alerts.breached_forecasts(plain).select(*alerts.ALERT_COLUMNS).collect()}

    rng.shuffle(rows)
    store, raised = str(tmp_path / "store"), []
    for part in range(4):  # each run goes on where the one before stopped
        ticks(spark, rows[part * 30:part * 30 + 30]).repartition(2).write.mode("append").parquet(
            str(folder / "coin_ticks.parquet"))
        result = alerts.price_alert_stream_job(spark, str(folder), store, max_files_per_trigger=1)
        raised.append({(r.symbol, r.forecast_time)
                       for r in alerts.raised_alerts(spark, f"{store}/log").collect()})
    assert {tuple(r) for r in result.collect()} == want
    every = alerts.raised_alerts(spark, f"{store}/log").collect()
    assert len(every) == len(raised[-1]) == len(want)
    assert raised[0] < raised[-1] and all(a <= b for a, b in zip(raised, raised[1:]))
    alerts.price_alert_stream_job(spark, str(folder), store)
    assert alerts.raised_alerts(spark, f"{store}/log").count() == len(want)
