"""Hand-built boundary cases for the reports, series and joins."""

from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tickcast.functions.labels import accuracy_rating, signal
from tickcast.operators import series as S
from tickcast.plans import accuracy as A
from tickcast.plans import reports as R
from tickcast.sources.tables import COIN_FORECASTS, COIN_TICKS, MARKETS

AS_OF = datetime(2030, 7, 6)


def ticks(spark, rows):
    """Made-up tick rows from (symbol, event_time, price[, price_change_percent])."""
    full = [(r[0], r[1], Decimal(str(r[2])), None, Decimal(str(r[3])) if len(r) > 3 else None,
             None, None, None, r[1]) for r in rows]
    return spark.createDataFrame(full, COIN_TICKS)


def forecasts(spark, rows):
    """Made-up forecast rows from (symbol, forecast_time, predicted[, lower, upper, created_at])."""
    full = []
    for i, r in enumerate(rows):
        lo = Decimal(str(r[3])) if len(r) > 3 and r[3] is not None else None
        hi = Decimal(str(r[4])) if len(r) > 4 and r[4] is not None else None
        created = r[5] if len(r) > 5 else AS_OF - timedelta(hours=1)
        full.append((i + 1, r[0], r[1], Decimal(str(r[2])), lo, hi, created))
    return spark.createDataFrame(full, COIN_FORECASTS)


def markets(spark, symbols):
    return spark.createDataFrame([(s, s[:-4], "USDT", True, False, datetime(2020, 1, 1))
                                  for s in symbols], MARKETS)


def test_hourly_stats_small_cases(spark):
    h = AS_OF - timedelta(hours=3)
    t = ticks(spark, [("A", h + timedelta(minutes=1), 10), ("A", h + timedelta(minutes=2), 20),
                      ("A", h + timedelta(minutes=3), 30), ("B", h, 5)])
    rows = {r.symbol: r for r in R.hourly_volatility(t, None, AS_OF).collect()}
    a = rows["A"]
    assert (a.tick_count, a.avg_price, a.price_volatility, a.hourly_volatility_percent) == (
        3, 20.0, 10.0, 100.0)
    assert rows["B"].price_volatility is None


def test_tiny_price_change_keeps_all_digits(spark):
    t = ticks(spark, [("A", AS_OF - timedelta(hours=1), "0.00001231", 0)])
    f = forecasts(spark, [("A", AS_OF + timedelta(hours=1), "0.00001234")])
    row = R.market_dashboard(t, f, None, AS_OF).first()
    assert row.predicted_change_percent == Decimal("0.24")


def test_signals_and_ratings_follow_rounded_and_raw_values(spark):
    df = spark.createDataFrame([(2.005,), (2.004,), (0.004,), (-2.00,), (-2.01,)], "x double")
    got = [r[0] for r in df.select(signal(F.round(F.col("x").cast("decimal(10,4)"), 2))).collect()]
    assert got == ["Strong Bull", "Bullish", "Neutral", "Bearish", "Strong Bear"]
    df = spark.createDataFrame([(0.996,), (1.0,), (3.0,), (5.0,), (None,)], "x double")
    assert [r[0] for r in df.select(accuracy_rating("x")).collect()] == [
        "Excellent", "Good", "Fair", "Poor", "Poor"]


def test_top_movers_rounds_before_signalling(spark):
    # 100 -> 102.005 is +2.005%, rounded 2.01: Strong Bull; -2.00 exactly is Bearish.
    t = ticks(spark, [("A", AS_OF - timedelta(hours=1), 100, 0), ("B", AS_OF - timedelta(hours=1), 100, 0),
                      ("C", AS_OF - timedelta(hours=1), 100, 0)])
    f = forecasts(spark, [("A", AS_OF, "102.005"), ("B", AS_OF, "98"), ("C", AS_OF, "102.004")])
    rows = {r.symbol: r.signal for r in R.top_movers(t, f, None, AS_OF).collect()}
    assert rows == {"A": "Strong Bull", "B": "Bearish", "C": "Bullish"}


def test_symbol_without_forecast(spark):
    t = ticks(spark, [("A", AS_OF - timedelta(hours=1), 100, 1), ("B", AS_OF - timedelta(hours=2), 50, 1)])
    f = forecasts(spark, [("A", AS_OF + timedelta(hours=1), 101)])
    sent = {r.symbol: r.forecast_sentiment for r in R.market_sentiment(t, f, None, AS_OF).collect()}
    assert sent == {"A": "BULLISH", "B": "NEUTRAL"}
    dash = [r.symbol for r in R.market_dashboard(t, f, None, AS_OF).collect()]
    assert dash == ["A", "B"]
    assert [r.symbol for r in R.top_movers(t, f, None, AS_OF).collect()] == ["A"]
    assert {r.symbol for r in R.price_outlook(t, forecasts(spark, [
        ("A", AS_OF + timedelta(hours=1), 101)]), None, AS_OF).collect()} == {"A"}


def test_forecast_exactly_at_as_of(spark):
    f = forecasts(spark, [("A", AS_OF, 1), ("A", AS_OF + timedelta(hours=1), 2)])
    assert R.next_forecast(f, None, AS_OF).first().forecast_time == AS_OF
    ranked = R.forecast_horizon_rank(f, None, AS_OF).collect()
    assert [(r.forecast_time, r.forecast_rank) for r in ranked] == [(AS_OF + timedelta(hours=1), 1)]


def test_outlook_takes_first_24_steps_and_distinct_prices(spark):
    t = ticks(spark, [("A", AS_OF - timedelta(minutes=50), 1), ("A", AS_OF - timedelta(minutes=40), 2),
                      ("A", AS_OF - timedelta(minutes=30), 1)])
    f = forecasts(spark, [("A", AS_OF + timedelta(hours=h), 1) for h in range(1, 31)])
    rows = R.price_outlook(t, f, None, AS_OF).collect()
    assert len(rows) == 2 * 24
    assert max(r.forecast_time for r in rows) == AS_OF + timedelta(hours=24)
    last = {r.latest_price: r.latest_time for r in rows}
    assert last[Decimal("1.00000000")] == AS_OF - timedelta(minutes=30)


def test_band_join_is_strict_and_exact(spark):
    ft = AS_OF - timedelta(hours=3)
    gaps_ms = [-1_800_000, -1_799_999, 1_799_999, 1_800_000, 0]
    t = ticks(spark, [("A", ft + timedelta(milliseconds=g), 100) for g in gaps_ms])
    f = forecasts(spark, [("A", ft, 100, 90, 110)])
    pairs = A.forecast_tick_pairs(f, t, None, AS_OF, 1800).collect()
    got = sorted(int((p.event_time - ft) / timedelta(milliseconds=1)) for p in pairs)
    assert got == [-1_799_999, 0, 1_799_999]


def test_band_join_equals_plain_join(spark):
    import random
    rnd = random.Random(4)
    base = AS_OF - timedelta(days=2)
    t = ticks(spark, [(rnd.choice("AB"), base + timedelta(seconds=rnd.randrange(0, 86400)), 1)
                      for _ in range(400)])
    f = forecasts(spark, [(rnd.choice("AB"), base + timedelta(seconds=rnd.randrange(0, 86400)), 1)
                          for _ in range(60)])
    got = sorted((p.symbol, p.forecast_time, p.event_time)
                 for p in A.forecast_tick_pairs(f, t, None, AS_OF, 900).collect())
    tt, ff = t.collect(), f.collect()
    want = sorted((x.symbol, x.forecast_time, y.event_time) for x in ff for y in tt
                  if x.symbol == y.symbol and abs((x.forecast_time - y.event_time).total_seconds()) < 900)
    assert got == want and want


def test_errors_bounds_and_zero_price(spark):
    ft = AS_OF - timedelta(hours=3)
    t = ticks(spark, [("A", ft, 90), ("B", ft, 0), ("C", ft, 5)])
    f = forecasts(spark, [("A", ft, 100, 90, 110), ("B", ft, 1, 0, 2), ("C", ft, 5, None, 6)])
    rows = {r.symbol: r for r in A.forecast_errors(f, t, None, AS_OF).collect()}
    assert rows["A"].within_bounds and rows["A"].percentage_error == pytest.approx(100 / 9)
    assert rows["B"].percentage_error is None and rows["B"].absolute_error == 1.0
    assert rows["C"].within_bounds is False


def test_minute_series_and_fallback(spark):
    t0 = AS_OF - timedelta(hours=1)
    m = markets(spark, ["AUSDT", "BUSDT", "CUSDT"])
    rows = [("AUSDT", t0, 1), ("AUSDT", t0 + timedelta(minutes=5), 2)]
    rows += [("BUSDT", t0 + timedelta(minutes=k, seconds=10), k) for k in range(9)]
    rows += [("BUSDT", t0 + timedelta(minutes=8, seconds=50), 100)]
    rows += [("CUSDT", t0 + timedelta(minutes=k, seconds=30), k) for k in range(3)]
    t = ticks(spark, rows)
    plain = S.minute_series(t, m, None, AS_OF, hours=2).where("symbol = 'AUSDT'").count()
    assert plain == 2
    fb = S.minute_series_fallback(t, m, None, AS_OF, hours=2).collect()
    b = sorted(r.ds for r in fb if r.symbol == "BUSDT")
    assert len(b) == 10 and {r.bucketing for r in fb if r.symbol == "BUSDT"} == {"nearest"}
    c = sorted((r.ds, r.y) for r in fb if r.symbol == "CUSDT")
    # 00:00:30 -> even minute 0; 00:01:30 and 00:02:30 -> minute 2.
    assert [(d - t0).seconds // 60 for d, _ in c] == [0, 2] and c[1][1] == 1.5


def test_eligibility_and_plan_thresholds(spark):
    def hourly(sym, n):
        return [(sym, AS_OF - timedelta(hours=h, minutes=30), 1 + h % 2) for h in range(n)]

    def minutes(sym, n):
        return [(sym, AS_OF - timedelta(minutes=m, seconds=-1), 1) for m in range(1, n + 1)]

    rows = hourly("P9USDT", 9) + hourly("P10USDT", 10) + hourly("P23USDT", 23)
    rows += hourly("H24USDT", 24)
    # 22 older hours plus the hour holding the minute ticks: 23 hourly points.
    rows += [r for r in hourly("M10USDT", 30)[3:25]] + minutes("M10USDT", 10)
    rows += [r for r in hourly("M9USDT", 30)[3:25]] + minutes("M9USDT", 9)
    t = ticks(spark, rows)
    syms = ["P9USDT", "P10USDT", "P23USDT", "H24USDT", "M10USDT", "M9USDT", "NOTICKUSDT"]
    m = markets(spark, syms)
    el = {r.symbol: r for r in S.forecast_eligibility(t, m, None, AS_OF).collect()}
    assert (el["P9USDT"].required_points, el["P9USDT"].available_points, el["P9USDT"].eligible) == (24, 9, False)
    assert el["P10USDT"].eligible and el["P23USDT"].eligible
    assert (el["NOTICKUSDT"].available_points, el["NOTICKUSDT"].eligible) == (0, False)
    plan = {r.symbol: (r.plan, r.periods) for r in S.granularity_plan(t, m, None, AS_OF).collect()}
    assert plan["H24USDT"] == ("hour", 24)
    assert plan["M10USDT"] == ("minute", 60)
    assert plan["M9USDT"] == ("insufficient", None)
    assert plan["P23USDT"] == ("insufficient", None)


def test_grid_starts_after_last_bucket(spark):
    rows = [("AUSDT", AS_OF - timedelta(hours=h) + timedelta(minutes=10), 1) for h in range(3, 40)]
    m = markets(spark, ["AUSDT"])
    plan, series = S.planned_series(ticks(spark, rows), m, None, AS_OF)
    first = S.future_grid(series).orderBy("step").first()
    assert first.ds == AS_OF - timedelta(hours=2)


def test_tick_table_conform_reports_each_broken_row_once(spark):
    from tickcast.plans.tables_jobs import tick_table_conform
    t0 = AS_OF - timedelta(hours=1)
    # made-up stored rows, deliberately breaking the table rules
    rows = [("OKUSDT", t0, Decimal("1")),
            (None, t0, Decimal("1")),
            ("", t0, Decimal("1")),
            ("A" * 17, t0, Decimal("1")),
            ("NOTIMEUSDT", None, Decimal("1")),
            ("NOPRICEUSDT", t0, None),
            ("DUPUSDT", t0, Decimal("1")),
            ("DUPUSDT", t0, Decimal("2")),
            (None, None, None)]
    full = [(s, e, p, None, None, None, None, None, None) for s, e, p in rows]
    bad = tick_table_conform(spark.createDataFrame(full, COIN_TICKS)).collect()
    reasons = sorted(("<null>" if r.symbol is None else r.symbol, r.reason.split()[0]) for r in bad)
    assert reasons == sorted([("<null>", "symbol"), ("", "symbol"), ("A" * 17, "symbol"),
                              ("NOTIMEUSDT", "event_time"), ("NOPRICEUSDT", "price"),
                              ("DUPUSDT", "duplicate"), ("DUPUSDT", "duplicate"),
                              ("<null>", "symbol")])


def test_forecast_runs_conform_flags_invalid_rows(spark):
    from tickcast.plans.tables_jobs import conform_runs
    from tickcast.sources.tables import FORECAST_RUNS
    ds = AS_OF + timedelta(hours=1)
    # made-up model output, deliberately invalid in several ways
    rows = [(1, "OKUSDT", ds, 1.123456789, 1.0, float("inf"), AS_OF, "hour"),
            (2, None, ds, 1.0, 1.0, 1.0, AS_OF, "hour"),
            (3, "", ds, 1.0, 1.0, 1.0, AS_OF, "hour"),
            (4, "A" * 17, ds, 1.0, 1.0, 1.0, AS_OF, "hour"),
            (5, "NANUSDT", ds, float("nan"), 1.0, 1.0, AS_OF, "hour"),
            (5, "NANUSDT", ds, float("nan"), 1.0, 1.0, AS_OF, "hour")]
    out = {r.run_id: r for r in conform_runs(spark.createDataFrame(rows, FORECAST_RUNS)).collect()}
    assert len(out) == 5
    assert out[1].valid and out[1].predicted_price == Decimal("1.12345679") and out[1].upper_bound is None
    assert [out[i].valid for i in (2, 3, 4, 5)] == [False] * 4
    assert out[5].predicted_price is None
