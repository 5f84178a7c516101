"""Forecasting jobs: plans, reports, requests, upserts and documents."""

import math
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.conftest import sf_dir
from tickcast.operators import series as S
from tickcast.plans import forecasting as FC
from tickcast.plans import sql_api
from tickcast.plans import tables_jobs as TJ
from tickcast.plans import series_jobs as SJ
from tickcast.sources.tables import COIN_FORECASTS, COIN_TICKS, FORECAST_REQUESTS, MARKETS, FORECAST_RUNS

AS_OF = datetime(2030, 7, 6)


def test_batch_report_follows_plan(spark):
    d = sf_dir("sf0.01")
    plan = {r.symbol: r for r in SJ.granularity_plan_job(spark, d).collect()}
    report = {r.symbol: r for r in FC.forecast_batch_report_job(spark, d).collect()}
    assert report.keys() == plan.keys()
    ok = sum(r.status == "success" for r in report.values())
    for s, r in report.items():
        p = plan[s]
        assert r.processed_symbols == ok
        if p.plan == "insufficient":
            assert (r.status, r.forecast_points, r.granularity) == ("insufficient", 0, None)
        else:
            assert r.status in ("success", "failed") and r.granularity == p.plan
            assert r.forecast_points == (p.periods if r.status == "success" else 0)


def test_batch_writes_grid_rows_with_ordered_bounds(spark, tmp_path):
    d = sf_dir("sf0.01")
    grid = {(r.symbol, r.ds) for r in SJ.future_grid_job(spark, d).collect()}
    out = FC.forecast_batch_job(spark, d, store_dir=str(tmp_path)).collect()
    assert {(r.symbol, r.forecast_time) for r in out} == grid
    for r in out:
        assert r.lower_bound <= r.predicted_price <= r.upper_bound


def test_sql_views_match_dataframes(spark):
    d = sf_dir("sf0.01")
    a = sorted(FC.forecast_batch_report_job(spark, d).collect())
    b = sorted(sql_api.sql_forecast_batch_job(spark, d).collect())
    assert a == b
    udtf = {r.ds: r for r in sql_api.sql_forecast_job(spark, d).collect()}
    prio = {r.ds: r for r in FC.forecast_intervals_job(spark, d).where(
        F.col("symbol") == "ZORQUSDT").collect()}
    assert udtf.keys() == prio.keys() and len(udtf) == 24
    for k in udtf:
        assert udtf[k].yhat == pytest.approx(prio[k].yhat, rel=1e-9)
        assert udtf[k].yhat_upper == pytest.approx(prio[k].yhat_upper, rel=1e-9)


def test_sql_forecast_unknown_symbol_gives_no_rows(spark):
    assert sql_api.sql_forecast_job(spark, sf_dir("sf0.01"), symbol="zorqusdt").count() == 0


def _hourly_ticks(spark, symbol, hours, end=AS_OF, price=100.0):
    # made-up ticks: one per hour ending just before ``end``
    rows = [(symbol, end - timedelta(hours=h, minutes=30), price + (h % 5), None, None, None,
             None, None, None) for h in range(hours)]
    return spark.createDataFrame(rows, "symbol string, event_time timestamp, price double, "
                                 "a double, b double, c double, d double, e double, "
                                 "ingest_ts timestamp").select(
        *[F.col(c).cast(f.dataType).alias(f.name) for c, f in zip(
            ["symbol", "event_time", "price", "a", "b", "c", "d", "e", "ingest_ts"],
            COIN_TICKS.fields)])


def _markets(spark, symbols):
    return spark.createDataFrame([(s, s[:-4], "USDT", True, True, datetime(2020, 1, 1))
                                  for s in symbols], MARKETS)


def test_requests_validate_default_and_forecast(spark):
    ticks = (_hourly_ticks(spark, "AAAUSDT", 30).unionByName(_hourly_ticks(spark, "BBBUSDT", 9)))
    markets = _markets(spark, ["AAAUSDT", "BBBUSDT"])
    # made-up requests as callers might type them
    reqs = spark.createDataFrame([
        (1, AS_OF, "AAAUSDT", None, None, None, None),
        (2, AS_OF, "aaausdt", None, None, None, None),
        (3, AS_OF, " AAAUSDT", None, None, None, None),
        (4, AS_OF, None, None, None, None, None),
        (5, AS_OF, "BBBUSDT", None, None, "hour", None),
        (6, AS_OF, "AAAUSDT", 1, 5, "Minute", 0),
        (7, AS_OF, "AAAUSDT", 2, 0, None, None),
    ], FORECAST_REQUESTS)
    docs, _ = FC.forecast_requests(spark, reqs, ticks, markets)
    out = {r.request_id: r for r in docs.collect()}
    assert out[1].status == "ok" and out[1].available_points == 30
    assert out[1].forecast_periods == 24 and out[1].training_days == 30
    assert len(out[1].forecast) == 24 and out[1].forecast[0].time == "2030-07-06T00:00:00"
    assert [s.time for s in out[1].forecast] == sorted(s.time for s in out[1].forecast)
    for s in out[1].forecast:
        assert s.lower_bound <= s.predicted_price <= s.upper_bound
    assert {out[i].status for i in (2, 3, 4)} == {"unsupported"}
    assert (out[5].status, out[5].required_points, out[5].available_points) == ("insufficient", 24, 9)
    # 'Minute' is not exactly 'minute': hourly, one day back holds 24 points.
    assert out[6].period_unit == "hour" and out[6].status == "ok" and len(out[6].forecast) == 5
    assert out[7].status == "ok" and out[7].forecast == []
    assert out[2].forecast is None


def test_minute_request_uses_nearest_minute_fallback(spark):
    # made-up ticks at second 10 of minutes 0-8 plus one at 00:08:50
    t0 = AS_OF - timedelta(hours=1)
    times = [t0 + timedelta(minutes=m, seconds=10) for m in range(9)] + [t0 + timedelta(minutes=8, seconds=50)]
    rows = [("AAAUSDT", t, 1.0 + i, None, None, None, None, None, None) for i, t in enumerate(times)]
    ticks = spark.createDataFrame(rows, "symbol string, event_time timestamp, price double, "
                                  "a double, b double, c double, d double, e double, "
                                  "ingest_ts timestamp").select(
        *[F.col(c).cast(f.dataType).alias(f.name) for c, f in zip(
            ["symbol", "event_time", "price", "a", "b", "c", "d", "e", "ingest_ts"],
            COIN_TICKS.fields)])
    reqs = spark.createDataFrame([(1, AS_OF, "AAAUSDT", None, 3, "minute", None)], FORECAST_REQUESTS)
    docs, _ = FC.forecast_requests(spark, reqs, ticks, _markets(spark, ["AAAUSDT"]))
    r = docs.first()
    assert (r.status, r.available_points, r.period_unit) == ("ok", 10, "minute")
    assert [s.time for s in r.forecast] == ["2030-07-05T23:10:00", "2030-07-05T23:11:00",
                                            "2030-07-05T23:12:00"]


def test_upsert_latest_wins_keeps_ids_and_is_idempotent(spark):
    # made-up stored forecasts and runs, some deliberately non-finite
    t = datetime(2030, 7, 6, 1)
    stored = spark.createDataFrame([
        (11, "AAAUSDT", t, 1, 0, 2, datetime(2030, 7, 5, 23)),
        (12, "AAAUSDT", t + timedelta(hours=1), 1, None, None, None),
    ], "id long, symbol string, forecast_time timestamp, predicted_price int, lower_bound int, "
       "upper_bound int, created_at timestamp").select(
        *[F.col(f.name).cast(f.dataType) for f in COIN_FORECASTS.fields])
    runs = spark.createDataFrame([
        (1, "AAAUSDT", t, 2.123456789, 1.0, 3.0, datetime(2030, 7, 6), "hour"),
        (1, "AAAUSDT", t, 2.123456789, 1.0, 3.0, datetime(2030, 7, 6), "hour"),
        (2, "AAAUSDT", t, 9.0, 1.0, float("inf"), datetime(2030, 7, 6), "hour"),
        (3, "AAAUSDT", t + timedelta(hours=2), float("nan"), 1.0, 2.0, datetime(2030, 7, 6), "hour"),
        (4, "AAAUSDT", t + timedelta(hours=3), 5.0, float("nan"), 6.0, datetime(2030, 7, 6), "hour"),
    ], FORECAST_RUNS)
    merged = {r.forecast_time: r for r in TJ.forecast_upsert(stored, runs).collect()}
    # Same created_at: the larger run_id wins; the stored id is kept.
    a = merged[t]
    assert (a.id, float(a.predicted_price), a.upper_bound) == (11, 9.0, None)
    assert merged[t + timedelta(hours=1)].id == 12
    assert t + timedelta(hours=2) not in merged          # NaN point forecast rejected
    new = merged[t + timedelta(hours=3)]
    assert new.lower_bound is None and new.id not in (11, 12)
    again = {r.forecast_time: r for r in TJ.forecast_upsert(
        TJ.forecast_upsert(stored, runs), runs).collect()}
    assert again == merged


def test_documents_nest_runs(spark):
    d = sf_dir("sf0.01")
    docs = {r.run_id: r for r in TJ.forecast_documents_job(spark, d).collect()}
    runs = spark.read.parquet(f"{d}/forecast_runs.parquet").distinct().collect()
    by_run = {}
    for r in runs:
        by_run.setdefault(r.run_id, []).append(r)
    assert docs.keys() == by_run.keys()
    for rid, rows in by_run.items():
        doc = docs[rid]
        rows.sort(key=lambda r: r.ds)
        assert doc.forecast_periods == len({r.ds for r in rows}) and doc.training_days == 30
        assert doc.period_unit == rows[0].granularity
        assert [s.time for s in doc.forecast] == [r.ds.strftime("%Y-%m-%dT%H:%M:%S") for r in rows]
        for s, r in zip(doc.forecast, rows):
            assert (s.predicted_price == r.yhat) or (math.isnan(s.predicted_price) and math.isnan(r.yhat))


@pytest.mark.parametrize("data", ["sf0.01", "odd"])
def test_request_points_match_brute_force(spark, tmp_path, data):
    import pandas as pd
    d = sf_dir(data)

    def micros(col):
        return (col.dt.tz_convert("UTC") - pd.Timestamp("1970-01-01", tz="UTC")) // pd.Timedelta(microseconds=1)

    tk = pd.read_parquet(f"{d}/coin_ticks.parquet")
    ticks = list(zip(tk.symbol, micros(tk.event_time)))
    mk = pd.read_parquet(f"{d}/markets.parquet")
    tracked = set(mk[mk.tracked].symbol)
    rq = pd.read_parquet(f"{d}/forecast_requests.parquet")
    rq = rq.astype(object).where(rq.notna(), None)
    reqs = list(zip(rq.request_id, micros(pd.to_datetime(rq.requested_at, utc=True)), rq.symbol,
                    rq.days, rq.granularity, rq.hours))
    want = {}
    for rid, now, sym, days, gran, hours in reqs:
        if sym not in tracked:
            want[rid] = None
            continue
        minute = gran == "minute"
        look = (hours or 6) * 3600e6 if minute else (30 if days is None else days) * 86400e6
        ts = [t for s, t in ticks if s == sym and now - look <= t <= now]
        if not minute:
            want[rid] = len({t // 3_600_000_000 for t in ts})
        else:
            floors = {t // 60_000_000 for t in ts}
            want[rid] = len(floors) if len(floors) >= 10 else len(
                {round(t / 60_000_000) for t in ts})
    docs = FC.forecast_symbol_job(spark, d, store_dir=str(tmp_path))
    got = {r.request_id: r.available_points for r in docs.collect()}
    assert got == want


def test_requests_without_any_supported_symbol(spark):
    # made-up requests naming no tracked symbol
    reqs = spark.createDataFrame([(1, AS_OF, "nope", None, None, None, None),
                                  (2, AS_OF, None, None, None, "minute", None)], FORECAST_REQUESTS)
    ticks = _hourly_ticks(spark, "AAAUSDT", 30)
    docs, forecasts = FC.forecast_requests(spark, reqs, ticks, _markets(spark, ["AAAUSDT"]))
    rows = {r.request_id: r for r in docs.collect()}
    assert {r.status for r in rows.values()} == {"unsupported"} and forecasts is None
    assert rows[2].period_unit == "minute" and rows[1].forecast is None


def test_sql_views_of_stored_tables(spark):
    from tickcast.plans import reports as R
    d = sf_dir("sf0.01")
    sql_api.register(spark, d)
    got = spark.sql("SELECT symbol, count(*) AS n FROM actuals_with_forecasts "
                    "WHERE data_type = 'forecast' GROUP BY symbol").collect()
    view = R.actuals_with_forecasts_job(spark, d).where("data_type = 'forecast'")
    assert sorted(got) == sorted(view.groupBy("symbol").count().toDF("symbol", "n").collect())
    assert spark.sql("SELECT count(*) FROM coin_ticks").first()[0] == spark.read.parquet(
        f"{d}/coin_ticks.parquet").count()


def test_upsert_null_created_at_is_oldest(spark):
    t = datetime(2030, 7, 6, 1)
    # made-up stored row without a write time, and an older-looking run
    stored = spark.createDataFrame([(5, "AAAUSDT", t, 1, None, None, None)],
                                   "id long, symbol string, forecast_time timestamp, "
                                   "predicted_price int, lower_bound int, upper_bound int, "
                                   "created_at timestamp").select(
        *[F.col(f.name).cast(f.dataType) for f in COIN_FORECASTS.fields])
    runs = spark.createDataFrame([(1, "AAAUSDT", t, 3.0, 2.0, 4.0, datetime(2000, 1, 1), "hour")],
                                 FORECAST_RUNS)
    row = TJ.forecast_upsert(stored, runs).first()
    assert (row.id, float(row.predicted_price), row.created_at) == (5, 3.0, datetime(2000, 1, 1))


def test_backtest_of_known_series(spark):
    # made-up ticks: a constant price, a repeating one, and one that starts too late
    constant = _hourly_ticks(spark, "AAAUSDT", 72).withColumn(
        "price", F.lit("0.1").cast(COIN_TICKS["price"].dataType))
    ticks = (constant.unionByName(_hourly_ticks(spark, "BBBUSDT", 72))
             .unionByName(_hourly_ticks(spark, "CCCUSDT", 40)))
    markets = _markets(spark, ["AAAUSDT", "BBBUSDT", "CCCUSDT", "DDDUSDT"])
    got = {r.symbol: r for r in FC.forecast_backtest(spark, ticks, markets, AS_OF).collect()}
    assert got.keys() == {"AAAUSDT", "BBBUSDT"}
    assert [r.points for r in got.values()] == [24, 24]
    assert got["AAAUSDT"].mape == pytest.approx(0, abs=1e-9)
    assert 0 < got["BBBUSDT"].mape < 10 and 50 <= got["BBBUSDT"].coverage_percent <= 100


def test_priority_refresh_leaves_other_symbols_alone(spark, tmp_path):
    # made-up ticks: only AAA is tracked, a priority and long enough
    ticks = _hourly_ticks(spark, "AAAUSDT", 30)
    for symbol, hours in (("BBBUSDT", 30), ("CCCUSDT", 9), ("DDDUSDT", 30)):
        ticks = ticks.unionByName(_hourly_ticks(spark, symbol, hours))
    markets = (_markets(spark, ["AAAUSDT", "BBBUSDT", "CCCUSDT", "DDDUSDT"])
               .withColumn("priority", F.col("symbol") != "BBBUSDT")
               .withColumn("tracked", F.col("symbol") != "DDDUSDT"))
    rows = FC.priority_forecast(spark, ticks, markets, AS_OF).collect()
    assert sorted((r.symbol, r.ds) for r in rows) == [
        ("AAAUSDT", AS_OF + timedelta(hours=h)) for h in range(24)]

    d = sf_dir("sf0.01")
    before = FC.open_forecast_table(spark, d, str(tmp_path)).read()
    old = {(r.symbol, r.forecast_time): r for r in before.collect()}
    written = {(r.symbol, r.forecast_time) for r in
               FC.priority_forecast_job(spark, d, store_dir=str(tmp_path)).collect()}
    new = {(r.symbol, r.forecast_time): r for r in
           FC.open_forecast_table(spark, d, str(tmp_path)).read().collect()}
    assert written and new.keys() == old.keys() | written
    assert all(new[k] == r if k not in written else new[k].id == r.id for k, r in old.items())


def test_minute_series_reads_ticks_once(spark):
    ticks = spark.read.parquet(f"{sf_dir('sf0.01')}/coin_ticks.parquet")
    markets = spark.read.parquet(f"{sf_dir('sf0.01')}/markets.parquet")
    plan = S.minute_series_fallback(ticks, markets, spark)._jdf.queryExecution().toString()
    physical = plan[plan.index("== Physical Plan =="):]
    assert physical.count("FileScan parquet") == 2
