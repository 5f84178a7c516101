"""One odd record, price or rerun must not harm its neighbours. All rows are made up."""

import json
import shutil
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.conftest import sf_dir
from tests.test_cases import forecasts, markets, ticks
from tickcast.functions.numeric import change_percent
from tickcast.functions.timecols import iso_text
from tickcast.plans import accuracy, reports
from tickcast.plans.forecasting import forecast_requests
from tickcast.plans.tables_jobs import forecast_upsert_job
from tickcast.sources.frames import frames_from_messages
from tickcast.sources.tables import FORECAST_REQUESTS
from tickcast.streaming import refresh


def test_change_of_large_and_tiny_prices(spark):
    rows = spark.sql("""SELECT * FROM VALUES (20000000000.0, 10000000000.0),
        (0.00001234, 0.00001231), (1.0, 0.0) AS t(new, base)""").select(
            *[F.col(c).cast("decimal(38,8)").alias(c) for c in ("new", "base")])
    got = [r[0] for r in rows.select(change_percent("new", "base")).collect()]
    assert [None if v is None else float(v) for v in got] == [100.0, 0.24, None]


def test_utc_text_does_not_depend_on_clock_changes(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        for text in ("2030-10-27T00:00:00", "2030-10-27T01:00:00", "2030-03-31T02:30:00"):
            row = spark.sql(f"SELECT CAST('{text}Z' AS timestamp) AS t").select(iso_text("t"))
            assert row.first()[0] == text
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_upsert_runs_twice_into_one_table(spark, tmp_path):
    first = forecast_upsert_job(spark, sf_dir("sf0.001"), store_dir=str(tmp_path))
    before = first.count(), first.agg(F.sum(F.xxhash64(*first.columns).cast("decimal(38,0)"))).first()
    again = forecast_upsert_job(spark, sf_dir("sf0.001"), store_dir=str(tmp_path))
    assert before == (again.count(), again.agg(
        F.sum(F.xxhash64(*again.columns).cast("decimal(38,0)"))).first())


def test_equal_offsets_of_two_partitions_are_two_frames(spark):
    messages = spark.createDataFrame(
        [("[]", datetime(2030, 1, 1), 7, partition) for partition in (0, 1)],
        "value string, timestamp timestamp, offset long, partition int")
    assert frames_from_messages(messages).select("frame_id").distinct().count() == 2


def test_huge_prices_leave_other_symbols_alone(spark):
    now, huge = datetime(2030, 7, 6), "250000000000000000000000000000"
    t = ticks(spark, [(s, now - timedelta(minutes=m), p) for s, p in (("HUGE", huge), ("A", 4))
                      for m in range(1, 40)])
    f = forecasts(spark, [(s, now + timedelta(hours=h), p, p, p) for s, p in (("HUGE", huge), ("A", 5))
                          for h in (-1.05, 1)])
    for report in (reports.market_dashboard, reports.top_movers, reports.price_outlook):
        rows = [r.asDict() for r in report(t, f, None, now).collect()]
        change = next(v for k, v in next(r for r in rows if r["symbol"] == "A").items()
                      if k.endswith("percent") and v is not None)
        assert float(change) == 25 and {r["symbol"] for r in rows} == {"A", "HUGE"}
    for report in (accuracy.forecast_errors, accuracy.forecast_accuracy):
        assert {r.symbol for r in report(f, t, None, now).collect()} == {"A", "HUGE"}
    hours = {r.symbol: r for r in reports.hourly_volatility(t, None, now).collect()}
    assert hours["A"].avg_price == 4 and hours["HUGE"].avg_price == pytest.approx(float(huge))


def test_a_request_for_too_many_steps_fails_alone(spark):
    now = datetime(2030, 7, 6)
    t = ticks(spark, [("ABCUSDT", now - timedelta(hours=h), 5) for h in range(60)])
    requests = spark.createDataFrame(
        [(i, now, "ABCUSDT", None, periods, None, None)
         for i, periods in enumerate([2_147_483_647, 3, -5])], FORECAST_REQUESTS)
    docs, _ = forecast_requests(spark, requests, t, markets(spark, ["ABCUSDT"]))
    got = {r.request_id: (r.status, r.forecast and len(r.forecast)) for r in docs.collect()}
    assert got[0] == ("failed", None) and got[1] == ("ok", 3)


def test_each_refresh_reads_the_ticks_stored_by_then(spark, tmp_path, monkeypatch):
    land, seen = str(tmp_path / "ticks"), []
    monkeypatch.setattr(refresh, "forecast_batch",
                        lambda spark, history, *rest: seen.append(history.count()))
    tracked = spark.createDataFrame([("ABCUSDT", True)], "symbol string, tracked boolean")

    def land_tick(day):
        spark.createDataFrame([("ABCUSDT", datetime(2030, 1, day))],
                              "symbol string, event_time timestamp").write.mode("append").parquet(land)

    land_tick(1)
    schema = spark.read.parquet(land).schema
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(land)
    query = refresh.start_refresh(
        spark, stream, lambda: spark.read.schema(schema).parquet(land), lambda: tracked, None,
        str(tmp_path / "checkpoint"), str(tmp_path / "work"), trigger={"processingTime": "1 second"})
    try:
        query.processAllAvailable()
        land_tick(2)
        query.processAllAvailable()
    finally:
        query.stop()
    assert seen[0] == 1 and seen[-1] == 2
