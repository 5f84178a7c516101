"""Streaming jobs: equal to their batch definitions, across micro-batches and restarts."""

import os

import pytest
from pyspark.sql import functions as F
from tests.conftest import sf_dir
from tickcast.streaming import views as SV


@pytest.fixture(scope="module")
def split_tables(spark, tmp_path_factory):
    """The sf0.01 tables with frames and ticks split into many files, in arrival order."""
    root = tmp_path_factory.mktemp("split")
    src = sf_dir("sf0.01")
    for name in ("markets", "coin_ticks", "coin_forecasts"):
        spark.read.parquet(f"{src}/{name}.parquet").write.parquet(str(root / f"{name}.parquet"))
    frames = spark.read.parquet(f"{src}/ticker_frames.parquet")
    # Write frames in received_at order, a few per file, so files arrive in order.
    ordered = frames.orderBy("received_at", "frame_id").collect()
    out = root / "ticker_frames.parquet"
    out.mkdir()
    schema = frames.schema
    for i in range(0, len(ordered), 40):
        part = spark.createDataFrame(ordered[i:i + 40], schema)
        part.coalesce(1).write.parquet(str(out / f"part{i:05d}"))
        for f in os.listdir(out / f"part{i:05d}"):
            if f.endswith(".parquet"):
                os.replace(out / f"part{i:05d}" / f, out / f"batch-{i:05d}.parquet")
    return str(root)


def _keys(df):
    return sorted((r.symbol, r.event_time, str(r.price)) for r in df.collect())


def test_stream_views_do_not_depend_on_batches(spark, tmp_path):
    src = sf_dir("sf0.01")
    root = tmp_path / "ticks"
    ticks = spark.read.parquet(f"{src}/coin_ticks.parquet")
    # Late ticks land in later files: split by ingest order.
    ticks.repartitionByRange(6, "ingest_ts").write.parquet(str(root / "coin_ticks.parquet"))
    spark.read.parquet(f"{src}/markets.parquet").write.parquet(str(root / "markets.parquet"))
    for job, key in ((SV.stream_hourly_volatility_job, ["symbol", "hour"]),
                     (SV.stream_latest_tick_job, ["symbol"]),
                     (SV.stream_minute_series_job, ["symbol", "ds"])):
        whole = job(spark, src).orderBy(*key).collect()
        parts = job(spark, str(root), max_files_per_trigger=1).orderBy(*key).collect()
        assert len(whole) == len(parts)
        for a, b in zip(whole, parts):
            assert a == b or all(
                (x == y) or (isinstance(x, float) and y == pytest.approx(x, rel=1e-12))
                for x, y in zip(a, b))


def test_forecast_refresh_writes_touched_symbols_once(spark, tmp_path):
    from tickcast.config import resolve_as_of
    from tickcast.plans.series_jobs import forecast_eligibility_job, granularity_plan_job
    from tickcast.streaming.refresh import forecast_refresh_stream_job
    d = sf_dir("sf0.01")
    store = str(tmp_path / "refresh")
    table = forecast_refresh_stream_job(spark, d, store_dir=store)
    as_of = F.timestamp_micros(F.lit(resolve_as_of(None)))
    fresh = table.where(F.col("created_at") == as_of)
    planned = {r.symbol for r in granularity_plan_job(spark, d).collect() if r.plan != "insufficient"}
    eligible = {r.symbol for r in forecast_eligibility_job(spark, d).collect() if r.eligible}
    priority = {r.symbol for r in spark.read.parquet(f"{d}/markets.parquet")
                .where("priority AND tracked").collect()}
    # Batch symbols by their plan, plus priority symbols by the single-symbol rule.
    assert {r.symbol for r in fresh.select("symbol").distinct().collect()} == (
        planned | (priority & eligible))
    assert table.groupBy("symbol", "forecast_time").count().where("count > 1").count() == 0
    before = table.count()
    again = forecast_refresh_stream_job(spark, d, store_dir=store)
    assert again.count() == before


def test_update_log_snapshot_keeps_the_view(spark, tmp_path):
    src = sf_dir("sf0.01")
    store = str(tmp_path / "vol")
    view = SV.stream_hourly_volatility_job(spark, src, store)
    key = ["symbol", "hour"]
    before = sorted(view.collect())
    SV.snapshot_update_log(spark, f"{store}/log", key, str(tmp_path / "snap"))
    after = SV.read_update_log(spark, [str(tmp_path / "snap"), f"{store}/log"], key)
    assert sorted(after.collect()) == before
    assert sorted(SV.read_update_log(spark, str(tmp_path / "snap"), key).collect()) == before


def test_market_reports_accept_the_live_latest_tick_view(spark, tmp_path):
    from tickcast.plans import reports as R
    from tickcast.sources.tables import Tables
    src = sf_dir("sf0.01")
    t = Tables(spark, src)
    live = SV.stream_latest_tick_job(spark, src, str(tmp_path / "latest"))
    for report in (R.market_sentiment, R.market_dashboard, R.top_movers):
        assert report(live, t.coin_forecasts).collect() == report(t.coin_ticks, t.coin_forecasts).collect()
