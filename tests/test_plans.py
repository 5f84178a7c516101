"""Physical plans: filters reach the scan, joins use their keys, Python stays in the fit."""

import re

from tests.conftest import sf_dir
from tickcast.plans import accuracy as A
from tickcast.plans import forecasting as FC
from tickcast.plans import reports as R
from tickcast.plans import sql_api


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scans(df):
    """The formatted-explain block of each Parquet scan."""
    sc = df.sparkSession.sparkContext
    text = sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    return re.findall(r"\(\d+\) Scan parquet.*?\n\n", text, re.S)


def test_time_window_is_pushed_and_columns_pruned(spark):
    df = R.hourly_volatility_job(spark, sf_dir("sf0.01"))
    (scan,) = scans(df)
    assert "GreaterThanOrEqual(event_time" in scan
    assert "ReadSchema: struct<symbol:string,event_time:timestamp,price:decimal(38,8)>" in scan


def test_band_join_uses_the_bucket_key(spark):
    p = plan(A.tolerance_join_job(spark, sf_dir("sf0.01")))
    join = re.search(r"(BroadcastHashJoin|SortMergeJoin|ShuffledHashJoin) \[([^\]]*)\]", p)
    assert join and "bucket" in join.group(2) and "symbol" in join.group(2)


def test_only_the_fit_runs_python(spark):
    p = plan(FC.model_predict_job(spark, sf_dir("sf0.01")))
    assert "FlatMapGroupsInPandas" in p
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_newest_row_lookups_aggregate_partially(spark):
    p = plan(R.latest_tick_job(spark, sf_dir("sf0.01")))
    assert "Window" not in p
    assert p.count("HashAggregate") + p.count("SortAggregate") + p.count("ObjectHashAggregate") >= 2


def test_sql_symbol_filter_reaches_every_tick_scan(spark):
    df = sql_api.sql_forecast_job(spark, sf_dir("sf0.01"))
    tick_scans = [s for s in scans(df) if "coin_ticks" in s]
    assert tick_scans and all("EqualTo(symbol,ZORQUSDT)" in s for s in tick_scans)
