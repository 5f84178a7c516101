"""Jobs that expose the training-series building blocks over stored tables."""

from __future__ import annotations

from tickcast import config
from tickcast.operators import series as S
from tickcast.sources.tables import Tables


def tick_range_scan_job(spark, tables_dir, as_of=None, days=config.HOURLY_DAYS, symbols=None):
    return S.tick_range_scan(Tables(spark, tables_dir).coin_ticks, spark, as_of, days, symbols)


def hourly_series_job(spark, tables_dir, as_of=None, days=config.HOURLY_DAYS):
    t = Tables(spark, tables_dir)
    return S.hourly_series(t.coin_ticks, t.markets, spark, as_of, days)


def minute_series_job(spark, tables_dir, as_of=None, hours=config.MINUTE_HOURS):
    t = Tables(spark, tables_dir)
    return S.minute_series(t.coin_ticks, t.markets, spark, as_of, hours)


def minute_series_fallback_job(spark, tables_dir, as_of=None, hours=config.MINUTE_HOURS):
    t = Tables(spark, tables_dir)
    return S.minute_series_fallback(t.coin_ticks, t.markets, spark, as_of, hours)


def forecast_eligibility_job(spark, tables_dir, as_of=None, granularity="hour",
                             days=config.HOURLY_DAYS, hours=config.MINUTE_HOURS):
    t = Tables(spark, tables_dir)
    return S.forecast_eligibility(t.coin_ticks, t.markets, spark, as_of, granularity,
                                  days, hours)


def granularity_plan_job(spark, tables_dir, as_of=None):
    t = Tables(spark, tables_dir)
    return S.granularity_plan(t.coin_ticks, t.markets, spark, as_of)


def future_grid_job(spark, tables_dir, as_of=None):
    t = Tables(spark, tables_dir)
    _, series = S.planned_series(t.coin_ticks, t.markets, spark, as_of)
    return S.future_grid(series)
