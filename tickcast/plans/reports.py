"""Reporting queries over stored ticks and forecasts.

All windows are relative to the reporting instant ``as_of``; the time
predicates are literals, so they reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickcast.functions.aggs import exact_mean
from tickcast.functions.labels import sentiment, signal
from tickcast.functions.numeric import change_percent, difference
from tickcast.functions.timecols import as_of_col, floor_time, shifted
from tickcast.operators.latest import (forecast_horizon_rank, latest_tick, next_forecast,
                                       price_last_seen)
from tickcast.sources.tables import PRICE, Tables

# Defaults of the single-symbol and watch-list views.
DEFAULT_SYMBOL = "ZORQUSDT"
DEFAULT_WATCHLIST = ("ZORQUSDT", "VELTUSDT", "KOBAUSDT")

TIMELINE_COLUMNS = ["symbol", "time", "actual_price", "predicted_price", "lower_bound",
                    "upper_bound", "data_type"]


def actuals_with_forecasts(ticks: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Ticks and forecasts stacked into one timeline tagged ``actual`` / ``forecast``.

    Nothing is deduplicated or sorted; filters applied later are pushed into
    both branches of the union.
    """
    no_price = F.lit(None).cast(PRICE)
    actual = ticks.select("symbol", F.col("event_time").alias("time"),
                          F.col("price").alias("actual_price"),
                          no_price.alias("predicted_price"), no_price.alias("lower_bound"),
                          no_price.alias("upper_bound"), F.lit("actual").alias("data_type"),
                          F.col("ingest_ts").alias("timestamp"))
    forecast = forecasts.select("symbol", F.col("forecast_time").alias("time"),
                                no_price.alias("actual_price"), "predicted_price",
                                "lower_bound", "upper_bound",
                                F.lit("forecast").alias("data_type"),
                                F.col("created_at").alias("timestamp"))
    return actual.unionByName(forecast)


def symbol_timeline(ticks, forecasts, spark=None, as_of=None, symbol=DEFAULT_SYMBOL,
                    days: float = 7) -> DataFrame:
    """One symbol's actuals and forecasts from ``days`` ago onward, by time."""
    view = actuals_with_forecasts(ticks.where(F.col("symbol") == symbol),
                                  forecasts.where(F.col("symbol") == symbol))
    return (view.where(F.col("time") >= shifted(spark, as_of, days=-days))
            .select(*TIMELINE_COLUMNS).orderBy("time"))


def watchlist_timeline(ticks, forecasts, spark=None, as_of=None,
                       symbols=DEFAULT_WATCHLIST, hours: float = 6) -> DataFrame:
    """Actuals and forecasts of a watch-list over the last ``hours`` onward."""
    symbols = list(symbols)
    view = actuals_with_forecasts(ticks.where(F.col("symbol").isin(symbols)),
                                  forecasts.where(F.col("symbol").isin(symbols)))
    return (view.where(F.col("time") >= shifted(spark, as_of, hours=-hours))
            .select(*TIMELINE_COLUMNS).orderBy("symbol", "time"))


def price_outlook(ticks, forecasts, spark=None, as_of=None, steps: int = 24) -> DataFrame:
    """Each distinct price of the last hour against the next ``steps`` fresh forecasts.

    The forecast side holds at most ``steps`` rows per symbol, so the
    symbol-keyed join emits ``steps`` rows per recent price and no more.
    """
    prices = price_last_seen(ticks, spark, as_of)
    horizon = (forecast_horizon_rank(forecasts, spark, as_of)
               .where(F.col("forecast_rank") <= steps).drop("forecast_rank"))
    return (prices.join(horizon, "symbol", "inner")
            .select("symbol", "latest_time", "latest_price", "forecast_time",
                    "predicted_price", "lower_bound", "upper_bound",
                    change_percent("predicted_price", "latest_price")
                    .alias("predicted_change_percent"))
            .orderBy("symbol", "forecast_time"))


def recent_forecasts(forecasts, spark=None, as_of=None, window_hours: float = 24,
                     limit: int | None = 100) -> DataFrame:
    """The ``limit`` most recently written forecasts of the last ``window_hours``.

    ``limit=None`` returns every row of the window (e.g. the last hour's writes).
    """
    out = (forecasts.where(F.col("created_at") >= shifted(spark, as_of, hours=-window_hours))
           .select("symbol", "forecast_time", "predicted_price", "created_at")
           .orderBy(F.col("created_at").desc(), "symbol", "forecast_time"))
    return out if limit is None else out.limit(limit)


def hourly_stats(ticks: DataFrame) -> DataFrame:
    """Per symbol and UTC hour: count, extremes, mean, sample deviation, range percent."""
    return (ticks.groupBy("symbol", floor_time("event_time", "hour").alias("hour"))
            .agg(F.count("price").alias("tick_count"), F.min("price").alias("min_price"),
                 F.max("price").alias("max_price"), exact_mean("price").alias("avg_price"),
                 F.stddev_samp("price").alias("price_volatility"))
            .withColumn("hourly_volatility_percent",
                        F.try_divide(difference("max_price", "min_price"),
                                     F.col("avg_price")) * F.lit(100.0)))


def hourly_volatility(ticks, spark=None, as_of=None, days: float = 7) -> DataFrame:
    """Hourly statistics over the last ``days``, by symbol then newest hour first."""
    recent = ticks.where(F.col("event_time") >= shifted(spark, as_of, days=-days))
    return hourly_stats(recent).orderBy(F.col("symbol"), F.col("hour").desc())


def _latest_with_next(ticks, forecasts, spark, as_of, how: str) -> DataFrame:
    return latest_tick(ticks).join(next_forecast(forecasts, spark, as_of), "symbol", how)


def market_sentiment(ticks, forecasts, spark=None, as_of=None) -> DataFrame:
    """Latest tick beside the next forecast with a bullish/bearish/neutral label."""
    j = _latest_with_next(ticks, forecasts, spark, as_of, "left")
    return (j.select("symbol", "event_time", F.col("price").alias("current_price"),
                     F.col("price_change_percent").alias("current_change_percent"),
                     F.col("predicted_price").alias("next_hour_forecast"),
                     F.col("lower_bound").alias("forecast_lower"),
                     F.col("upper_bound").alias("forecast_upper"),
                     sentiment("predicted_price", "price").alias("forecast_sentiment"))
            .orderBy("symbol"))


def market_dashboard(ticks, forecasts, spark=None, as_of=None) -> DataFrame:
    """All symbols ranked by predicted change to the next forecast, missing last."""
    j = _latest_with_next(ticks, forecasts, spark, as_of, "left")
    return (j.select("symbol", F.col("price").alias("current_price"),
                     F.col("price_change_percent").alias("current_change"),
                     F.col("predicted_price").alias("next_forecast"), "lower_bound",
                     "upper_bound",
                     sentiment("predicted_price", "price").alias("forecast_sentiment"),
                     change_percent("predicted_price", "price")
                     .alias("predicted_change_percent"))
            .orderBy(F.col("predicted_change_percent").desc_nulls_last(), "symbol"))


def top_movers(ticks, forecasts, spark=None, as_of=None) -> DataFrame:
    """Five-level signal for every symbol that has a next forecast."""
    j = _latest_with_next(ticks, forecasts, spark, as_of, "inner")
    pct = change_percent("predicted_price", "price")
    return (j.select("symbol", F.col("price").alias("current_price"), "predicted_price",
                     F.col("price_change_percent").alias("current_24h_change"),
                     pct.alias("predicted_change_percent"))
            .withColumn("signal", signal("predicted_change_percent"))
            .orderBy(F.col("predicted_change_percent").desc_nulls_last(), "symbol"))


def latest_forecasts(forecasts, symbol=DEFAULT_SYMBOL, limit: int = 24) -> DataFrame:
    """One symbol's ``limit`` stored forecasts with the furthest forecast times."""
    return (forecasts.where(F.col("symbol") == symbol)
            .select("id", "symbol", "forecast_time", "predicted_price", "lower_bound",
                    "upper_bound", "created_at")
            .orderBy(F.col("forecast_time").desc()).limit(limit))


def table_counts(ticks, forecasts) -> DataFrame:
    """Stored tick and forecast counts and the exact number of forecast symbols.

    Both tables are stacked and counted in one aggregation, so the result is
    one row without joining separate aggregates.
    """
    t = ticks.select(F.lit(True).alias("is_tick"), F.lit(None).cast("string").alias("symbol"))
    f = forecasts.select(F.lit(False).alias("is_tick"), "symbol")
    return (t.unionByName(f)
            .agg(F.count_if(F.col("is_tick")).alias("tick_count"),
                 F.count_if(~F.col("is_tick")).alias("forecast_count"),
                 F.count_distinct("symbol").alias("forecast_symbols")))


METRICS = ("actual_price", "predicted_price", "lower_bound", "upper_bound")
GRAINS = ("minute", "hour", "day")


def chart_series(ticks, forecasts, spark=None, as_of=None, metrics=("actual_price",),
                 grain: str = "hour", start=None, end=None,
                 dimensions=("symbol",)) -> DataFrame:
    """Chart data: chosen metrics averaged per time grain and dimensions over ``[start, end)``.

    ``start``/``end`` default to the 24 hours before ``as_of``.  Output columns
    are ``bucket``, the dimensions, then one double per metric.
    """
    metrics, dimensions = list(metrics), list(dimensions)
    if grain not in GRAINS or not metrics or any(m not in METRICS for m in metrics):
        raise ValueError(f"unsupported chart: grain={grain} metrics={metrics}")
    if any(d not in ("symbol", "data_type") for d in dimensions):
        raise ValueError(f"unsupported dimensions: {dimensions}")
    lo = shifted(spark, as_of, hours=-24) if start is None else as_of_col(spark, start)
    hi = as_of_col(spark, as_of) if end is None else as_of_col(spark, end)
    view = actuals_with_forecasts(ticks, forecasts)
    view = view.where((F.col("time") >= lo) & (F.col("time") < hi))
    return (view.groupBy(floor_time("time", grain).alias("bucket"), *dimensions)
            .agg(*[exact_mean(m).alias(m) for m in metrics]))


def chart_prices(ticks, spark=None, as_of=None, hours: float = 24) -> DataFrame:
    """Hourly mean price per symbol over the last ``hours`` (``[as_of - hours, as_of)``)."""
    w = ticks.where((F.col("event_time") >= shifted(spark, as_of, hours=-hours))
                    & (F.col("event_time") < as_of_col(spark, as_of)))
    return (w.groupBy(floor_time("event_time", "hour").alias("hour"), "symbol")
            .agg(exact_mean("price").alias("price")))


def chart_forecast_vs_actual(ticks, forecasts, spark=None, as_of=None,
                             days: float = 7) -> DataFrame:
    """Hourly mean actual and predicted price per symbol and data type, last ``days``."""
    view = actuals_with_forecasts(ticks, forecasts)
    view = view.where((F.col("time") >= shifted(spark, as_of, days=-days))
                      & (F.col("time") < as_of_col(spark, as_of)))
    return (view.groupBy(floor_time("time", "hour").alias("hour"), "symbol", "data_type")
            .agg(exact_mean("actual_price").alias("actual_price"),
                 exact_mean("predicted_price").alias("predicted_price")))


def chart_fresh_bands(forecasts, spark=None, as_of=None, written_hours: float = 2) -> DataFrame:
    """Forecast and band of every row written since ``written_hours`` before ``as_of``.

    Shows what the newest runs say, without rows that older runs left behind.
    """
    return (forecasts.where(F.col("created_at") >= shifted(spark, as_of, hours=-written_hours))
            .select("forecast_time", "symbol", "predicted_price", "lower_bound", "upper_bound"))


def chart_confidence_bands(forecasts, spark=None, as_of=None, hours: float = 24) -> DataFrame:
    """Hourly mean forecast and band per symbol for ``[as_of, as_of + hours)``."""
    w = forecasts.where((F.col("forecast_time") >= as_of_col(spark, as_of))
                        & (F.col("forecast_time") < shifted(spark, as_of, hours=hours)))
    return (w.groupBy(floor_time("forecast_time", "hour").alias("hour"), "symbol")
            .agg(exact_mean("predicted_price").alias("predicted_price"),
                 exact_mean("lower_bound").alias("lower_bound"),
                 exact_mean("upper_bound").alias("upper_bound")))


# Jobs over a folder of stored tables ------------------------------------------------

def actuals_with_forecasts_job(spark, tables_dir, as_of=None):
    t = Tables(spark, tables_dir)
    return actuals_with_forecasts(t.coin_ticks, t.coin_forecasts)


def symbol_timeline_job(spark, tables_dir, as_of=None, symbol=DEFAULT_SYMBOL):
    t = Tables(spark, tables_dir)
    return symbol_timeline(t.coin_ticks, t.coin_forecasts, spark, as_of, symbol)


def watchlist_timeline_job(spark, tables_dir, as_of=None, symbols=DEFAULT_WATCHLIST):
    t = Tables(spark, tables_dir)
    return watchlist_timeline(t.coin_ticks, t.coin_forecasts, spark, as_of, symbols)


def price_outlook_job(spark, tables_dir, as_of=None):
    t = Tables(spark, tables_dir)
    return price_outlook(t.coin_ticks, t.coin_forecasts, spark, as_of)


def recent_forecasts_job(spark, tables_dir, as_of=None):
    return recent_forecasts(Tables(spark, tables_dir).coin_forecasts, spark, as_of)


def hourly_volatility_job(spark, tables_dir, as_of=None):
    return hourly_volatility(Tables(spark, tables_dir).coin_ticks, spark, as_of)


def market_sentiment_job(spark, tables_dir, as_of=None):
    t = Tables(spark, tables_dir)
    return market_sentiment(t.coin_ticks, t.coin_forecasts, spark, as_of)


def market_dashboard_job(spark, tables_dir, as_of=None):
    t = Tables(spark, tables_dir)
    return market_dashboard(t.coin_ticks, t.coin_forecasts, spark, as_of)


def top_movers_job(spark, tables_dir, as_of=None):
    t = Tables(spark, tables_dir)
    return top_movers(t.coin_ticks, t.coin_forecasts, spark, as_of)


def latest_forecasts_job(spark, tables_dir, symbol=DEFAULT_SYMBOL):
    return latest_forecasts(Tables(spark, tables_dir).coin_forecasts, symbol)


def table_counts_job(spark, tables_dir):
    t = Tables(spark, tables_dir)
    return table_counts(t.coin_ticks, t.coin_forecasts)


def chart_series_job(spark, tables_dir, as_of=None, **chart):
    t = Tables(spark, tables_dir)
    return chart_series(t.coin_ticks, t.coin_forecasts, spark, as_of, **chart)


def chart_prices_job(spark, tables_dir, as_of=None):
    return chart_prices(Tables(spark, tables_dir).coin_ticks, spark, as_of)


def chart_forecast_vs_actual_job(spark, tables_dir, as_of=None):
    t = Tables(spark, tables_dir)
    return chart_forecast_vs_actual(t.coin_ticks, t.coin_forecasts, spark, as_of)


def chart_fresh_bands_job(spark, tables_dir, as_of=None):
    return chart_fresh_bands(Tables(spark, tables_dir).coin_forecasts, spark, as_of)


def chart_confidence_bands_job(spark, tables_dir, as_of=None):
    return chart_confidence_bands(Tables(spark, tables_dir).coin_forecasts, spark, as_of)


def latest_tick_job(spark, tables_dir):
    return latest_tick(Tables(spark, tables_dir).coin_ticks)


def next_forecast_job(spark, tables_dir, as_of=None):
    return next_forecast(Tables(spark, tables_dir).coin_forecasts, spark, as_of)


def forecast_horizon_rank_job(spark, tables_dir, as_of=None):
    return forecast_horizon_rank(Tables(spark, tables_dir).coin_forecasts, spark, as_of)


def price_last_seen_job(spark, tables_dir, as_of=None):
    return price_last_seen(Tables(spark, tables_dir).coin_ticks, spark, as_of)
