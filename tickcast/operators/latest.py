"""First or last row per key, and forecast horizons.

The newest tick and the next forecast per symbol are computed as
aggregations of a struct whose first field is the ordering time, not as
``row_number`` windows: an aggregate combines partially on the map side,
so a symbol holding a large share of all ticks never lands whole in one
task.  Both keys are unique, so the struct ordering has no ties.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickcast.functions.timecols import as_of_col, shifted


def latest_tick(ticks: DataFrame) -> DataFrame:
    """Newest stored tick of every symbol, however old."""
    best = F.max(F.struct("event_time", "price", "price_change_percent")).alias("t")
    return (ticks.groupBy("symbol").agg(best)
            .select("symbol", "t.event_time", "t.price", "t.price_change_percent"))


def next_forecast(forecasts: DataFrame, spark=None, as_of=None) -> DataFrame:
    """Earliest stored forecast per symbol at or after ``as_of``."""
    first = F.min(F.struct("forecast_time", "predicted_price", "lower_bound",
                           "upper_bound")).alias("f")
    return (forecasts.where(F.col("forecast_time") >= as_of_col(spark, as_of))
            .groupBy("symbol").agg(first)
            .select("symbol", "f.forecast_time", "f.predicted_price", "f.lower_bound",
                    "f.upper_bound"))


def forecast_horizon_rank(forecasts: DataFrame, spark=None, as_of=None,
                          fresh_hours: float = 2) -> DataFrame:
    """Number each symbol's fresh future forecasts in time order.

    Fresh means created at most ``fresh_hours`` before ``as_of``; future means
    strictly after ``as_of``.  The filters bound each symbol's group to one
    forecast horizon, so the per-symbol window stays small.
    """
    kept = forecasts.where(
        (F.col("created_at") >= shifted(spark, as_of, hours=-fresh_hours))
        & (F.col("forecast_time") > as_of_col(spark, as_of)))
    w = Window.partitionBy("symbol").orderBy("forecast_time")
    return kept.select("symbol", "forecast_time", "predicted_price", "lower_bound",
                       "upper_bound", F.row_number().over(w).alias("forecast_rank"))


def price_last_seen(ticks: DataFrame, spark=None, as_of=None,
                    lookback_hours: float = 1) -> DataFrame:
    """Last time each distinct price of the trailing window was seen, per symbol."""
    recent = ticks.where(F.col("event_time") >= shifted(spark, as_of, hours=-lookback_hours))
    return (recent.groupBy("symbol", "price").agg(F.max("event_time").alias("latest_time"))
            .select("symbol", "latest_time", F.col("price").alias("latest_price")))
