"""Band join of forecasts to ticks within a time tolerance.

Joining on ``symbol`` alone and filtering ``|f - t| < T`` would compare every
forecast with every tick of its symbol.  Instead each tick goes to exactly
one time bucket of width ``2T`` and each forecast is sent to the one or two
buckets that its band ``(f - T, f + T)`` overlaps.  The join key becomes
``(symbol, bucket)``, which also spreads a hot symbol over many tasks, and
the exact strict test runs on microseconds afterwards.  Each pair is found
once because a tick has one bucket and a forecast's buckets are distinct.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tolerance_join(forecasts: DataFrame, ticks: DataFrame, tolerance_s: float,
                   forecast_cols=("predicted_price", "lower_bound", "upper_bound"),
                   tick_cols=("price",)) -> DataFrame:
    """Pair every forecast with every tick of its symbol strictly within ``tolerance_s``.

    Returns ``symbol, forecast_time, event_time`` plus the requested columns.
    """
    tol = int(round(tolerance_s * 1_000_000))
    width = 2 * tol
    f_us = F.unix_micros("forecast_time")
    f = forecasts.select(
        "symbol", "forecast_time", *forecast_cols,
        F.explode(F.array_distinct(F.array(
            F.floor((f_us - F.lit(tol)) / F.lit(width)),
            F.floor((f_us + F.lit(tol)) / F.lit(width))))).alias("bucket"))
    t = ticks.select("symbol", "event_time", *tick_cols,
                     F.floor(F.unix_micros("event_time") / F.lit(width)).alias("bucket"))
    gap = F.abs(F.unix_micros(f["forecast_time"]) - F.unix_micros(t["event_time"]))
    return (f.join(t, ["symbol", "bucket"], "inner")
            .where(gap < F.lit(tol))
            .drop("bucket"))
