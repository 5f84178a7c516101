"""Per-minute rollup of ticks, and the training and chart series that follow from it.

A row sums up one symbol's ticks of one UTC minute. Sums, counts and extremes of
two rollups of different ticks merge into that of all of them, so new ticks can be
added at any time. ``next_count`` and ``next_sum`` set apart the ticks whose nearest
minute is the following one; with them, series by nearest minute are exact too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickcast import config
from tickcast.functions.aggs import mean_of_sums
from tickcast.functions.numeric import exact_diff
from tickcast.functions.timecols import as_of_col, floor_time, round_to_minute, shifted
from tickcast.operators import series as S

KEY = ["symbol", "ds"]
ROLLUP_COLUMNS = KEY + ["tick_count", "price_sum", "min_price", "max_price", "next_count",
                        "next_sum"]


def minute_rollup(ticks: DataFrame) -> DataFrame:
    """The rollup of some ticks."""
    minute = floor_time("event_time", "minute")
    next_price = F.when(round_to_minute("event_time") > minute, F.col("price"))
    return (ticks.where("price IS NOT NULL").groupBy("symbol", minute.alias("ds")).agg(
        F.count("*").alias("tick_count"), F.try_sum("price").alias("price_sum"),
        F.min("price").alias("min_price"), F.max("price").alias("max_price"),
        F.count(next_price).alias("next_count"),
        F.coalesce(F.try_sum(next_price), F.lit(0).cast("decimal(38,8)")).alias("next_sum")))


def merge_rollups(parts: DataFrame) -> DataFrame:
    """One row per symbol and minute from the rollups of different ticks."""
    return parts.groupBy(*KEY).agg(
        *[F.try_sum(c).alias(c) for c in ("tick_count", "price_sum")],
        F.min("min_price").alias("min_price"), F.max("max_price").alias("max_price"),
        *[F.try_sum(c).alias(c) for c in ("next_count", "next_sum")])


def hour_sums(rollup: DataFrame) -> DataFrame:
    """Exact price sum ``s`` and count ``n`` per symbol and hour ``ds``."""
    return (rollup.groupBy("symbol", floor_time("ds", "hour").alias("ds"))
            .agg(F.try_sum("price_sum").alias("s"), F.sum("tick_count").alias("n")))


def minute_sums(rollup: DataFrame) -> DataFrame:
    """Exact sums by floored and nearest minute, as ``series.minute_buckets`` makes them."""
    here = F.struct(F.col("ds").alias("rmin"), exact_diff("price_sum", "next_sum").alias("s"),
                    (F.col("tick_count") - F.col("next_count")).alias("n"))
    after = F.struct(F.timestamp_micros(F.unix_micros("ds") + 60_000_000).alias("rmin"),
                     F.col("next_sum").alias("s"), F.col("next_count").alias("n"))
    return (rollup.select("symbol", F.col("ds").alias("fmin"), F.inline(F.array(here, after)))
            .where("n > 0"))


def _recent(rollup: DataFrame, markets: DataFrame, spark, as_of, **back) -> DataFrame:
    """Minutes of tracked symbols from ``as_of`` less a lookback onward (whole minutes)."""
    return (rollup.where(F.col("ds") >= shifted(spark, as_of, **back))
            .join(S.tracked_symbols(markets), "symbol", "left_semi"))


def hourly_series(rollup: DataFrame, markets: DataFrame, spark=None, as_of=None,
                  days: float = config.HOURLY_DAYS) -> DataFrame:
    """``series.hourly_series`` without reading ticks."""
    recent = _recent(rollup, markets, spark, as_of, days=-days)
    return (recent.groupBy("symbol", floor_time("ds", "hour").alias("ds"))
            .agg(mean_of_sums("price_sum", "tick_count").alias("y")))


def minute_series(rollup: DataFrame, markets: DataFrame, spark=None, as_of=None,
                  hours=config.MINUTE_HOURS) -> DataFrame:
    """``series.minute_series`` without reading ticks."""
    recent = _recent(rollup, markets, spark, as_of, hours=-S.minute_hours(hours))
    return recent.select(*KEY, (F.col("price_sum").cast("double") / F.col("tick_count")).alias("y"))


def minute_series_fallback(rollup: DataFrame, markets: DataFrame, spark=None, as_of=None,
                           hours=config.MINUTE_HOURS,
                           min_points: int = config.MIN_POINTS) -> DataFrame:
    """``series.minute_series_fallback`` without reading ticks."""
    recent = _recent(rollup, markets, spark, as_of, hours=-S.minute_hours(hours))
    return S.fallback_from_buckets(minute_sums(recent), min_points)


def chart_prices(rollup: DataFrame, spark=None, as_of=None, hours: float = 24) -> DataFrame:
    """``reports.chart_prices`` without reading ticks."""
    recent = rollup.where((F.col("ds") >= shifted(spark, as_of, hours=-hours))
                          & (F.col("ds") < as_of_col(spark, as_of)))
    return (recent.groupBy(floor_time("ds", "hour").alias("hour"), "symbol")
            .agg(mean_of_sums("price_sum", "tick_count").alias("price")))
