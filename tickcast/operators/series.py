"""Training series: trailing tick scans and bucketed price means.

Every series is a grouped aggregation on ``(symbol, bucket)``.  Spark
combines partial sums on the map side before the shuffle, so a symbol's
share of raw ticks does not matter; what reaches a reducer is bounded by the
number of buckets in the lookback (720 hours for 30 days, 360 minutes for
6 hours).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickcast import config
from tickcast.functions.aggs import exact_mean, mean_of_sums
from tickcast.functions.timecols import floor_time, round_to_minute, shifted


def tracked_symbols(markets: DataFrame) -> DataFrame:
    """Symbols on the allow-list (``tracked`` true)."""
    return markets.where(F.col("tracked")).select("symbol")


def _trailing(ticks: DataFrame, spark, as_of, days=0, hours=0) -> DataFrame:
    return ticks.where(F.col("event_time") >= shifted(spark, as_of, days=-days, hours=-hours))


def _tracked_ticks(ticks: DataFrame, markets: DataFrame) -> DataFrame:
    # The symbol universe is a small dimension table; the planner broadcasts
    # it when its measured size is under the broadcast threshold.
    return ticks.join(tracked_symbols(markets), "symbol", "left_semi")


def minute_hours(hours) -> int:
    """Minute lookback in hours: missing or 0 means the default of 6."""
    return config.MINUTE_HOURS if not hours else hours


def tick_range_scan(ticks: DataFrame, spark=None, as_of=None,
                    days: float = config.HOURLY_DAYS, symbols=None) -> DataFrame:
    """``(symbol, event_time, price)`` of chosen symbols over a trailing lookback.

    No upper time bound applies.  ``symbols=None`` keeps every symbol.
    """
    out = _trailing(ticks, spark, as_of, days=days)
    if symbols is not None:
        out = out.where(F.col("symbol").isin(list(symbols)))
    return out.select("symbol", "event_time", "price").orderBy("symbol", "event_time")


def hourly_series(ticks: DataFrame, markets: DataFrame, spark=None, as_of=None,
                  days: float = config.HOURLY_DAYS, exclusive_end: bool = False) -> DataFrame:
    """Mean price per UTC hour for tracked symbols over the last ``days``; gaps stay open.

    With ``exclusive_end`` only ticks strictly before ``as_of`` count (a
    training cut-off); otherwise there is no upper bound.
    """
    window = _tracked_ticks(_trailing(ticks, spark, as_of, days=days), markets)
    if exclusive_end:
        window = window.where(F.col("event_time") < shifted(spark, as_of))
    return (window.groupBy("symbol", floor_time("event_time", "hour").alias("ds"))
            .agg(exact_mean("price").alias("y")))


def minute_series(ticks: DataFrame, markets: DataFrame, spark=None, as_of=None,
                  hours=config.MINUTE_HOURS) -> DataFrame:
    """Mean price per floored UTC minute over the last ``hours``; empty minutes absent."""
    window = _tracked_ticks(_trailing(ticks, spark, as_of, hours=minute_hours(hours)), markets)
    return (window.groupBy("symbol", floor_time("event_time", "minute").alias("ds"))
            .agg(exact_mean("price").alias("y")))


def minute_buckets(window: DataFrame) -> DataFrame:
    """Pre-aggregate ticks by floored and by nearest minute at once.

    A tick's floored and rounded minutes differ by at most one, so one pass
    keyed on both yields exact sums for either bucketing.
    """
    return (window.groupBy("symbol", floor_time("event_time", "minute").alias("fmin"),
                           round_to_minute("event_time").alias("rmin"))
            .agg(F.try_sum("price").alias("s"), F.count("price").alias("n")))


def fallback_from_buckets(buckets: DataFrame, min_points: int = config.MIN_POINTS,
                          key: str = "symbol") -> DataFrame:
    """Choose floored minutes, or nearest minutes for keys with too few floored ones."""
    both = F.array(F.struct(F.lit("floor").alias("bucketing"), F.col("fmin").alias("ds")),
                   F.struct(F.lit("nearest").alias("bucketing"), F.col("rmin").alias("ds")))
    means = (buckets.select(key, "s", "n", F.inline(both)).groupBy(key, "bucketing", "ds")
             .agg(mean_of_sums("s", "n").alias("y")))
    floored = F.count_if(F.col("bucketing") == "floor").over(Window.partitionBy(key))
    return (means.withColumn("chosen", F.when(floored >= min_points, "floor").otherwise("nearest"))
            .where(F.col("bucketing") == F.col("chosen")).select(key, "ds", "y", "bucketing"))


def minute_series_fallback(ticks: DataFrame, markets: DataFrame, spark=None, as_of=None,
                           hours=config.MINUTE_HOURS,
                           min_points: int = config.MIN_POINTS) -> DataFrame:
    """Minute series; symbols with under ``min_points`` floored minutes use nearest minutes.

    Ties at exactly 30 s go to the even epoch minute.
    """
    window = _tracked_ticks(_trailing(ticks, spark, as_of, hours=minute_hours(hours)), markets)
    return fallback_from_buckets(minute_buckets(window), min_points)


def _point_counts(series: DataFrame, name: str) -> DataFrame:
    return series.groupBy("symbol").agg(F.count(F.lit(1)).alias(name))


def forecast_eligibility(ticks: DataFrame, markets: DataFrame, spark=None, as_of=None,
                         granularity: str = "hour", days: float = config.HOURLY_DAYS,
                         hours=config.MINUTE_HOURS) -> DataFrame:
    """Per tracked symbol: required and available points and whether it can be forecast.

    The stated requirement (24 hourly or 10 minute points) is relaxed to any
    count of at least 10 in both modes.
    """
    minute = granularity == "minute"
    series = (minute_series_fallback(ticks, markets, spark, as_of, hours) if minute
              else hourly_series(ticks, markets, spark, as_of, days))
    required = config.REQUIRED_MINUTE_POINTS if minute else config.REQUIRED_HOURLY_POINTS
    counts = _point_counts(series, "available_points")
    return (tracked_symbols(markets).join(counts, "symbol", "left")
            .select("symbol", F.lit(required).cast("int").alias("required_points"),
                    F.coalesce("available_points", F.lit(0)).cast("bigint")
                    .alias("available_points"))
            .withColumn("eligible", F.col("available_points") >= config.MIN_POINTS))


def granularity_plan(ticks: DataFrame, markets: DataFrame, spark=None, as_of=None,
                     hourly: DataFrame | None = None,
                     minute: DataFrame | None = None) -> DataFrame:
    """Batch forecast mode per tracked symbol.

    ``hour`` with 24 steps when the 30-day hourly series has 24+ points,
    else ``minute`` with 60 steps when the 1-hour minute series (with the
    nearest-minute fallback) has 10+ points, else ``insufficient``.
    """
    hourly = hourly if hourly is not None else hourly_series(ticks, markets, spark, as_of)
    minute = minute if minute is not None else minute_series_fallback(
        ticks, markets, spark, as_of, hours=config.BATCH_MINUTE_HOURS)
    h = F.coalesce("hourly_points", F.lit(0))
    m = F.coalesce("minute_points", F.lit(0))
    plan = (F.when(h >= config.REQUIRED_HOURLY_POINTS, "hour")
            .when(m >= config.REQUIRED_MINUTE_POINTS, "minute").otherwise("insufficient"))
    periods = (F.when(plan == "hour", config.HOURLY_PERIODS)
               .when(plan == "minute", config.BATCH_MINUTE_PERIODS))
    return (tracked_symbols(markets)
            .join(_point_counts(hourly, "hourly_points"), "symbol", "left")
            .join(_point_counts(minute, "minute_points"), "symbol", "left")
            .select("symbol", h.cast("bigint").alias("hourly_points"),
                    m.cast("bigint").alias("minute_points"), plan.alias("plan"),
                    periods.cast("int").alias("periods")))


def planned_series(ticks: DataFrame, markets: DataFrame, spark=None, as_of=None,
                   hourly: DataFrame | None = None,
                   minute: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The plan and, for planned symbols, the series it chose.

    Returns ``(plan, series)`` where ``series`` has ``symbol, ds, y, plan, periods``.
    Already computed hourly (30-day) and minute (1-hour, with fallback)
    series can be passed in so that both outputs derive from one computation.
    """
    if hourly is None:
        hourly = hourly_series(ticks, markets, spark, as_of)
    if minute is None:
        minute = minute_series_fallback(ticks, markets, spark, as_of,
                                        hours=config.BATCH_MINUTE_HOURS)
    plan = granularity_plan(ticks, markets, spark, as_of, hourly, minute)
    chosen = plan.where(F.col("plan") != "insufficient").select("symbol", "plan", "periods")
    series = (hourly.withColumn("plan", F.lit("hour"))
              .unionByName(minute.drop("bucketing").withColumn("plan", F.lit("minute")))
              .join(chosen, ["symbol", "plan"], "inner"))
    return plan, series


def future_grid(series: DataFrame) -> DataFrame:
    """``periods`` steps after each symbol's last series bucket: ``symbol, step, ds``.

    ``series`` carries ``symbol, ds, plan, periods``; steps are hours for plan
    ``hour`` and minutes for plan ``minute``.  The grid is regular even when
    the series has gaps, and never includes history.
    """
    last = series.groupBy("symbol", "plan", "periods").agg(F.max("ds").alias("last_ds"))
    unit = F.when(F.col("plan") == "minute", F.lit(60_000_000)).otherwise(F.lit(3_600_000_000))
    return (last.select("symbol", "last_ds", unit.alias("unit"),
                        F.explode(F.sequence(F.lit(1), F.col("periods"))).alias("step"))
            .select("symbol", F.col("step").cast("int").alias("step"),
                    F.timestamp_micros(F.unix_micros("last_ds") + F.col("step") * F.col("unit"))
                    .alias("ds")))
