"""Health of the stored tables: fresh ticks, likely prices and refreshed forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickcast.functions.numeric import difference, exact_diff
from tickcast.functions.timecols import as_of_col, floor_time, micros_between, shifted
from tickcast.operators.series import tracked_symbols
from tickcast.operators.surroundings import with_neighbours
from tickcast.sources.tables import Tables

STALE_HOURS = 24


def longest_gaps(ticks: DataFrame) -> DataFrame:
    """Longest time between adjacent ticks of each symbol, and when it began.

    Gaps inside an hour are found hour by hour, so that a busy symbol spreads over
    many tasks; those between hours need only each hour's first and last tick. Of
    equal gaps the earliest counts. Symbols with one tick have none.
    """
    def longest(at: str, previous) -> F.Column:
        gap = micros_between(at, previous)
        return F.min(F.when(previous.isNotNull(),
                            F.struct((-gap).alias("minus"), previous.alias("since"))))

    in_hour = Window.partitionBy("symbol", "hour").orderBy("event_time")
    hours = (ticks.select("symbol", "event_time", floor_time("event_time", "hour").alias("hour"))
             .withColumn("previous", F.lag("event_time").over(in_hour))
             .groupBy("symbol", "hour")
             .agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"),
                  longest("event_time", F.col("previous")).alias("inside")))
    by_hour = Window.partitionBy("symbol").orderBy("hour")
    return (hours.withColumn("previous", F.lag("last").over(by_hour)).groupBy("symbol")
            .agg(F.min("inside").alias("inside"),
                 longest("first", F.col("previous")).alias("between"))
            .withColumn("gap", F.least("inside", "between"))
            .select("symbol", (-F.col("gap.minus") / 1e6).alias("longest_gap_seconds"),
                    F.col("gap.since").alias("gap_started_at")))


def tick_feed_health(ticks: DataFrame, markets: DataFrame, spark=None, as_of=None) -> DataFrame:
    """Per tracked symbol: its newest tick's age, storage delays and longest silence."""
    tracked = tracked_symbols(markets)
    ticks = ticks.join(tracked, "symbol", "left_semi")
    delay = micros_between("ingest_ts", "event_time") / 1e6
    # Percentiles come from mergeable sketches, with an error of 0.01 % of the ranks.
    found = ticks.groupBy("symbol").agg(
        F.count("*").alias("tick_count"), F.max("event_time").alias("last_tick_at"),
        F.percentile_approx(delay, [0.5, 0.95], 10_000).alias("delays"))
    return (tracked.join(found, "symbol", "left").join(longest_gaps(ticks), "symbol", "left")
            .select("symbol", F.coalesce("tick_count", F.lit(0)).cast("long").alias("tick_count"),
                    "last_tick_at",
                    (micros_between(as_of_col(spark, as_of), "last_tick_at") / 1e6)
                    .alias("age_seconds"),
                    F.get("delays", 0).alias("median_delay_seconds"),
                    F.get("delays", 1).alias("p95_delay_seconds"),
                    "longest_gap_seconds", "gap_started_at"))


def forecast_table_health(forecasts: DataFrame, runs: DataFrame, markets: DataFrame, spark=None,
                          as_of=None) -> DataFrame:
    """Per symbol: forecast keys by the kind of run that wrote them, and keys left stale.

    Runs count whether or not they are merged into ``forecasts`` already; rows
    that the merge rejects do not.
    """
    finite = F.abs("yhat") < float("inf")  # false for NaN, which Spark orders last
    writes = (runs.where(finite)
              .select("symbol", F.col("ds").alias("forecast_time"), "created_at", "granularity")
              .unionByName(forecasts.select("symbol", "forecast_time", "created_at",
                                            F.lit(None).cast("string").alias("granularity"))))
    keys = writes.groupBy("symbol", "forecast_time").agg(
        F.max("created_at").alias("written_at"),
        *[F.coalesce(F.bool_or(F.col("granularity") == kind), F.lit(False)).alias(kind)
          for kind in ("hour", "minute")])
    fresh = F.coalesce(F.col("written_at") >= shifted(spark, as_of, hours=-STALE_HOURS),
                       F.lit(False))
    counts = keys.groupBy("symbol").agg(
        F.count("*").alias("forecast_keys"), F.count_if("hour").alias("hour_keys"),
        F.count_if("minute").alias("minute_keys"), F.count_if(~fresh).alias("stale_keys"),
        F.max("written_at").alias("last_written_at"))
    numbers = ["forecast_keys", "hour_keys", "minute_keys", "stale_keys"]
    return (counts.join(tracked_symbols(markets).distinct(), "symbol", "full")
            .select("symbol", *[F.coalesce(n, F.lit(0)).alias(n) for n in numbers],
                    "last_written_at"))


NEIGHBOURS_EACH_SIDE, LEAST_NEIGHBOURS = 5, 3


def price_outliers(ticks: DataFrame) -> DataFrame:
    """Ticks priced below half or above double what is usual around them.

    Usual is the median of the five prices before and the five after, the smaller of the
    two in the middle; ticks with fewer than three such neighbours are not judged.
    """
    count = F.size("neighbours")
    usual = F.sort_array("neighbours")[F.floor((count - 1) / 2).cast("int")]
    judged = (with_neighbours(ticks, NEIGHBOURS_EACH_SIDE).where(count >= LEAST_NEIGHBOURS)
              .select("symbol", "event_time", "price", usual.alias("usual_price")))

    def over_double(price, other):
        exact = exact_diff(price, other) > F.col(other)
        return F.coalesce(exact, difference(price, other) > F.col(other).cast("double"))

    return judged.where((F.col("usual_price") > 0) & (
        over_double("price", "usual_price") | over_double("usual_price", "price")))


def price_outliers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_outliers(Tables(spark, tables_dir).coin_ticks)


def tick_feed_health_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return tick_feed_health(t.coin_ticks, t.markets, spark, as_of)


def forecast_table_health_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return forecast_table_health(t.coin_forecasts, t.forecast_runs, t.markets, spark, as_of)
