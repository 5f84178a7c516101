"""Alerts on streaming prices that leave their forecast's band.

Every forecast owns the instants that lie nearer to it than to any other forecast
of its symbol, so each tick meets at most one. The stream keeps one row of state
per breached forecast, which any later tick updates however late it comes, and
each micro-batch appends the rows that it changed to a log. A row is an alert if
its first breach arrived in that very micro-batch: batch times come from the
query's checkpoint, so a batch that runs again after a stop raises the same alerts
in the same place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickcast import config
from tickcast.functions.timecols import MICROS
from tickcast.session import materialize, new_run_dir
from tickcast.sources.store import new_batch_id
from tickcast.sources.tables import Tables, read_stream
from tickcast.streaming.views import read_update_log

KEY = ["symbol", "forecast_time"]
ALERT_COLUMNS = KEY + ["first_breach_at", "last_breach_at", "above_count", "below_count",
                       "lowest_price", "highest_price"]


def forecast_spans(forecasts: DataFrame, tolerance_s: float = config.ACCURACY_TOLERANCE_S
                   ) -> DataFrame:
    """The instants that each forecast is the nearest to, strictly within the tolerance.

    Adds ``first_us`` and ``last_us``, both included; halfway between two
    forecasts, the earlier one is nearest. Neighbours are looked up within days,
    with the forecasts just outside a day sent along, so that a symbol's forecasts
    spread over many tasks. Of rows that share a key, the last written counts.
    """
    reach, day = int(tolerance_s * 1e6), MICROS["day"]
    last_written = F.max(F.struct("created_at", "id", "lower_bound", "upper_bound"))
    timed = (forecasts.groupBy(*KEY).agg(last_written.alias("row"))
             .select(*KEY, "row.lower_bound", "row.upper_bound",
                     F.unix_micros("forecast_time").alias("at")))
    days = F.array_distinct(F.array(*[F.floor((F.col("at") + shift) / day)
                                      for shift in (0, -2 * reach, 2 * reach)]))
    in_day = Window.partitionBy("symbol", "day").orderBy("at")
    first = F.floor((F.lag("at").over(in_day) + F.col("at")) / 2) + 1
    last = F.floor((F.lead("at").over(in_day) + F.col("at")) / 2)
    return (timed.withColumn("day", F.explode(days))
            .withColumns({"first_us": F.greatest(first, F.col("at") - reach + 1),
                          "last_us": F.least(last, F.col("at") + reach - 1)})
            .where(F.col("day") == F.floor(F.col("at") / day))
            .select(*KEY, "lower_bound", "upper_bound", "first_us", "last_us"))


def breaches(ticks: DataFrame, spans: DataFrame) -> DataFrame:
    """Ticks outside the band of their nearest forecast; a null bound cannot be breached."""
    width = MICROS["hour"]
    at = F.unix_micros("event_time")
    covered = spans.withColumn("bucket", F.explode(F.sequence(
        F.floor(F.col("first_us") / width), F.floor(F.col("last_us") / width))))
    above = F.coalesce(F.col("price") > F.col("upper_bound"), F.lit(False))
    below = F.coalesce(F.col("price") < F.col("lower_bound"), F.lit(False))
    return (ticks.select("symbol", "event_time", "price", F.floor(at / width).alias("bucket"))
            .join(covered, ["symbol", "bucket"]).where(at.between(F.col("first_us"),
                                                                  F.col("last_us")))
            .select(*KEY, "event_time", "price", above.alias("above"), below.alias("below"))
            .where("above OR below"))


def breached_forecasts(found: DataFrame) -> DataFrame:
    """One row per breached forecast: when, how often on each side and how far."""
    return found.groupBy(*KEY).agg(
        F.min("event_time").alias("first_breach_at"), F.max("event_time").alias("last_breach_at"),
        F.count_if("above").alias("above_count"), F.count_if("below").alias("below_count"),
        F.min("price").alias("lowest_price"), F.max("price").alias("highest_price"),
        F.min("arrived_at").alias("raised_at"), F.max("arrived_at").alias("updated_at"))


def start_price_alerts(ticks: DataFrame, spans: DataFrame, log_dir: str, checkpoint: str,
                       trigger: dict | None = None):
    """Start watching a stream of ticks; returns the query.

    Each micro-batch writes a folder of its own, which a replay replaces.
    """
    def handle(batch: DataFrame, epoch_id: int):
        batch.write.mode("overwrite").parquet(f"{log_dir}/epoch={epoch_id}")

    state = breached_forecasts(breaches(ticks, spans).withColumn("arrived_at",
                                                                 F.current_timestamp()))
    return (state.writeStream.outputMode("update").foreachBatch(handle)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "10 seconds"})).start())


def raised_alerts(spark: SparkSession, log_dir: str) -> DataFrame:
    """Every alert once, as it was when raised, with its micro-batch ``epoch``."""
    return spark.read.parquet(log_dir).where("raised_at = updated_at")


def price_alert_stream_job(spark: SparkSession, tables_dir: str, store_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Judge all stored ticks as a stream; returns the present state of every alert.

    Running it again with the same ``store_dir`` goes on with the ticks added since.
    """
    store_dir = store_dir or new_run_dir(spark, "price-alerts")
    spans = materialize(forecast_spans(Tables(spark, tables_dir).coin_forecasts),
                        f"{store_dir}/spans/{new_batch_id()}")
    query = start_price_alerts(read_stream(spark, tables_dir, "coin_ticks", max_files_per_trigger),
                               spans, f"{store_dir}/log", f"{store_dir}/checkpoint",
                               {"availableNow": True})
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_update_log(spark, f"{store_dir}/log", KEY).select(*ALERT_COLUMNS)
