"""Live views maintained from the tick stream.

Each view is an ordinary streaming aggregation in ``update`` mode.  Every
micro-batch appends the rows whose state changed, stamped with the batch
number, to an update log; the view is the newest row per key.  Late ticks
update their bucket because there is no watermark: state grows with the
number of (symbol, bucket) pairs, not with the number of ticks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickcast.functions.aggs import exact_mean
from tickcast.functions.timecols import floor_time
from tickcast.plans.reports import hourly_stats
from tickcast.session import new_run_dir
from tickcast.sources.tables import Tables, read_stream


def latest_tick_state(ticks: DataFrame) -> DataFrame:
    """Newest tick per symbol; an older late tick never replaces a newer one."""
    best = F.max(F.struct("event_time", "price", "price_change_percent")).alias("t")
    return (ticks.groupBy("symbol").agg(best)
            .select("symbol", "t.event_time", "t.price", "t.price_change_percent"))


def minute_bar_state(ticks: DataFrame, markets: DataFrame) -> DataFrame:
    """Per tracked symbol and floored UTC minute: count, mean, extremes."""
    tracked = markets.where(F.col("tracked")).select("symbol")
    return (ticks.join(tracked, "symbol", "left_semi")
            .groupBy("symbol", floor_time("event_time", "minute").alias("ds"))
            .agg(F.count("price").alias("tick_count"), exact_mean("price").alias("y"),
                 F.min("price").alias("min_price"), F.max("price").alias("max_price")))


def start_update_log(state: DataFrame, log_dir: str, checkpoint: str, trigger: dict):
    """Run a streaming aggregation, appending each batch's changed rows to ``log_dir``."""
    def handle(batch: DataFrame, epoch_id: int):
        batch.withColumn("epoch", F.lit(epoch_id).cast("bigint")).write.mode("append") \
            .parquet(log_dir)
    return (state.writeStream.outputMode("update").foreachBatch(handle)
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())


def _newest(log: DataFrame, key: list[str], keep_epoch: bool) -> DataFrame:
    values = [c for c in log.columns if c not in key + ["epoch"]]
    newest = F.max_by(F.struct(*values, "epoch"), F.col("epoch")).alias("v")
    out = [F.col(f"v.{c}") for c in values] + ([F.col("v.epoch")] if keep_epoch else [])
    return log.groupBy(*key).agg(newest).select(*key, *out)


def read_update_log(spark: SparkSession, log_dirs, key: list[str]) -> DataFrame:
    """The view: per key, the row of the newest batch (replayed batches repeat identical rows).

    ``log_dirs`` is one folder or a list, e.g. a snapshot plus the log that
    continued after it.
    """
    dirs = [log_dirs] if isinstance(log_dirs, str) else list(log_dirs)
    return _newest(spark.read.parquet(*dirs), key, keep_epoch=False)


def snapshot_update_log(spark: SparkSession, log_dirs, key: list[str], target_dir: str) -> None:
    """Write the newest row per key, with its batch number, as a compact snapshot.

    Reading ``[target_dir, <log folder>]`` afterwards gives the same view
    while scanning one row per key plus the batches appended since.
    """
    dirs = [log_dirs] if isinstance(log_dirs, str) else list(log_dirs)
    (_newest(spark.read.parquet(*dirs), key, keep_epoch=True)
     .write.mode("errorifexists").parquet(target_dir))


def _maintain(spark, state, key, store_dir, kind):
    store_dir = store_dir or new_run_dir(spark, kind)
    q = start_update_log(state, f"{store_dir}/log", f"{store_dir}/checkpoint",
                         {"availableNow": True})
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return read_update_log(spark, f"{store_dir}/log", key)


def stream_latest_tick_job(spark, tables_dir, store_dir: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    ticks = read_stream(spark, tables_dir, "coin_ticks", max_files_per_trigger)
    return _maintain(spark, latest_tick_state(ticks), ["symbol"], store_dir, "latest-tick")


def stream_hourly_volatility_job(spark, tables_dir, store_dir: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    ticks = read_stream(spark, tables_dir, "coin_ticks", max_files_per_trigger)
    return _maintain(spark, hourly_stats(ticks), ["symbol", "hour"], store_dir,
                     "hourly-volatility")


def stream_minute_series_job(spark, tables_dir, store_dir: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    ticks = read_stream(spark, tables_dir, "coin_ticks", max_files_per_trigger)
    state = minute_bar_state(ticks, Tables(spark, tables_dir).markets)
    return _maintain(spark, state, ["symbol", "ds"], store_dir, "minute-bars")
