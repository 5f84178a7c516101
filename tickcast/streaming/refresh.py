"""Keep forecasts fresh as ticks stream in.

Two streaming queries read the tick stream.  On each trigger (hourly for
all tracked symbols, every 30 minutes for priority symbols) the micro-batch
names the symbols that received ticks; only those are refitted, from the
full stored history, and the new forecasts are appended to the forecast log
(latest write wins).  The set of touched symbols is bounded by the symbol
universe, so collecting it is cheap; the refit itself is one Spark job.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickcast.functions.timecols import as_of_col
from tickcast.plans.forecasting import (open_forecast_table, log_rows, forecast_batch,
                                        priority_forecast, rounded_forecasts)
from tickcast.session import new_run_dir
from tickcast.sources.store import ForecastTable
from tickcast.sources.tables import Tables, read_stream


def _touched(batch: DataFrame, markets: DataFrame) -> DataFrame:
    symbols = batch.select("symbol").distinct()
    return markets.join(symbols, "symbol", "left_semi")


def start_refresh(spark: SparkSession, tick_stream: DataFrame,
                  read_history: Callable[[], DataFrame], read_markets: Callable[[], DataFrame],
                  table: ForecastTable, checkpoint: str, work: str,
                  priority_only: bool = False, as_of=None, trigger: dict | None = None):
    """Start a refresh query for all touched tracked symbols, or only priority ones.

    A DataFrame keeps the file list of the moment it was opened, so ticks and
    markets are opened anew by ``read_history`` and ``read_markets`` each time.
    """
    def handle(batch: DataFrame, epoch_id: int):
        history, touched = read_history(), _touched(batch, read_markets())
        if priority_only:
            rows = rounded_forecasts(priority_forecast(spark, history, touched, as_of))
            table.append(log_rows(rows.where(F.col("predicted_price").isNotNull()),
                                   as_of_col(spark, as_of), F.col("symbol")))
        else:
            forecast_batch(spark, history, touched, table, as_of, f"{work}/{uuid.uuid4().hex}")
    default = {"processingTime": "30 minutes" if priority_only else "1 hour"}
    return (tick_stream.writeStream.foreachBatch(handle)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or default)).start())


def forecast_refresh_stream_job(spark, tables_dir, as_of=None,
                                store_dir: str | None = None) -> DataFrame:
    """Run both refresh queries over the ticks available now; returns the forecast table."""
    t = Tables(spark, tables_dir)
    store_dir = store_dir or new_run_dir(spark, "refresh")
    table = open_forecast_table(spark, tables_dir, store_dir)
    for priority in (False, True):
        name = "priority" if priority else "all"
        q = start_refresh(spark, read_stream(spark, tables_dir, "coin_ticks"),
                          lambda: t.coin_ticks, lambda: t.markets, table,
                          f"{store_dir}/checkpoint-{name}",
                          f"{store_dir}/work-{name}", priority, as_of, {"availableNow": True})
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
    return table.read()
