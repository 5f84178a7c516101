"""Keyed-table jobs: conformance checks, forecast upserts and response documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickcast import config
from tickcast.functions.numeric import to_price
from tickcast.functions.timecols import iso_text
from tickcast.session import new_run_dir
from tickcast.sources.store import ForecastTable, latest_wins, new_batch_id, new_ids
from tickcast.sources.tables import Tables, table_path


def tick_table_conform(ticks: DataFrame) -> DataFrame:
    """Stored ticks that break a column rule or share their key; one row each.

    Rules: symbol present, non-empty and at most 16 characters; event_time and
    price present; ``(symbol, event_time)`` held by one row only.
    """
    dup = F.count(F.lit(1)).over(Window.partitionBy("symbol", "event_time")) > 1
    sym = F.col("symbol")
    reason = (F.when(sym.isNull(), "symbol is null")
              .when(F.length(sym) == 0, "symbol is empty")
              .when(F.length(sym) > config.SYMBOL_MAX_LENGTH, "symbol longer than 16 characters")
              .when(F.col("event_time").isNull(), "event_time is null")
              .when(F.col("price").isNull(), "price is null")
              .when(dup, "duplicate (symbol, event_time)"))
    return (ticks.select("symbol", "event_time", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def conform_runs(runs: DataFrame) -> DataFrame:
    """Model output conformed to the forecast table's types, with a ``valid`` flag.

    Identical repeated rows count once.  Prices are rounded to 8 places; NaN
    or infinite values become null.  A row is valid with a point forecast and a
    symbol of 1 to 16 characters.
    """
    sym = F.col("symbol")
    valid = (F.col("predicted_price").isNotNull() & sym.isNotNull() & (F.length(sym) > 0)
             & (F.length(sym) <= config.SYMBOL_MAX_LENGTH))
    return (runs.distinct()
            .select("run_id", "symbol", F.col("ds").alias("forecast_time"),
                    to_price("yhat").alias("predicted_price"),
                    to_price("yhat_lower").alias("lower_bound"),
                    to_price("yhat_upper").alias("upper_bound"), "created_at")
            .withColumn("valid", F.coalesce(valid, F.lit(False))))


def _mergeable():
    """Only a point forecast and a key are needed; column rules are for ``conform_runs``."""
    return F.col("predicted_price").isNotNull() & F.col("symbol").isNotNull()


def upsert_candidates(runs: DataFrame) -> DataFrame:
    """Run rows in the forecast log layout; rows without a finite yhat drop out."""
    return (conform_runs(runs).where(_mergeable())
            .select("symbol", "forecast_time", "predicted_price", "lower_bound",
                    "upper_bound", "created_at", "run_id"))


def quarantined_runs(runs: DataFrame) -> DataFrame:
    """Run rows the upsert refuses: those without a finite point forecast or a symbol."""
    return conform_runs(runs).where(~_mergeable())


def forecast_upsert(forecasts: DataFrame, runs: DataFrame) -> DataFrame:
    """The forecast table after merging ``runs``: latest write wins, ids kept."""
    candidates = upsert_candidates(runs)
    return latest_wins([forecasts], candidates, new_ids(candidates, forecasts))


def forecast_documents(runs: DataFrame, training_days: int = config.TRAINING_DAYS_REPORTED) -> DataFrame:
    """One response document per run, its steps ordered by time.

    A run holds one row per step (24 or 60), so its array stays small.
    """
    step = F.struct(F.col("ds"), iso_text("ds").alias("time"),
                    F.col("yhat").alias("predicted_price"),
                    F.col("yhat_lower").alias("lower_bound"),
                    F.col("yhat_upper").alias("upper_bound"))
    docs = (runs.distinct().groupBy("run_id")
            .agg(F.first("symbol").alias("symbol"),
                 F.first("granularity").alias("period_unit"),
                 F.count_distinct("ds").cast("int").alias("forecast_periods"),
                 F.sort_array(F.collect_list(step)).alias("steps")))
    forecast = F.transform("steps", lambda s: F.struct(
        s["time"].alias("time"), s["predicted_price"].alias("predicted_price"),
        s["lower_bound"].alias("lower_bound"), s["upper_bound"].alias("upper_bound")))
    return docs.select("run_id", "symbol", "forecast_periods", "period_unit",
                       F.lit(training_days).cast("int").alias("training_days"),
                       forecast.alias("forecast"))


def tick_table_conform_job(spark, tables_dir) -> DataFrame:
    return tick_table_conform(Tables(spark, tables_dir).coin_ticks)


def forecast_table_conform_job(spark, tables_dir) -> DataFrame:
    return conform_runs(Tables(spark, tables_dir).forecast_runs)


def forecast_documents_job(spark, tables_dir) -> DataFrame:
    return forecast_documents(Tables(spark, tables_dir).forecast_runs)


def forecast_upsert_job(spark, tables_dir, store_dir: str | None = None) -> DataFrame:
    """Merge ``forecast_runs`` into the stored forecasts; returns the merged table.

    The runs are appended to a forecast log (rows without a finite point
    forecast are quarantined beside it) and the result is the latest-wins view.
    """
    t = Tables(spark, tables_dir)
    store_dir = store_dir or new_run_dir(spark, "forecasts")
    table = ForecastTable(spark, [table_path(tables_dir, "coin_forecasts")],
                          f"{store_dir}/coin_forecasts_log")
    runs = t.forecast_runs
    quarantined_runs(runs).write.mode("errorifexists").parquet(
        f"{store_dir}/quarantine/{new_batch_id()}")
    table.append(upsert_candidates(runs))
    return table.read()
