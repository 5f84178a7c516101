"""SQL entry points.

``register(spark, tables_dir)`` creates, for the session:

* ``forecast_input`` - a view of every tracked symbol's 30-day hourly
  series (``symbol, ds, y``);
* ``forecast_series(TABLE(...) PARTITION BY symbol)`` - a table function that
  fits one partition's series and returns its next 24 hours with the 80% band;
* ``forecast_batch_report`` - a view of the batch forecast report;
* ``markets``, ``coin_ticks``, ``coin_forecasts`` and the combined timeline
  ``actuals_with_forecasts``, for reports written directly in Spark SQL.

Reading any of them writes nothing.  A single-symbol forecast from SQL::

    SELECT * FROM forecast_series(
        TABLE(SELECT * FROM forecast_input WHERE symbol = 'ZORQUSDT')
        PARTITION BY symbol)

The symbol filter is pushed through the view down to the tick scan.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udtf

from tickcast import config
from tickcast.operators import model as M
from tickcast.operators import model_kernel
from tickcast.operators import series as S
from tickcast.plans.forecasting import STEP_MICROS, batch_models, batch_report
from tickcast.plans.reports import DEFAULT_SYMBOL, actuals_with_forecasts
from tickcast.session import ship_package
from tickcast.sources.tables import Tables

UDTF_NAME = "forecast_series"
HOUR_MICROS = STEP_MICROS["hour"]


@arrow_udtf(returnType="symbol string, ds timestamp, yhat double, yhat_lower double, "
                       "yhat_upper double")
class ForecastSeries:
    """Fit the hourly series of one partition and forecast the hours after it."""

    def __init__(self):
        self.batches = []

    def eval(self, batch: pa.RecordBatch):
        self.batches.append(batch)
        yield from ()

    def terminate(self):
        if sum(b.num_rows for b in self.batches) < config.MIN_POINTS:
            return
        rows = pa.Table.from_batches(self.batches)
        ds = rows["ds"].cast(pa.int64()).to_numpy()
        steps = config.HOURLY_PERIODS
        future = ds.max() + np.arange(1, steps + 1) * HOUR_MICROS
        model = model_kernel.fit_series(ds, rows["y"].to_numpy(), steps)
        yhat, lower, upper = model_kernel.predict_series(model, future, M.Z_80)
        yield pa.table({"symbol": pa.array([rows["symbol"][0].as_py()] * steps, pa.string()),
                        "ds": pa.array(future).cast(rows["ds"].type),
                        "yhat": yhat, "yhat_lower": lower, "yhat_upper": upper})


def register(spark: SparkSession, tables_dir: str, as_of=None) -> None:
    """Register the SQL views and the table function for the tables of ``tables_dir``."""
    ship_package(spark)
    t = Tables(spark, tables_dir)
    for name in ("markets", "coin_ticks", "coin_forecasts"):
        getattr(t, name).createOrReplaceTempView(name)
    actuals_with_forecasts(t.coin_ticks, t.coin_forecasts).createOrReplaceTempView(
        "actuals_with_forecasts")
    S.hourly_series(t.coin_ticks, t.markets, spark, as_of).createOrReplaceTempView("forecast_input")
    spark.udtf.register(UDTF_NAME, ForecastSeries)
    plan, _, models, _ = batch_models(t.coin_ticks, t.markets, spark, as_of)
    batch_report(t.markets, plan, models).createOrReplaceTempView("forecast_batch_report")


def sql_forecast_job(spark, tables_dir, as_of=None, symbol: str = DEFAULT_SYMBOL) -> DataFrame:
    """One symbol's hourly forecast through the SQL table function."""
    register(spark, tables_dir, as_of)
    return spark.sql(
        f"SELECT * FROM {UDTF_NAME}(TABLE(SELECT * FROM forecast_input WHERE symbol = :sym) "
        "PARTITION BY symbol)", args={"sym": symbol})


def sql_forecast_batch_job(spark, tables_dir, as_of=None) -> DataFrame:
    """The batch forecast report read through its SQL view."""
    register(spark, tables_dir, as_of)
    return spark.sql("SELECT symbol, status, forecast_points, granularity, processed_symbols "
                     "FROM forecast_batch_report")
