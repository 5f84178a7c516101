"""Forecasts blended from two models, in the mix that would have done best lately.

Both models forecast the last day from the data before it. The mix with the smallest
squared error on that day then blends their forecasts of the next day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickcast import config
from tickcast.config import as_of_datetime
from tickcast.functions.aggs import exact_mean
from tickcast.functions.timecols import as_of_col, floor_time
from tickcast.operators import autoregression
from tickcast.operators import model as M
from tickcast.operators import series as S
from tickcast.session import materialize, new_run_dir
from tickcast.sources.tables import Tables

TEST, NEXT = "test", "next"


def both_forecasts(series: DataFrame, work_dir: str) -> DataFrame:
    """Forecasts of both models for each ``part`` and ``symbol`` of some hourly series."""
    keyed = series.withColumns({"fit": F.concat_ws("/", "part", "symbol"), "plan": F.lit("hour"),
                                "periods": F.lit(config.HOURLY_PERIODS)})
    grid = S.future_grid(keyed.drop("symbol").withColumnRenamed("fit", "symbol"))
    models = materialize(M.fit_models(keyed, "fit"), f"{work_dir}/models")
    additive = M.predict(models, grid.withColumnRenamed("symbol", "fit"), "fit")
    other = autoregression.predict(keyed, config.HOURLY_PERIODS, "fit")
    names = keyed.select("fit", "part", "symbol").distinct()
    return materialize(
        additive.select("fit", "ds", F.col("yhat").alias("additive_yhat"))
        .join(other.withColumnRenamed("yhat", "other_yhat"), ["fit", "ds"]).join(names, "fit")
        .drop("fit"), f"{work_dir}/forecasts")


def best_mix(tested: DataFrame) -> DataFrame:
    """Per symbol, the weight of the additive model with the smallest squared error.

    ``tested`` has both forecasts and the ``actual`` price. The error of a mix is a
    parabola in the weight, so its lowest point within 0 to 1 is known at once.
    """
    apart = F.col("additive_yhat") - F.col("other_yhat")
    missing = F.col("actual") - F.col("other_yhat")
    weight = F.coalesce(F.try_divide(F.sum(apart * missing), F.sum(apart * apart)), F.lit(1.0))
    weights = tested.groupBy("symbol").agg(
        F.greatest(F.lit(0.0), F.least(F.lit(1.0), weight)).alias("weight"))

    def rmse(yhat):
        return F.sqrt(F.avg((yhat - F.col("actual")) ** 2))

    return tested.join(weights, "symbol").groupBy("symbol", "weight").agg(
        F.count("*").alias("points"), rmse(F.col("additive_yhat")).alias("additive_rmse"),
        rmse(F.col("other_yhat")).alias("other_rmse"), rmse(mixed()).alias("ensemble_rmse"))


def mixed() -> F.Column:
    return (F.col("weight") * F.col("additive_yhat")
            + (1 - F.col("weight")) * F.col("other_yhat"))


def ensemble_forecast(spark: SparkSession, ticks: DataFrame, markets: DataFrame, work_dir: str,
                      as_of=None) -> DataFrame:
    """The next 24 hours of every symbol whose forecasts could be tested on the last day."""
    cutoff = as_of_datetime(spark, as_of, shift_hours=-24)
    before = S.hourly_series(ticks, markets, spark, cutoff, exclusive_end=True)
    enough = before.groupBy("symbol").count().where(
        F.col("count") >= config.REQUIRED_HOURLY_POINTS).select("symbol")
    series = materialize(
        before.withColumn("part", F.lit(TEST))
        .unionByName(S.hourly_series(ticks, markets, spark, as_of).withColumn("part", F.lit(NEXT)))
        .join(enough, "symbol", "left_semi"), f"{work_dir}/series")
    found = both_forecasts(series, work_dir)
    actual = (ticks.where(F.col("event_time") >= as_of_col(spark, cutoff))
              .groupBy("symbol", floor_time("event_time", "hour").alias("ds"))
              .agg(exact_mean("price").alias("actual")))
    mix = best_mix(found.where(F.col("part") == TEST).join(actual, ["symbol", "ds"]))
    return found.where(F.col("part") == NEXT).join(mix, "symbol").select(
        "symbol", "ds", mixed().alias("yhat"), "additive_yhat", "other_yhat", "weight", "points",
        "additive_rmse", "other_rmse", "ensemble_rmse")


def ensemble_forecast_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return ensemble_forecast(spark, t.coin_ticks, t.markets, new_run_dir(spark, "ensemble"), as_of)
