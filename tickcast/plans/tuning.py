"""Which flexibility of trend and seasons would have forecast each symbol best.

Every setting is tried at several past cutoffs: fitted to the month before the
cutoff only, and scored on the day after it. All fits of all symbols, cutoffs and
settings are groups of one job, so a fit that fails spares the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickcast import config
from tickcast.functions.aggs import exact_mean
from tickcast.functions.timecols import floor_time, shifted
from tickcast.operators import model as M
from tickcast.operators import series as S
from tickcast.session import materialize, new_run_dir
from tickcast.sources.tables import Tables

CHANGEPOINT_PRIORS = (0.005, 0.05, 0.5)
SEASONALITY_PRIORS = (1.0, 10.0)
DEFAULT_SETTING = (0.05, 10.0)
CUTOFF_DAYS = (1, 2, 3)


def cutoff_series(ticks: DataFrame, markets: DataFrame, spark=None, as_of=None,
                  cutoff_days=CUTOFF_DAYS, days: float = config.HOURLY_DAYS) -> DataFrame:
    """Hourly means before and after each cutoff, from one scan of the ticks.

    One row per symbol, cutoff (``days_back``), hour ``ds`` and side; ``training``
    rows lie in the ``days`` before the cutoff, the others at or after it.
    """
    sides = F.array(*[F.struct(
        F.lit(back).alias("days_back"),
        (F.col("event_time") < shifted(spark, as_of, days=-back)).alias("training"),
        (F.col("event_time") >= shifted(spark, as_of, days=-back - days)).alias("counts"))
        for back in cutoff_days])
    first = shifted(spark, as_of, days=-max(cutoff_days) - days)
    return (ticks.where(F.col("event_time") >= first)
            .join(S.tracked_symbols(markets), "symbol", "left_semi")
            .select("symbol", "price", floor_time("event_time", "hour").alias("ds"),
                    F.inline(sides))
            .where("counts").groupBy("symbol", "days_back", "ds", "training")
            .agg(exact_mean("price").alias("y")))


def forecast_tuning(spark: SparkSession, ticks: DataFrame, markets: DataFrame, work_dir: str,
                    as_of=None) -> DataFrame:
    """Held-out error of every setting and tracked symbol, with the best one ``chosen``.

    Symbols need 24 training hours at some cutoff. Errors are null where no step has
    an actual price or a fit failed; without any error the default setting is chosen.
    """
    series = materialize(cutoff_series(ticks, markets, spark, as_of), f"{work_dir}/series")
    one = ["symbol", "days_back"]
    training = series.where("training").drop("training")
    last = training.groupBy(*one).agg(F.count("*").alias("n"), F.max("ds").alias("last_ds")).where(
        F.col("n") >= config.REQUIRED_HOURLY_POINTS)
    settings = F.array(*[F.struct(F.lit(c).alias("cp_prior"), F.lit(s).alias("seasonality_prior"))
                         for c in CHANGEPOINT_PRIORS for s in SEASONALITY_PRIORS])
    fits = last.select(*one, "last_ds", F.inline(settings)).withColumn("fit", F.concat_ws(
        "/", "days_back", "cp_prior", "seasonality_prior", "symbol"))
    models = materialize(M.fit_models(training.join(fits, one), "fit"), f"{work_dir}/models")

    step = F.explode(F.sequence(F.lit(1), F.lit(config.HOURLY_PERIODS)))
    grid = fits.withColumn("step", step).withColumn("ds", F.timestamp_micros(
        F.unix_micros("last_ds") + F.col("step") * F.lit(3_600_000_000)))
    actual = series.where("NOT training").select(*one, "ds", F.col("y").alias("actual"))
    predicted = M.predict(models, grid.select("fit", "ds"), "fit").select("fit", "ds", "yhat")
    scored = grid.join(actual, [*one, "ds"], "left").join(predicted, ["fit", "ds"], "left")
    error = F.when(F.col("actual").isNotNull(), F.abs(F.col("yhat") - F.col("actual")))
    complete = F.count("yhat") == F.count("*")
    setting = ["cp_prior", "seasonality_prior"]
    scores = scored.groupBy("symbol", *setting).agg(
        F.count("actual").alias("points"), F.when(complete, F.avg(error)).alias("mae"),
        F.when(complete, F.sqrt(F.avg(error * error))).alias("rmse"))
    default = (F.col("cp_prior") == DEFAULT_SETTING[0]) & (
        F.col("seasonality_prior") == DEFAULT_SETTING[1])
    best_first = Window.partitionBy("symbol").orderBy(F.col("rmse").asc_nulls_last(),
                                                      default.desc(), *setting)
    return scores.select(
        "symbol", F.col("cp_prior").alias("changepoint_prior_scale"),
        F.col("seasonality_prior").alias("seasonality_prior_scale"), "points", "mae", "rmse",
        (F.row_number().over(best_first) == 1).alias("chosen"))


def forecast_tuning_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return forecast_tuning(spark, t.coin_ticks, t.markets, new_run_dir(spark, "tuning"), as_of)
