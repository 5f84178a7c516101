"""Forecast accuracy: pair matured forecasts with nearby ticks and score them.

Counts such as ``total_forecasts`` count forecast-tick pairs, not forecasts:
a forecast with three ticks in its band contributes three pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickcast import config
from tickcast.functions.labels import accuracy_rating
from tickcast.functions.numeric import difference, error_percent
from tickcast.functions.timecols import MICROS, shifted
from tickcast.operators.bandjoin import tolerance_join
from tickcast.sources.tables import Tables

PAIR_COLUMNS = ["symbol", "forecast_time", "event_time", "predicted_price", "lower_bound",
                "upper_bound", "actual_price"]


def forecast_tick_pairs(forecasts: DataFrame, ticks: DataFrame, spark=None, as_of=None,
                        tolerance_s: float = config.ACCURACY_TOLERANCE_S,
                        due_from_hours: float | None = None,
                        due_until_hours: float = 1, inclusive_until: bool = False) -> DataFrame:
    """Forecasts due in a window before ``as_of``, paired with ticks within the tolerance.

    The window is ``forecast_time < as_of - due_until_hours`` (``<=`` when
    ``inclusive_until``) and, if given, ``>= as_of - due_from_hours``.  The
    tick scan is narrowed to the same window widened by the tolerance, so only
    the relevant slice of the tick table is read.
    """
    until = shifted(spark, as_of, hours=-due_until_hours)
    f = forecasts.where(F.col("forecast_time") <= until if inclusive_until
                        else F.col("forecast_time") < until)
    t = ticks.where(F.col("event_time") < shifted(spark, as_of, hours=-due_until_hours,
                                                  seconds=tolerance_s))
    if due_from_hours is not None:
        f = f.where(F.col("forecast_time") >= shifted(spark, as_of, hours=-due_from_hours))
        t = t.where(F.col("event_time") > shifted(spark, as_of, hours=-due_from_hours,
                                                  seconds=-tolerance_s))
    pairs = tolerance_join(f, t.withColumnRenamed("price", "actual_price"), tolerance_s,
                           tick_cols=("actual_price",))
    return pairs.select(*PAIR_COLUMNS)


def score_pairs(pairs: DataFrame) -> DataFrame:
    """Absolute and percentage error of each pair and whether the actual was in the band."""
    inside = F.coalesce(F.col("actual_price").between(F.col("lower_bound"),
                                                      F.col("upper_bound")), F.lit(False))
    return pairs.select("symbol", "forecast_time", "event_time",
                        F.abs(difference("predicted_price", "actual_price")).alias("absolute_error"),
                        error_percent("predicted_price", "actual_price").alias("percentage_error"), inside.alias("within_bounds"))


def forecast_errors(forecasts, ticks, spark=None, as_of=None,
                    tolerance_s: float = config.ACCURACY_TOLERANCE_S) -> DataFrame:
    """Scored pairs of forecasts matured more than an hour before ``as_of``."""
    return score_pairs(forecast_tick_pairs(forecasts, ticks, spark, as_of, tolerance_s))


def forecast_accuracy(forecasts, ticks, spark=None, as_of=None,
                      tolerance_s: float = config.ACCURACY_TOLERANCE_S) -> DataFrame:
    """Per symbol: pair count, mean and deviation of % error, % of pairs inside the band."""
    e = forecast_errors(forecasts, ticks, spark, as_of, tolerance_s)
    return (e.groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("total_forecasts"),
                 F.round(F.avg("percentage_error"), 2).alias("avg_error_percent"),
                 F.round(F.stddev_samp("percentage_error"), 2).alias("error_std_dev"),
                 F.round(F.avg(F.when(F.col("within_bounds"), 100.0).otherwise(0.0)), 2)
                 .alias("accuracy_within_bounds_percent"))
            .orderBy(F.col("avg_error_percent").asc_nulls_last(), "symbol"))


def accuracy_tracker(forecasts, ticks, spark=None, as_of=None,
                     tolerance_s: float = config.TRACKER_TOLERANCE_S,
                     from_hours: float = 2, until_minutes: float = 30) -> DataFrame:
    """Rated error of forecasts due between ``from_hours`` and ``until_minutes`` ago."""
    pairs = forecast_tick_pairs(forecasts, ticks, spark, as_of, tolerance_s,
                                due_from_hours=from_hours,
                                due_until_hours=until_minutes / 60, inclusive_until=True)
    e = score_pairs(pairs)
    return (e.groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("predictions_tested"),
                 F.avg("percentage_error").alias("mean_error"),
                 F.round(F.min("percentage_error"), 2).alias("best_accuracy"),
                 F.round(F.max("percentage_error"), 2).alias("worst_accuracy"))
            .select("symbol", "predictions_tested",
                    F.round("mean_error", 2).alias("avg_error_percent"), "best_accuracy",
                    "worst_accuracy", accuracy_rating("mean_error").alias("accuracy_rating"))
            .orderBy(F.col("avg_error_percent").asc_nulls_last(), "symbol"))


# Accuracy alerts: what an error is compared with, and how far the score goes.
USUAL_DAYS = 7
LEAST_EARLIER_ERRORS = 24
MOST_TIMES_USUAL, ALLOWANCE = 4.0, 1.5
ALERT_SCORE = 8.0


def accuracy_alerts(forecasts, ticks, spark=None, as_of=None) -> DataFrame:
    """Per symbol: when its forecasts became clearly less accurate than they usually are.

    Each forecast's mean % error is divided by the symbol's mean over the week before
    it, which takes 24 earlier errors. These ratios, less an allowance, add up to a
    score that never falls below 0: one alert is raised as the score passes
    ``ALERT_SCORE``, and the next only after it was back at 0.

    Such a score is the running sum less its lowest value so far (or 0), so window
    functions give it without a loop; between two zeros, the first value past the
    limit is the alert.
    """
    errors = (forecast_errors(forecasts, ticks, spark, as_of).groupBy("symbol", "forecast_time")
              .agg(F.avg("percentage_error").alias("error")).where("error IS NOT NULL")
              .withColumn("at", F.unix_micros("forecast_time")))
    in_time = Window.partitionBy("symbol").orderBy("at")
    week = in_time.rangeBetween(-USUAL_DAYS * MICROS["day"], -1)
    judged = (errors.withColumns({"usual": F.avg("error").over(week),
                                  "earlier": F.count("error").over(week)})
              .where((F.col("earlier") >= LEAST_EARLIER_ERRORS) & (F.col("usual") > 0)))
    so_far = in_time.rowsBetween(Window.unboundedPreceding, 0)
    excess = F.least(F.col("error") / F.col("usual"), F.lit(MOST_TIMES_USUAL)) - ALLOWANCE
    scored = (judged.withColumn("total", F.sum(excess).over(so_far))
              .withColumn("score", F.col("total") - F.least(F.min("total").over(so_far), F.lit(0.0)))
              .withColumn("zeros", F.count_if(F.col("score") == 0).over(so_far)))
    past = F.when(F.col("score") > ALERT_SCORE, F.col("forecast_time"))
    rises = scored.groupBy("symbol", "zeros").agg(
        F.count("*").alias("judged"), F.min(past).alias("raised_at"),
        F.max_by("score", "at").alias("score"))
    return rises.groupBy("symbol").agg(
        F.sum("judged").alias("judged"), F.sort_array(F.collect_list("raised_at")).alias("raised_at"),
        F.max_by(F.col("raised_at").isNotNull(), "zeros").alias("alert_open"),
        F.max_by("score", "zeros").alias("score"))


def forecast_extremes(forecasts, ticks, spark=None, as_of=None,
                      tolerance_s: float = config.ACCURACY_TOLERANCE_S) -> DataFrame:
    """Per symbol, its best and worst matured forecast by % error against nearby ticks.

    Pairs are those of ``forecast_errors``; pairs against a zero price have no
    % error and are skipped.  Ties go to the earlier forecast, then the
    earlier tick.  Both picks are ordered-struct aggregates, combined on the
    map side.
    """
    e = forecast_errors(forecasts, ticks, spark, as_of, tolerance_s).where(
        F.col("percentage_error").isNotNull())
    f_us, t_us = F.unix_micros("forecast_time"), F.unix_micros("event_time")
    best = F.min(F.struct(F.col("percentage_error").alias("e"), f_us.alias("f"),
                          t_us.alias("t"))).alias("best")
    worst = F.max(F.struct(F.col("percentage_error").alias("e"), (-f_us).alias("f"),
                           (-t_us).alias("t"))).alias("worst")
    return (e.groupBy("symbol").agg(best, worst)
            .select("symbol",
                    F.timestamp_micros(F.col("best.f")).alias("best_forecast_time"),
                    F.timestamp_micros(F.col("best.t")).alias("best_event_time"),
                    F.col("best.e").alias("best_error_percent"),
                    F.timestamp_micros(-F.col("worst.f")).alias("worst_forecast_time"),
                    F.timestamp_micros(-F.col("worst.t")).alias("worst_event_time"),
                    F.col("worst.e").alias("worst_error_percent")))


def forecast_extremes_job(spark, tables_dir, as_of=None):
    t = Tables(spark, tables_dir)
    return forecast_extremes(t.coin_forecasts, t.coin_ticks, spark, as_of)


def tolerance_join_job(spark, tables_dir, as_of=None,
                       tolerance_s: float = config.ACCURACY_TOLERANCE_S):
    t = Tables(spark, tables_dir)
    return forecast_tick_pairs(t.coin_forecasts, t.coin_ticks, spark, as_of, tolerance_s)


def forecast_errors_job(spark, tables_dir, as_of=None):
    t = Tables(spark, tables_dir)
    return forecast_errors(t.coin_forecasts, t.coin_ticks, spark, as_of)


def forecast_accuracy_job(spark, tables_dir, as_of=None):
    t = Tables(spark, tables_dir)
    return forecast_accuracy(t.coin_forecasts, t.coin_ticks, spark, as_of)


def accuracy_tracker_job(spark, tables_dir, as_of=None):
    t = Tables(spark, tables_dir)
    return accuracy_tracker(t.coin_forecasts, t.coin_ticks, spark, as_of)


def accuracy_alerts_job(spark, tables_dir, as_of=None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return accuracy_alerts(t.coin_forecasts, t.coin_ticks, spark, as_of)
