"""What became of earlier forecasts: the worth of their signals, and bands corrected by them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickcast import config
from tickcast.functions.labels import signal
from tickcast.functions.numeric import change_percent, difference
from tickcast.functions.timecols import as_of_col, micros_between, shifted
from tickcast.operators.surroundings import ticks_around
from tickcast.sources.tables import Tables

DUE_HOURS = 1  # forecasts count as matured this long after their time
BAND_SHARE = (4, 5)  # of the judged prices, four in five belong inside their band


def _ticks_until_due(ticks: DataFrame, spark, as_of, tolerance_s) -> DataFrame:
    return ticks.where(F.col("event_time") < shifted(spark, as_of, hours=-DUE_HOURS,
                                                     seconds=tolerance_s))


def _nearest(at: str, tolerance_s, later_than: Column | None = None) -> Column:
    """Price of the nearer of ``before`` and ``after``, the earlier on ties; null beyond the tolerance."""
    limit = F.lit(int(round(tolerance_s * 1_000_000)))
    back, ahead = micros_between(at, "before.event_time"), micros_between("after.event_time", at)
    if later_than is not None:
        back = F.when(F.col("before.event_time") > later_than, back)
    return (F.when((back < limit) & (back <= F.coalesce(ahead, back)), F.col("before.price"))
            .when(ahead < limit, F.col("after.price")))


def signal_outcomes(forecasts: DataFrame, ticks: DataFrame, spark=None, as_of=None,
                    tolerance_s: float = config.ACCURACY_TOLERANCE_S) -> DataFrame:
    """Per symbol and trading signal: how often and how far prices then rose or fell.

    A signal compares a forecast with the last price known when it was written, by the
    rule of ``top_movers``; its outcome is the price nearest to the forecast's time.
    Forecasts without one of the two prices, or with a starting price of 0, are left out.
    """
    due = forecasts.where((F.col("forecast_time") < shifted(spark, as_of, hours=-DUE_HOURS))
                          & (F.col("created_at") < F.col("forecast_time")))
    kept = ["id", "symbol", "created_at", "forecast_time", "predicted_price"]
    asked = due.select(*kept, F.explode(F.array("created_at", "forecast_time")).alias("at"))
    found = ticks_around(asked, _ticks_until_due(ticks, spark, as_of, tolerance_s))
    at_start = F.col("at") == F.col("created_at")
    end = _nearest("forecast_time", tolerance_s, later_than=F.col("created_at"))
    outcomes = (found.groupBy(*kept)
                .agg(F.max(F.when(at_start, F.col("before.price"))).alias("start"),
                     F.max(F.when(~at_start, end)).alias("end"))
                .where("start <> 0 AND end IS NOT NULL"))

    def percent(price):
        return F.avg(difference(price, "start") * 100 / F.col("start").cast("double"))

    return (outcomes.groupBy("symbol", signal(change_percent("predicted_price", "start")).alias("signal"))
            .agg(F.count("*").alias("forecasts"),
                 F.count_if(F.col("end") > F.col("start")).alias("rose"),
                 F.count_if(F.col("end") < F.col("start")).alias("fell"),
                 percent("predicted_price").alias("avg_predicted_percent"),
                 percent("end").alias("avg_actual_percent")))


def band_factors(judged: DataFrame) -> DataFrame:
    """Per symbol: ``judged`` rows, and the least ``factor`` that holds enough of their prices.

    ``reach`` is the factor that a row needs to hold its price, infinite if none does.
    The wanted one is that of a fixed rank. Counts of narrow ranges of ``reach`` show
    which range holds that rank, and only its values are put in order.
    """
    needed, of = BAND_SHARE
    counts = (judged.groupBy("symbol", "reach").agg(F.count("*").alias("n"))
              .withColumn("range", F.floor(F.log1p("reach") * 4096)))
    ranges = counts.groupBy("symbol", "range").agg(F.sum("n").alias("held"))
    all_ranges = Window.partitionBy("symbol")
    so_far = all_ranges.orderBy("range").rowsBetween(Window.unboundedPreceding, 0)
    totals = ranges.select("symbol", "range", F.sum("held").over(all_ranges).alias("judged"),
                           (F.sum("held").over(so_far) - F.col("held")).alias("below"), "held")
    rank = F.ceil(F.col("judged") * needed / of)
    target = totals.where((F.col("below") < rank) & (F.col("below") + F.col("held") >= rank))
    in_range = Window.partitionBy("symbol").orderBy("reach").rowsBetween(Window.unboundedPreceding, 0)
    reached = (counts.join(target.drop("held"), ["symbol", "range"])
               .withColumn("up_to", F.col("below") + F.sum("n").over(in_range))
               .where(F.col("up_to") >= rank))
    least = F.min("reach")
    return reached.groupBy("symbol", "judged").agg(
        F.when(least < float("inf"), least).alias("factor"))


def band_calibration(forecasts: DataFrame, ticks: DataFrame, spark=None, as_of=None,
                     tolerance_s: float = config.ACCURACY_TOLERANCE_S) -> DataFrame:
    """Coming forecasts with their bands scaled so that matured ones would have held 80%.

    Each symbol has one ``factor``, by which the distance of both bounds from the
    prediction is multiplied. Bands stay as stored where no factor would do, or where no
    matured forecast has a tick near its time. Rows whose bounds are missing or do not
    enclose the prediction take no part.
    """
    banded = forecasts.where("lower_bound <= predicted_price AND predicted_price <= upper_bound")
    due = (banded.where(F.col("forecast_time") < shifted(spark, as_of, hours=-DUE_HOURS))
           .withColumn("at", F.col("forecast_time")))
    actual = (ticks_around(due, _ticks_until_due(ticks, spark, as_of, tolerance_s))
              .withColumn("actual", _nearest("forecast_time", tolerance_s)).where("actual IS NOT NULL"))
    bound = F.when(F.col("actual") > F.col("predicted_price"), F.col("upper_bound")).otherwise(
        F.col("lower_bound"))
    missed = F.abs(difference("actual", "predicted_price"))
    reach = F.when(missed == 0, 0.0).otherwise(F.coalesce(
        F.try_divide(missed, F.abs(difference(bound, "predicted_price"))), F.lit(float("inf"))))
    factors = band_factors(actual.select("symbol", reach.alias("reach")))

    def scaled(name):
        moved = F.col("predicted_price").cast("double") + F.col("factor") * difference(
            name, "predicted_price")
        return F.coalesce(moved, F.col(name).cast("double")).alias(name)

    return (banded.where(F.col("forecast_time") >= as_of_col(spark, as_of))
            .join(factors, "symbol", "left")
            .select("id", "symbol", "forecast_time", "predicted_price", scaled("lower_bound"),
                    scaled("upper_bound"), "factor", F.coalesce("judged", F.lit(0)).alias("judged")))


def signal_outcomes_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return signal_outcomes(t.coin_forecasts, t.coin_ticks, spark, as_of)


def band_calibration_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return band_calibration(t.coin_forecasts, t.coin_ticks, spark, as_of)
