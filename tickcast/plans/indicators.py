"""Jobs on price movements: chart indicators, and which symbols move together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickcast import config
from tickcast.operators import indicators
from tickcast.operators import series as S
from tickcast.operators.correlation import pair_correlations
from tickcast.session import new_run_dir
from tickcast.sources.tables import Tables


def hourly_returns(series: DataFrame) -> DataFrame:
    """Relative change from each hour to the next, where both hours have a price."""
    before = Window.partitionBy("symbol").orderBy("ds")
    hour = F.unix_micros("ds") - F.unix_micros(F.lag("ds").over(before))
    return (series.withColumns({"gap": hour, "previous": F.lag("y").over(before)})
            .where((F.col("gap") == 3_600_000_000) & (F.col("previous") != 0))
            .select("symbol", "ds", (F.col("y") / F.col("previous") - 1).alias("change")))


def symbol_correlation(ticks: DataFrame, markets: DataFrame, spark=None, as_of=None,
                       days: float = config.HOURLY_DAYS) -> DataFrame:
    """Correlation of hourly returns for every pair of tracked symbols, over shared hours.

    Pairs with fewer than two shared hours are left out; the correlation is null where
    one symbol did not move.
    """
    changes = hourly_returns(S.hourly_series(ticks, markets, spark, as_of, days))
    hour = F.floor(F.unix_micros("ds") / 3_600_000_000).cast("int").alias("hour")
    return pair_correlations(changes.select("symbol", hour, "change"),
                             S.tracked_symbols(markets).count())


def technical_indicators_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bollinger bands, MACD and RSI of every symbol's hourly closing prices."""
    closes = indicators.hourly_closes(Tables(spark, tables_dir).coin_ticks)
    return indicators.technical_indicators(closes, new_run_dir(spark, "indicators"))


def symbol_correlation_job(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    t = Tables(spark, tables_dir)
    return symbol_correlation(t.coin_ticks, t.markets, spark, as_of)
