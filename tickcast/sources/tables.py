"""Schemas of the stored tables and readers that apply them.

Every table is read with an explicit schema, so a file with drifted types
fails fast instead of being silently inferred, and Catalyst prunes columns
and pushes filters straight into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PRICE = T.DecimalType(38, 8)
PERCENT = T.DecimalType(9, 4)

MARKETS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("base_asset", T.StringType()),
    T.StructField("quote_asset", T.StringType()),
    T.StructField("tracked", T.BooleanType()),
    T.StructField("priority", T.BooleanType()),
    T.StructField("listed_at", T.TimestampType()),
])

COIN_TICKS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("price", PRICE),
    T.StructField("price_change", PRICE),
    T.StructField("price_change_percent", PERCENT),
    T.StructField("high", PRICE),
    T.StructField("low", PRICE),
    T.StructField("volume", PRICE),
    T.StructField("ingest_ts", T.TimestampType()),
])

TICKER_FRAMES = T.StructType([
    T.StructField("frame_id", T.LongType()),
    T.StructField("conn_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

COIN_FORECASTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("forecast_time", T.TimestampType()),
    T.StructField("predicted_price", PRICE),
    T.StructField("lower_bound", PRICE),
    T.StructField("upper_bound", PRICE),
    T.StructField("created_at", T.TimestampType()),
])

FORECAST_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("ds", T.TimestampType()),
    T.StructField("yhat", T.DoubleType()),
    T.StructField("yhat_lower", T.DoubleType()),
    T.StructField("yhat_upper", T.DoubleType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("granularity", T.StringType()),
])

FORECAST_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("days", T.IntegerType()),
    T.StructField("periods", T.IntegerType()),
    T.StructField("granularity", T.StringType()),
    T.StructField("hours", T.IntegerType()),
])

SCHEMAS = {
    "markets": MARKETS,
    "coin_ticks": COIN_TICKS,
    "ticker_frames": TICKER_FRAMES,
    "coin_forecasts": COIN_FORECASTS,
    "forecast_runs": FORECAST_RUNS,
    "forecast_requests": FORECAST_REQUESTS,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table from ``<tables_dir>/<name>.parquet`` with its schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


class Tables:
    """Lazy accessors for the stored tables of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.tables_dir, name)
        raise AttributeError(name)


def read_stream(spark: SparkSession, tables_dir: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one stored table as a stream of its files, with its schema.

    A table stored as a folder of files streams that folder; a table stored
    as one file streams its parent folder filtered to that file name.
    """
    path = table_path(tables_dir, name)
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.getFileStatus(jvm_path).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
