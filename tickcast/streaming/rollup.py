"""The stored per-minute rollup, kept up to date from newly stored ticks alone.

The tick table is read as a stream whose checkpoint remembers the files already
rolled up. Each micro-batch adds the rollup of its own ticks, in folders by day
and micro-batch; a replay replaces exactly these folders. Late ticks add to their
minute like any others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickcast.functions.timecols import MICROS
from tickcast.operators.rollup import KEY, ROLLUP_COLUMNS, merge_rollups, minute_rollup
from tickcast.session import new_run_dir
from tickcast.sources.store import read_batches
from tickcast.sources.tables import PRICE, read_stream

STORED = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("ds", T.TimestampType()),
    T.StructField("tick_count", T.LongType()),
    T.StructField("price_sum", PRICE),
    T.StructField("min_price", PRICE),
    T.StructField("max_price", PRICE),
    T.StructField("next_count", T.LongType()),
    T.StructField("next_sum", PRICE),
    T.StructField("day", T.IntegerType()),
    T.StructField("batch", T.LongType()),
])


def start_rollup(ticks: DataFrame, parts_dir: str, checkpoint: str, trigger: dict | None = None):
    """Start rolling up a stream of ticks into ``parts_dir``; returns the query."""
    def handle(batch: DataFrame, epoch_id: int):
        day = F.floor(F.unix_micros("ds") / MICROS["day"]).cast("int")
        (minute_rollup(batch).withColumns({"day": day, "batch": F.lit(epoch_id)})
         .repartition("day").sortWithinPartitions(*KEY)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day", "batch").parquet(parts_dir))

    return (ticks.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "1 minute"})).start())


def read_rollup(spark: SparkSession, store_dir: str) -> DataFrame:
    """The stored rollup, one row per symbol and minute."""
    parts = read_batches(spark, f"{store_dir}/parts", STORED)
    return merge_rollups(parts).select(*ROLLUP_COLUMNS)


def tick_rollup_minutes_job(spark: SparkSession, tables_dir: str, store_dir: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring the stored rollup up to date with the tick table and return it.

    With the ``store_dir`` of an earlier run, only ticks stored since are read.
    """
    store_dir = store_dir or new_run_dir(spark, "tick-rollup")
    query = start_rollup(read_stream(spark, tables_dir, "coin_ticks", max_files_per_trigger),
                         f"{store_dir}/parts", f"{store_dir}/checkpoint", {"availableNow": True})
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_rollup(spark, store_dir)
