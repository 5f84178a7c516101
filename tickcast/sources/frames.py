"""Sources of raw ticker frames, all shaped like the ``ticker_frames`` table.

Ingest only needs ``frame_id, conn_id, received_at, payload``; these adapters
produce that shape from landed text files (one frame per line, batch or
stream) or from any DataFrame carrying a message ``value``, such as a Kafka
source, so the same decode and insert logic serves every feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickcast.sources.tables import TICKER_FRAMES


def _shape(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in TICKER_FRAMES.fields])


def frames_from_text(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """Frames landed as text files, one frame per line.

    ``received_at`` is the file's modification time, ``conn_id`` identifies the
    file, and ``frame_id`` hashes the file and the frame text, so a line
    repeated verbatim in one file is the same frame.
    """
    reader = spark.readStream if stream else spark.read
    raw = reader.format("text").load(path)
    meta = F.col("_metadata")
    return _shape(raw.select(
        F.xxhash64(meta["file_path"], F.col("value")).alias("frame_id"),
        F.xxhash64(meta["file_path"]).alias("conn_id"),
        meta["file_modification_time"].alias("received_at"),
        F.col("value").alias("payload")))


def frames_from_messages(messages: DataFrame, value: str = "value", time: str = "timestamp",
                         sequence: str = "offset", connection: str = "partition") -> DataFrame:
    """Frames from a message source (for example Kafka's ``value``, ``timestamp``,
    ``offset`` and ``partition`` columns); binary values are read as UTF-8.

    Offsets repeat across partitions, so ``frame_id`` holds the partition above
    the 48 bits of the offset; within a partition it grows with the offset.
    """
    payload = F.col(value)
    if dict(messages.dtypes).get(value) == "binary":
        payload = payload.cast("string")
    frame_id = F.shiftleft(F.col(connection).cast("long"), 48).bitwiseOR(
        F.col(sequence).cast("long"))
    return _shape(messages.select(frame_id.alias("frame_id"),
                                  F.col(connection).alias("conn_id"),
                                  F.col(time).alias("received_at"), payload.alias("payload")))
