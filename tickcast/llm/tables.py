"""Readers and helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickcast.sources.tables import table_path


def read_corpus(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One corpus table (``documents``, ``pages``, ``benchmark``) of a tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def text_identity() -> Column:
    """128-bit identity of a row's ``doc_id`` and ``text``, never null.

    ``doc_id`` alone may repeat or be null; rows equal in both columns are the
    same document and get the same decisions.
    """
    doc_id = F.coalesce(F.col("doc_id").cast("string"), F.lit("null"))
    known = F.col("text").isNotNull()
    return F.struct(F.xxhash64(doc_id, "text", known).alias("a"),
                    F.xxhash64(known, "text", doc_id, F.lit(1)).alias("b"))


def split_words(text: Column) -> Column:
    """Runs of anything but ASCII white space; none for a null text."""
    spaced = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D]", " ")
    return F.array_remove(F.split(spaced, " "), "")
