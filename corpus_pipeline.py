"""Corpus preparation from raw documents to token ids, in written stages.

Each stage takes the documents its predecessor kept, and is written as Parquet
before the next one reads it. All but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickcast.llm import bpe, decontaminate, line_dedup, near_dup, quality
from tickcast.llm.tables import read_corpus
from tickcast.session import materialize, new_run_dir


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are short, repeat themselves or look unlike their language."""
    return quality.keep_good_documents(docs)


def repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of three lines and more that an earlier document holds."""
    return line_dedup.drop_repeated_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_dup.keep_one_of_each(docs)


def benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontaminate.drop_contaminated(docs, read_corpus(spark, tables_dir, "benchmark"))


def tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    encoded = bpe.encode_documents(docs.select("doc_id", "text"))
    return encoded.selectExpr(
        "doc_id", "token_ids", "size(token_ids) AS n_tokens",
        "decoded = CAST(coalesce(text, '') AS BINARY) AS decodes")


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", repeated_lines),
    ("near-duplicate removal", near_duplicates),
    ("benchmark decontamination", benchmark_passages),
    ("byte-level BPE", tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    work = new_run_dir(spark, "corpus-pipeline")
    docs = read_corpus(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, tables_dir), f"{work}/{number}")
    return docs
