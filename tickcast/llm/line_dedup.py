"""Remove passages of three or more lines, and short texts, that the corpus already holds.

Every three consecutive lines (blank ones skipped) form a window, known by a
128-bit hash. A window's first occurrence, by ``doc_id`` and then position,
stays; the lines that its later occurrences cover are removed, so overlapping
windows merge into whole passages. A text of one or two lines is one window if
it has ``SHORT_TEXT_WORDS`` words, so its copies go while short common lines
stay. Within longer texts, single lines and pairs are never removed.

Rows equal in ``doc_id`` and ``text`` are the same document and keep the same
lines; null ids come last. A null text stays null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickcast.llm.tables import read_corpus, split_words, text_identity

WINDOW_LINES = 3
SHORT_TEXT_WORDS = 10


def _windows(docs: DataFrame) -> DataFrame:
    """One row per window: the document, the window's hash and its lines' positions."""
    lines = F.filter(
        F.transform(F.split("text", "\n"), lambda line, i: F.struct(i.alias("at"),
                                                                   line.alias("line"))),
        lambda l: l["line"].rlike(r"[^\x20\x09-\x0D]"))
    windows = F.transform(
        F.slice("lines", WINDOW_LINES, F.size("lines")),
        lambda _, i: F.struct(i.alias("at"), F.slice("lines", i + 1, WINDOW_LINES).alias("of")))
    n_words = F.size(split_words(F.array_join("lines.line", " ")))
    whole = F.array(F.struct(F.lit(0).alias("at"), F.col("lines").alias("of")))
    windows = F.when(F.size("lines") >= WINDOW_LINES, windows).when(
        n_words >= SHORT_TEXT_WORDS, whole)
    return (docs.select("doc_id", text_identity().alias("document"), lines.alias("lines"))
            .select("doc_id", "document", F.explode(windows).alias("window"))
            .select("document",
                    F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "document",
                             "window.at").alias("place"),
                    F.col("window.of.at").alias("lines"),
                    F.struct(F.xxhash64("window.of.line").alias("a"),
                             F.xxhash64(F.lit(1), "window.of.line").alias("b")).alias("hash")))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Positions of the lines to remove, by document identity."""
    windows = _windows(docs)
    firsts = (windows.groupBy("hash").agg(F.min("place").alias("first"), F.count("*").alias("n"))
              .where("n > 1").drop("n"))
    # In one document, a window that overlaps its own first occurrence is part of it.
    later = (F.col("place.document") != F.col("first.document")) | (
        F.col("place.at") >= F.col("first.at") + WINDOW_LINES)
    return (windows.join(firsts, "hash").where(later)
            .groupBy("document").agg(F.flatten(F.collect_set("lines")).alias("removed")))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents with repeated passages cut from ``text``.

    Returns the input's row as ``document`` (its ``text`` still whole), the new
    ``text`` and ``n_removed``, the number of lines cut.
    """
    removed = repeated_lines(docs)
    rows = docs.select(text_identity().alias("identity"), F.struct("*").alias("row"))
    joined = rows.join(removed, rows["identity"] == removed["document"], "left")
    joined = joined.select("row", "removed", F.when(
        F.col("removed").isNotNull(), F.split("row.text", "\n")).alias("lines"))
    rest = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "removed")
    cut = F.array_join(F.transform(rest, lambda i: F.get("lines", i)), "\n")
    return joined.select(
        F.col("row").alias("document"),
        F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(cut).alias("text"),
        F.coalesce(F.size(F.array_distinct("removed")), F.lit(0)).alias("n_removed"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents with cut texts and their own columns; those left without a word go."""
    cut = remove_repeated_lines(docs)
    left = (F.col("n_removed") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")
    return cut.where(left).select(*[
        F.col("text") if name.lower() == "text" else F.col(f"document.`{name}`").alias(name)
        for name in docs.columns])


def line_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without passages that earlier documents hold."""
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs).select("document.doc_id", "text", "n_removed")
