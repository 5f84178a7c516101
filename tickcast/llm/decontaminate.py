"""Find benchmark passages in documents, and remove them.

Words are runs of ASCII letters (in lower case), digits and characters beyond
ASCII. A window is ten consecutive words of a benchmark item; a shorter item
is one window. A document window whose first and last word begin and end some
benchmark window is looked up in the benchmark's hash set; each one found there
is compared word by word, and the words of true matches count as hit.

The hash set goes to all executors inside the query plan, up to
``MAX_HASHES`` windows. A larger benchmark is joined on the windows
themselves, with the same result. Null texts have no words. Items sharing an
``item_id`` are one item; one without an id is matched but not listed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickcast.llm.tables import read_corpus
from tickcast.session import materialize, new_run_dir

WINDOW_WORDS = 10
MAX_HASHES = 100_000
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def normal_words(text: Column) -> Column:
    """Lower-case words of a text column."""
    lowered = F.translate(F.coalesce(text, F.lit("")), CAPITALS, CAPITALS.lower())
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Each distinct window with its length, items, hash and hash of its first and last word."""
    items = (benchmark.select("item_id", normal_words(F.col("text")).alias("words"))
             .where(F.size("words") > 0)
             .withColumn("length", F.least(F.size("words"), F.lit(WINDOW_WORDS))))
    starts = F.sequence(F.lit(1), F.size("words") - F.col("length") + 1)
    return (items.withColumn("start", F.explode(starts))
            .withColumn("words", F.slice("words", F.col("start"), F.col("length")))
            .groupBy("length", "words").agg(F.collect_set("item_id").alias("items"))
            .select("length", F.xxhash64("words").alias("hash"),
                    F.xxhash64(F.get("words", F.lit(0)), F.element_at("words", -1)).alias("ends"),
                    F.array_join("words", " ").alias("window"), "items"))


def _in(value: str, hashes: set[int]) -> str:
    listed = ",".join(f"{h}L" if h > -2**63 else "(-9223372036854775807L - 1L)"
                      for h in sorted(hashes))
    return f"{value} IN ({listed})"


def _candidates(length: int, known: list | None) -> Column:
    """Document windows of one length that may be in the benchmark; all, without hashes."""
    starts = f"sequence(0, size(words) - {length})"
    if known is not None:
        ends = _in(f"xxhash64(get(words, i), get(words, i + {length - 1}))",
                   {r.ends for r in known})
        whole = _in(f"xxhash64(slice(words, i + 1, {length}))", {r.hash for r in known})
        starts = f"filter({starts}, i -> {ends} AND {whole})"
    return F.expr(f"""
        CASE WHEN size(words) >= {length} THEN transform({starts}, i -> struct(
            i AS at, {length} AS length, array_join(slice(words, i + 1, {length}), ' ') AS window))
        ELSE array() END""")


def find_contamination(docs: DataFrame, benchmark: DataFrame, carried: list[str] | None = None,
                       max_hashes: int = MAX_HASHES) -> DataFrame:
    """Benchmark matches of every document.

    Returns ``document`` (a struct of the ``carried`` columns, all unless
    named), ``n_words``, ``n_hit`` (words inside matches), ``matches`` (first
    word and length of each, by position) and ``items`` (their item ids).
    """
    spark = docs.sparkSession
    work = new_run_dir(spark, "decontaminate")
    windows = materialize(benchmark_windows(benchmark), f"{work}/windows")
    lengths = sorted(r.length for r in windows.select("length").distinct().collect())
    small = windows.count() <= max_hashes
    hashes = windows.select("length", "hash", "ends").collect() if small else None
    found = [_candidates(n, None if hashes is None else [r for r in hashes if r.length == n])
             for n in lengths]
    none = F.expr("CAST(array() AS array<struct<at:int,length:int,window:string>>)")
    scanned = materialize(
        docs.select(F.struct(*(carried or docs.columns)).alias("document"),
                    normal_words(F.col("text")).alias("words"))
        .select("document", F.monotonically_increasing_id().alias("row"),
                F.size("words").cast("long").alias("n_words"),
                F.concat(none, *found).alias("candidates")), f"{work}/scanned")
    candidates = scanned.select("row", F.inline("candidates"))
    known = windows.select("window", "items")
    hits = candidates.join(F.broadcast(known) if small else known, "window").groupBy("row").agg(
        F.sort_array(F.collect_set(F.struct("at", "length"))).alias("matches"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
    covered = F.aggregate(
        "matches", F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")),
        lambda sum_, m: F.struct(
            (sum_["words"] + F.greatest(m["at"] + m["length"] - F.greatest(sum_["end"], m["at"]),
                                        F.lit(0))).alias("words"),
            F.greatest(sum_["end"], m["at"] + m["length"]).alias("end")),
        lambda sum_: sum_["words"])
    return scanned.join(hits, "row", "left").select(
        "document", "n_words", F.coalesce(covered, F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("matches", F.expr("CAST(array() AS array<struct<at:int,length:int>>)"))
        .alias("matches"),
        F.coalesce("items", F.array().cast(hits.schema["items"].dataType)).alias("items"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any match, with the columns they came with."""
    return find_contamination(docs, benchmark).where("n_hit = 0").select("document.*")


def cut_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """All documents, with matched words (and what separates them) cut from ``text``."""
    found = find_contamination(docs, benchmark)
    words = F.array_remove(F.split("document.text", SEPARATORS.replace(r"\x60", r"\x40\x5B-\x60")),
                           "")
    gaps = F.split("document.text", r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    split = found.withColumns({"words": F.when(F.col("n_hit") > 0, words),
                               "gaps": F.when(F.col("n_hit") > 0, gaps)})
    hit = F.flatten(F.transform("matches", lambda m: F.sequence(
        m["at"], m["at"] + m["length"] - 1)))
    left = F.array_except(F.sequence(F.lit(0), F.size("words") - 1), hit)
    text = F.concat(F.get("gaps", F.lit(0)), F.array_join(F.transform(
        left, lambda i: F.concat(F.get("words", i), F.get("gaps", i + 1))), ""))
    return split.select(*[
        (F.when(F.col("n_hit") > 0, text).otherwise(F.col("document.text")).alias(name)
         if name.lower() == "text" else F.col(f"document.`{name}`").alias(name))
        for name in docs.columns])


def contamination_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words, hit words and matching benchmark items of every document."""
    found = find_contamination(read_corpus(spark, tables_dir, "documents"),
                               read_corpus(spark, tables_dir, "benchmark"), ["doc_id"])
    items = F.array_join(F.sort_array(F.col("items").cast("array<string>")), ",")
    return found.select("document.doc_id", "n_words", "n_hit",
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(items, 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
