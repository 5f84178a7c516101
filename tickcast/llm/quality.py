"""Reject documents whose text does not look like their language.

Two histograms describe a text: the share of each character class, and the
share of each of its language's commonest words. Both are compared with the
language's reference by Jensen-Shannon distance. The reference is the median
of the corpus's own longer texts that pass the base rule, so a minority of bad
ones cannot shift it. A text counts once, however many copies and near copies
the corpus holds. Short texts have noisy histograms: under ``MIN_WORDS`` words the base
rule decides, and above it both limits loosen as the text gets shorter.

The base rule rejects texts that are short or mostly repeat themselves.
Words are runs of anything but ASCII white space. A null text has no words
and is rejected. A language without a list of common words is judged by
characters alone. So is a document without a reference of its own (its language
is null or has too few long texts): it takes the nearest of all references, at
the widest limit, since good texts of different languages differ too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickcast.llm.tables import read_corpus, split_words
from tickcast.session import materialize, new_run_dir

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Documents shorter than this do not shape a reference; fewer of them make none.
REFERENCE_WORDS = 200
REFERENCE_DOCUMENTS = 5
# Near copies are found by bands: each is made of the few lowest of its share of a text's
# window hashes, of which SAMPLED_WINDOWS are looked at. Texts with a band in common count once.
BANDS = 8
BAND_WINDOWS = 4
SAMPLED_WINDOWS = 256
# Largest allowed distances for an endless text; a given one may have its noise
# / sqrt(words) more, but no character distance over MAX_CHARACTER_DISTANCE.
MAX_CHARACTER_DISTANCE = 0.25
CHARACTER_LIMIT = 0.14
CHARACTER_NOISE = 0.8
WORD_LIMIT = 0.12
WORD_NOISE = 2.1

SYMBOLS = r"[^#*$%&|<>]+"
# Character classes besides symbols and white space, each given by what it leaves out;
# all other characters, mostly lower-case letters, are the last class.
CHARACTER_CLASSES = (r"\P{Lu}+", r"[^0-9]+", r"[^.,;:!?'\"()-]+")
# The commonest words of each language, most frequent first.
COMMON_WORDS = {
    "de": "der die und in den von zu das mit sich des auf",
    "en": "the of and to in is that it for was on are",
    "es": "de la que el en y a los se del las un",
    "fr": "de la le et les des en un du une que est",
}
COMMON_COUNT = 12


def _kept_length(text: Column, left_out: str) -> Column:
    return F.length(F.regexp_replace(text, left_out, ""))


def _measure(docs: DataFrame, carried: list[str]) -> DataFrame:
    """One row per document: its carried columns as ``document``, counts and shares."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    measured = docs.select(
        F.struct(*carried).alias("document"), F.col("lang").alias("language"),
        text.alias("body"), split_words(text).alias("words"), lines.alias("lines"))
    # Hash of every three consecutive words, by its first word's position.
    windows = F.when(F.size("words") >= 3, F.transform(
        F.slice("words", 3, F.size("words")),
        lambda w, i: F.xxhash64(F.get("words", i), F.get("words", i + 1), w)))
    measured = measured.withColumn("windows", windows)
    ordered = F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.sort_array(
        F.transform("windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at")))))
    measured = measured.withColumn("ordered", ordered)
    repeated = F.filter("ordered", lambda w, i: (
        w["hash"].eqNullSafe(F.get("ordered", i + 1)["hash"])
        | ((i > 0) & w["hash"].eqNullSafe(F.get("ordered", F.greatest(i - 1, F.lit(0)))["hash"]))))
    covered = F.aggregate(
        F.sort_array(F.transform(repeated, lambda w: w["at"])),
        F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")),
        lambda sum_, at: F.struct(
            (sum_["words"] + 3 - F.greatest(sum_["end"] - at, F.lit(0))).alias("words"),
            (at + 3).alias("end")),
        lambda sum_: sum_["words"])
    # The lowest window hashes of a text; near copies have most of them in common.
    sampled = F.when(F.size("words") >= REFERENCE_WORDS, F.array_distinct(F.filter(
        "windows", lambda h: F.shiftrightunsigned(h, 32) * F.size("words")
        < SAMPLED_WINDOWS * 2**32)))
    measured = measured.withColumn("sampled", sampled)
    bands = F.when(F.col("sampled").isNotNull(), F.array(*[
        F.xxhash64(F.lit(band), F.slice(F.sort_array(F.filter(
            "sampled", lambda h: h.bitwiseAND(F.lit(BANDS - 1)) == band)), 1, BAND_WINDOWS))
        for band in range(BANDS)]))
    every = sorted({w for words in COMMON_WORDS.values() for w in words.split()})
    counted = measured.select(
        "document", "language",
        F.xxhash64("body").alias("text_hash"), bands.alias("bands"),
        F.length("body").alias("length"),
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        _kept_length(F.col("body"), SYMBOLS).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        F.array(*[_kept_length(F.col("body"), c) for c in CHARACTER_CLASSES]).alias("classes"),
        F.filter("words", lambda w: F.lower(w).isin(*every)).alias("common_words"),
        F.coalesce(*[F.when(F.col("language") == lang, F.array(*map(F.lit, words.split())))
                     for lang, words in COMMON_WORDS.items()]).alias("listed"))
    classes = F.concat("classes", F.array(F.col("n_symbols").cast("int"),
                                          (F.col("length") - F.col("word_chars")).cast("int")))
    common = F.when(F.col("listed").isNotNull(), F.array(*[
        F.size(F.filter("common_words", lambda w: F.lower(w) == F.col("listed")[i]))
        for i in range(COMMON_COUNT)]))
    counted = counted.withColumns({"classes": classes, "common": common})
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (counted.withColumn("characters", _shares("classes", F.col("length")))
            .withColumn("common", _shares("common", F.col("n_words")))
            .withColumn("base_failed", base_failed)
            .drop("length", "classes", "common_words", "listed"))


def _shares(counts: str, total: Column) -> Column:
    """Each count's share of the total, then the rest's; null for a total of zero."""
    rest = total - F.aggregate(counts, F.lit(0), lambda a, b: a + b)
    return F.when(total > 0, F.transform(F.concat(F.col(counts), F.array(rest.cast("int"))),
                                         lambda c: c / total))


def _distinct_texts(measured: DataFrame) -> DataFrame:
    """One row for each group of copies and near copies in a language.

    A text stays if it has the lowest hash of all texts in each of its bands.
    """
    texts = measured.groupBy("language", "text_hash").agg(
        *[F.first(name).alias(name) for name in ("bands", "characters", "common")])
    lowest = (texts.select("language", "text_hash", F.explode("bands").alias("band"))
              .groupBy("language", "band").agg(F.min("text_hash").alias("text_hash"))
              .groupBy("language", "text_hash").count().where(F.col("count") == BANDS))
    return texts.join(lowest, ["language", "text_hash"], "left_semi")


def _references(measured: DataFrame) -> DataFrame:
    """Median shares by language over its longer texts, scaled to sum to one."""
    def medians(column: str, bins: int) -> Column:
        return F.array(*[F.percentile_approx(F.col(column)[i], 0.5, 1000) for i in range(bins)])

    long = measured.where(F.col("language").isNotNull() & ~F.col("base_failed")
                          & (F.col("n_words") >= REFERENCE_WORDS))
    found = (_distinct_texts(long)
             .groupBy(F.col("language").alias("reference_language")).agg(
                 F.count("*").alias("documents"),
                 medians("characters", len(CHARACTER_CLASSES) + 3).alias("reference_characters"),
                 medians("common", COMMON_COUNT + 1).alias("reference_common")))
    for name in ("reference_characters", "reference_common"):
        total = F.aggregate(name, F.lit(0.0), lambda a, b: a + b)
        found = found.withColumn(name, F.transform(name, lambda share: share / total))
    return found.where(F.col("documents") >= REFERENCE_DOCUMENTS).drop("documents")


def jensen_shannon(p: Column, q: Column) -> Column:
    """Distance (0 to 1) of two arrays of shares: the root of the divergence in bits."""
    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    terms = F.zip_with(p, q, lambda a, b: part(a, b) + part(b, a))
    total = F.aggregate(terms, F.lit(0.0), lambda a, b: a + b)
    return F.sqrt(F.greatest(total / 2, F.lit(0.0)))


def judge(docs: DataFrame, carried: list[str] | None = None) -> DataFrame:
    """Measures and verdict of every document.

    The ``carried`` columns (all, unless named) come along in a struct column
    ``document``, so they cannot clash with the measures. Texts are read once:
    the measures are written to the shared work folder, and the references
    made from there. There is at most one reference for each language, so they
    are broadcast.
    """
    spark = docs.sparkSession
    work = new_run_dir(spark, "quality")
    measured = materialize(_measure(docs, carried or docs.columns), f"{work}/measured")
    references = materialize(_references(measured), f"{work}/references")
    every = references.agg(F.collect_list("reference_characters").alias("every_reference"))
    compared = measured.join(F.broadcast(references),
                             F.col("language") == F.col("reference_language"), "left")
    compared = compared.crossJoin(F.broadcast(every))
    nearest = F.array_min(F.transform(
        "every_reference", lambda reference: jensen_shannon(F.col("characters"), reference)))
    compared = compared.withColumns({
        "character_distance": F.when(F.col("reference_language").isNotNull(), jensen_shannon(
            F.col("characters"), F.col("reference_characters"))).otherwise(nearest),
        "word_distance": jensen_shannon(F.col("common"), F.col("reference_common"))})
    character_limit = F.when(F.col("reference_language").isNotNull(), F.least(
        F.lit(MAX_CHARACTER_DISTANCE), CHARACTER_LIMIT + CHARACTER_NOISE / F.sqrt("n_words"))
    ).otherwise(MAX_CHARACTER_DISTANCE)
    word_limit = WORD_LIMIT + WORD_NOISE / F.sqrt("n_words")
    alike = (F.coalesce(F.col("character_distance") <= character_limit, F.lit(True))
             & F.coalesce(F.col("word_distance") <= word_limit, F.lit(True)))
    return compared.withColumn("kept", ~F.col("base_failed") & alike)


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, with the columns they came with."""
    return judge(docs).where("kept").select("document.*")


def quality_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    return judge(read_corpus(spark, tables_dir, "documents"), ["doc_id"]).select(
        "document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
        "n_repeat_words", "base_failed", "kept", "character_distance", "word_distance")
