"""Spelling variants: words one edit apart, grouped under their usual form.

Two words are near if one inserted, deleted or replaced character turns one into
the other. Then what they share at the start and at the end covers all of the
longer word but one character. Words are compared in dense tiles: matrices of
code points, padded to one width, give the common start and end of many pairs at
once.

Only words that agree outside a short stretch meet in a tile. The longer length
of a pair is cut into stretches, and the first difference lies in exactly one of
them; a word is keyed by what it has before and after each stretch, once for its
own length and once as the shorter word of a pair. So every near pair is found,
and found once. Up to 32 characters a stretch is two long, which bounds a group
by the square of the alphabet; larger groups are cut into tiles that are compared
pair by pair in different tasks.

Words are compared by code point, without folding case or accents. Null words
and empty tables give no rows. Repeated words must be counted first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickcast.session import materialize, ship_package

LEAST_LETTERS = 7
LEAST_COUNT = 2
# A usual form occurs at least so many times as often as its variant.
DOMINANCE = 10
TILE_WORDS = 2_048
# Code points that are compared at once in a Python worker.
TILE_CELLS = 2_000_000
NO_LETTER = 0xFFFFFFFF
LINK = "word string, n long, near string, near_n long"


def letter_runs(docs: DataFrame) -> DataFrame:
    """One row per run of Latin letters in each text: ``doc_id`` and ``word``, A-Z in lower case."""
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    runs = F.regexp_extract_all(lower, F.lit("[a-zÀ-ÿ]+"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def count_words(runs: DataFrame, least_letters: int = LEAST_LETTERS,
                least_count: int = LEAST_COUNT) -> DataFrame:
    """Distinct ``word`` values with their number of rows ``n``, without short and rare ones."""
    return (runs.where(F.length("word") >= least_letters)
            .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count))


def _stretches(shorter_by: int) -> str:
    """Keys of a word in pairs whose longer word has ``shorter_by`` characters more."""
    longer = f"length(word) + {shorter_by}"
    width = f"greatest(2, ({longer} + 15) div 16)"
    after = f"least(first + {width}, {longer})"
    return f"""transform(sequence(0, {longer} - 1, {width}), first -> struct(
        xxhash64(substr(word, 1, first), substr(word, {after} - {shorter_by} + 1)) AS key,
        {longer} AS longer, first, {after} AS after))"""


def _tiles(words: DataFrame, tile_words: int) -> DataFrame:
    """Words dealt to the tiles in which they meet others, each tile in one partition."""
    keyed = (words.where("word != ''")
             .select("word", "n", F.expr(f"inline(concat({_stretches(0)}, {_stretches(1)}))")))
    group = Window.partitionBy("key", "longer", "first")
    numbered = keyed.select(
        "*", F.count("*").over(group).alias("members"),
        F.floor((F.row_number().over(group.orderBy("word")) - 1) / tile_words).alias("part"))
    last = F.floor((F.col("members") - 1) / tile_words)
    met = (numbered.where("members > 1")
           .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), last)))
           .withColumn("tile", F.xxhash64("key", "longer", "first", F.least("part", "other"),
                                          F.greatest("part", "other"))))
    return (met.select("tile", "longer", "first", "after", "part",
                       (F.col("part") != F.col("other")).alias("mixed"), "word", "n")
            .repartition("tile").sortWithinPartitions("tile", "longer", "first"))


def _code_points(words: list[str], width: int, at_end: bool) -> np.ndarray:
    """One row of code points per word, padded at the end, or at the start with ``at_end``."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))[:, None]
    places = np.arange(width)
    matrix = np.full((len(words), width), NO_LETTER, "<u4")
    matrix[places >= width - lengths if at_end else places < lengths] = np.frombuffer(
        "".join(words).encode("utf-32-le"), "<u4")
    return matrix


def _pairs(ends: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of all pairs within groups, about ``most`` at a time.

    ``ends`` holds, for each row, where its group ends.
    """
    partners = ends - np.arange(len(ends)) - 1
    total = np.cumsum(partners)
    first = 0
    while first < len(ends):
        done = total[first] - partners[first]
        last = max(first + 1, int(np.searchsorted(total, done + most, "right")))
        each = partners[first:last]
        one = np.repeat(np.arange(first, last), each)
        yield one, one + 1 + np.arange(len(one)) - np.repeat(np.cumsum(each) - each, each)
        first = last


def _compare(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """Near pairs among words of the same tile."""
    tile, longer, first, after, part, mixed = (
        rows[name].to_numpy() for name in ("tile", "longer", "first", "after", "part", "mixed"))
    for length in np.unique(longer):
        chosen = np.flatnonzero(longer == length)
        words = rows["word"].take(pa.array(chosen)).to_pylist()
        starts = np.flatnonzero(np.r_[True, (np.diff(tile[chosen]) != 0)
                                      | (np.diff(first[chosen]) != 0)])
        sizes = np.diff(np.r_[starts, len(chosen)])
        ahead = _code_points(words, length, at_end=False)
        behind = _code_points(words, length, at_end=True)[:, ::-1]
        whole = ahead[:, -1] != NO_LETTER
        for a, b in _pairs(np.repeat(starts + sizes, sizes), max(1, TILE_CELLS // int(length))):
            i, j = chosen[a], chosen[b]
            wanted = (whole[a] | whole[b]) & ((part[i] != part[j]) == mixed[i])
            a, b, i, j = a[wanted], b[wanted], i[wanted], j[wanted]
            start = (ahead[a] == ahead[b]).argmin(axis=1)
            end = (behind[a] == behind[b]).argmin(axis=1)
            near = (start + end >= length - 1) & (start >= first[i]) & (start < after[i])
            i, j = pa.array(i[near]), pa.array(j[near])
            found = [rows[name].take(at).combine_chunks() for at in (i, j) for name in ("word", "n")]
            yield pa.RecordBatch.from_arrays(found, ["word", "n", "near", "near_n"])


def _compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare tile by tile; a tile that goes on in the next batch waits for it."""
    waiting = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        if waiting is not None:
            rows = pa.concat_tables([waiting, rows]).combine_chunks()
        if rows.num_rows:
            tile = rows["tile"].to_numpy()
            complete = int(np.searchsorted(tile, tile[-1]))
            yield from _compare(rows.slice(0, complete))
            waiting = rows.slice(complete)
    if waiting is not None:
        yield from _compare(waiting)


def near_words(words: DataFrame, tile_words: int = TILE_WORDS) -> DataFrame:
    """All pairs of near words, once each, as ``word``, ``n``, ``near`` and ``near_n``.

    ``words`` has distinct words ``word`` with their counts ``n``.
    """
    ship_package(words.sparkSession)
    return _tiles(words.select("word", "n"), tile_words).mapInArrow(_compare_tiles, LINK)


def _roots(forms: DataFrame, work_dir: str) -> DataFrame:
    """The last form reached from each word (``word``, ``root``).

    Each round doubles the steps taken. Counts grow at least by the dominance at
    every step, so few rounds settle all words.
    """
    number, last = 0, None
    reached = materialize(forms.select("word", F.col("form").alias("root")), f"{work_dir}/0")
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        number += 1
        joined = materialize(reached.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"),
            F.col("next").isNotNull().alias("moved")), f"{work_dir}/{number}")
        reached = joined.select("word", "root")
        if not joined.where("moved").limit(1).count():
            return reached


def group_variants(words: DataFrame, work_dir: str, dominance: int = DOMINANCE) -> DataFrame:
    """The usual form of each word.

    ``words`` has distinct words ``word`` with their counts ``n``. Adds ``n_near``
    (number of near words), ``form`` (the near word that occurs most, the smallest
    of equals, if it occurs at least ``dominance`` times as often; else null),
    ``form_n`` (its count) and ``root`` (the word reached by following forms).
    Written intermediate tables go to ``work_dir``.
    """
    words = materialize(words.select("word", "n"), f"{work_dir}/words")
    links = near_words(words)
    both = links.select(F.expr("""inline(array(
        struct(word, near, near_n), struct(near AS word, word AS near, n AS near_n)))"""))
    most = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("most")
    near = both.groupBy("word").agg(F.count("*").alias("n_near"), most)
    usual = F.col("n") * dominance <= -F.col("most.less")
    judged = materialize(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("most.near")).alias("form"),
        F.when(usual, -F.col("most.less")).alias("form_n")), f"{work_dir}/judged")
    roots = _roots(judged.where("form IS NOT NULL"), f"{work_dir}/roots")
    return judged.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
