"""Corpus operators against plain Python versions, held-out labels and an exact round trip."""

import random
import re
from collections import Counter

import corpus_pipeline
from pyspark.sql import functions as F

from tests.conftest import sf_dir
from tickcast.llm import language, near_dup, quality, sharding

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _made_up_texts(n: int) -> list[str | None]:
    """Random words over few values, so that lines, windows and whole texts repeat."""
    rng = random.Random(5)
    words = ["a", "B|", "#c", "dé", "😀", "the", "$1", "\x1c"]
    gaps = [" ", " ", " ", "\n", "\t", "\r\n", "  "]
    texts = ["".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.randint(0, 60)))
             for _ in range(n - 3)]
    return [*texts, None, "", texts[0]]


def _measures(text: str | None) -> tuple[int, int, int, int, int]:
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    found = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if found[w] > 1 for j in range(i, i + 3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated))


def test_quality_measures(spark):
    texts = _made_up_texts(200)
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string")
    got = {r.document.doc_id: r for r in quality.judge(docs).collect()}
    for i, text in enumerate(texts):
        r, want = got[i], _measures(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (r.base_failed and r.kept)


def _components(texts: list[str | None], words_each: int) -> list[int]:
    sets = []
    for text in texts:
        words = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        words = WORD.findall(words)
        each = min(words_each, len(words))
        sets.append({tuple(words[i:i + each]) for i in range(len(words) - each + 1)} if words
                    else set())
    group = list(range(len(texts)))
    for i, one in enumerate(sets):
        for j in range(i):
            if one and 100 * len(one & sets[j]) >= 80 * len(one | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_near_duplicate_groups(spark, monkeypatch):
    rng = random.Random(6)
    texts = [None, "", " \n", "One", "one", "Two words", "two WORDS"]
    for _ in range(12):  # made-up texts, each with copies that differ in 0 to 14 of 80 words
        words = [f"w{rng.randint(0, 500)}" for _ in range(80)]
        for changes in range(0, 15, 2):
            copy = words.copy()
            for at in rng.sample(range(80), changes):
                copy[at] = "X"
            texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    want = _components(texts, 2)
    assert 12 < len(set(want)) < len(texts) - 12
    for block in (near_dup.BLOCK_SHINGLES, 150):  # whole groups, and groups cut into blocks
        monkeypatch.setattr(near_dup, "BLOCK_SHINGLES", block)
        got = {r.doc_id: r.component_id for r in near_dup.near_duplicates(docs, 2).collect()}
        assert [got[i] for i in range(len(texts))] == want


def test_held_out_languages(spark):
    truth = spark.read.parquet(f"{sf_dir()}/documents.parquet").select("doc_id", "lang")
    found = language.language_report_job(spark, sf_dir()).where("held_out AND lang_pred <> 'und'")
    right = found.join(truth.where("lang IS NOT NULL"), "doc_id").agg(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert right > 0.97


def test_slots_are_gapless(spark, tmp_path):
    rows = spark.range(1000).select((F.col("id") % 7).alias("doc_id"))  # few, repeated ids
    placed = sharding.place(rows, sharding.ShardTree.even(3), "shard")
    slots = sharding.number_slots(placed, str(tmp_path / "slots"), rows_per_block=90)
    by_shard = slots.groupBy("shard").agg(F.sort_array(F.collect_list("slot")).alias("s")).collect()
    assert sum(len(r.s) for r in by_shard) == 1000
    assert all(r.s == list(range(len(r.s))) for r in by_shard)


def test_pipeline_keeps_known_documents_once(spark):
    tables = sf_dir("sf0.001")
    known = {r.doc_id for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    rows = corpus_pipeline.run(spark, tables).collect()
    kept = [r.doc_id for r in rows]
    assert 0 < len(kept) == len(set(kept)) < len(known) and set(kept) <= known
    assert all(r.decodes and r.n_tokens == len(r.token_ids) > 0 for r in rows)
