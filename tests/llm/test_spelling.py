"""Spelling variants against a plain comparison of all words."""

import random

import pytest

from tickcast.llm import spelling


def _near(a: str, b: str) -> bool:
    """Whether one insertion, deletion or replacement turns one word into the other."""
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _made_up_words() -> dict[str, int]:
    """Words over few letters, so that many are near; some long, with marks or emoji."""
    rng = random.Random(8)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(1, 9))) for _ in range(400)}
    for base in ("x" * 40 + "y" * 40, "😀" * 35, "ab" * 150, "q" * 3_000):
        words.add(base)
        for _ in range(12):
            at = rng.randrange(len(base))
            words |= {base[:at] + base[at + 1:], base[:at] + "z" + base[at + 1:],
                      base[:at] + "ö" + base[at:]}
    return {w: rng.choice([1, 2, 3, 30, 300, 300, 3_000]) for w in sorted(words)}


@pytest.mark.parametrize("tile_words", [spelling.TILE_WORDS, 3])
def test_forms_and_roots(spark, tmp_path, tile_words, monkeypatch):
    counts = _made_up_words()
    near = {w: [v for v in counts if _near(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        if best is not None and counts[best] >= 10 * counts[word]:
            form[word] = best

    def root(word):
        while word in form:
            word = form[word]
        return word

    assert len({root(w) for w in form}) > 3 and any(form[w] != root(w) for w in form)
    whole = spelling.near_words
    monkeypatch.setattr(spelling, "near_words", lambda words: whole(words, tile_words))
    words = spark.createDataFrame([(w, n, 1) for w, n in counts.items()],
                                  "word string, n long, root int")
    got = {r.word: (r.n, r.n_near, r.form, r.form_n, r.root)
           for r in spelling.group_variants(words, str(tmp_path / "a")).collect()}
    assert got == {w: (n, len(near[w]), form.get(w), counts.get(form.get(w)), root(w))
                   for w, n in counts.items()}


def test_words_are_counted_over_whole_texts(spark):
    texts = ["Übung ÜBUNG Straßen-Namen", "x1 Straßen\nstraßen " + "pad " * 50_000 + "STRAßEN",
             None, "", "123"]
    docs = spark.createDataFrame([(i, t, "w") for i, t in enumerate(texts)],
                                 "doc_id long, text string, word string")
    got = spelling.count_words(spelling.letter_runs(docs)).collect()
    assert [(r.word, r.n) for r in got] == [("straßen", 4)]


def test_no_words(spark, tmp_path):
    words = spark.createDataFrame([], "word string, n long")
    assert spelling.group_variants(words, str(tmp_path / "a")).collect() == []
