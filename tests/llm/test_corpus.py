"""Corpus operators on small made-up rows, odd ones included."""

import os
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from tickcast.llm import (bpe, decontaminate, language, line_dedup, near_dup, quality,
                          secret_scan, sharding, surrogates, warc)

SCHEMA = "doc_id long, text string, lang string, kept string"
PROSE = " ".join(f"word{i} the of and" for i in range(60))
# Nulls, blanks, a repeated row, a repeated id, one word, and a column named like a result.
ODD = [(1, PROSE, "en", "x"), (1, PROSE, "en", "x"), (2, PROSE + " end", None, None),
       (3, None, "en", "x"), (4, "", "xx", "x"), (None, " \n\t", None, None),
       (5, "single", "en", "x"), (5, "naïve Ünïcode 😀 text", "fr", "x"), (6, "a " * 30_000, "en", "x")]


@pytest.fixture(params=["odd", "empty"])
def docs(spark, request):
    return spark.createDataFrame(ODD if request.param == "odd" else [], SCHEMA)


def test_every_operator_keeps_odd_rows(spark, docs):
    n = docs.count()
    items = spark.createDataFrame([(9, "no such passage"), (None, "x"), (8, None)],
                                  "item_id long, text string")
    assert quality.judge(docs).count() == n
    assert line_dedup.remove_repeated_lines(docs).count() == n
    assert near_dup.near_duplicates(docs).count() == n
    assert decontaminate.find_contamination(docs, items).count() == n
    assert decontaminate.cut_contaminated(docs, items).columns == docs.columns
    assert surrogates.replace_personal_data(docs).count() == n
    assert secret_scan.find_document_secrets(docs).count() == n
    assert language.identify(docs, language.train(docs)).count() == n
    encoded = bpe.encode_documents(docs)
    assert encoded.where("decoded = CAST(coalesce(text, '') AS BINARY)").count() == n
    placed = sharding.place(docs, sharding.ShardTree.even(5), "shard")
    assert placed.where("shard BETWEEN 0 AND 4").count() == n
    stays = near_dup.keep_one_of_each(docs)
    assert stays.columns == docs.columns
    if n:
        # One of the three long copies stays, and all rows without words.
        assert stays.where(F.col("text").startswith("word0")).count() == 1
        assert stays.where("text IS NULL OR text RLIKE '^\\\\s*$'").count() == 3


def _prose(rng: random.Random, n_words: int) -> str:
    """Made-up text with the commonest English words."""
    common = quality.COMMON_WORDS["en"].split()
    return " ".join(rng.choice(common) if rng.random() < 0.4 else "".join(
        rng.choice("abcdefghiklmnoprstu") for _ in range(rng.randint(3, 8)))
        for _ in range(n_words)) + "."


def test_copies_of_junk_do_not_shape_a_language(spark):
    # Made-up prose, and made-up junk that fills most rows: copies, and copies with changed words.
    rng = random.Random(3)
    prose = [_prose(rng, 300) for _ in range(20)]
    junk = [f"{rng.randint(0, 10**6)}|BUY#{i}" for i in range(300)]
    copies = [" ".join(junk)] * 60
    for i in range(60):
        changed = junk.copy()
        for at in rng.sample(range(300), 10):
            changed[at] = f"NEW{i}-{at}"
        copies.append(" ".join(changed))
    repeated = ["SALE 50% " * 150 + str(i) for i in range(60)]
    docs = spark.createDataFrame([(i, text, "en") for i, text in enumerate(
        prose + copies + repeated)], "doc_id long, text string, lang string")
    kept = {r.doc_id for r in quality.keep_good_documents(docs).collect()}
    assert kept == set(range(len(prose)))


def test_long_texts_must_be_closer_to_their_language(spark):
    # Made-up prose; the last text shouts every ninth word.
    rng = random.Random(4)
    texts = [_prose(rng, 1000) for _ in range(10)]
    texts.append(" ".join(w.upper() if i % 9 == 0 else w
                          for i, w in enumerate(_prose(rng, 1000).split())))
    docs = spark.createDataFrame([(i, text, "en") for i, text in enumerate(texts)],
                                 "doc_id long, text string, lang string")
    got = {r.document.doc_id: r for r in quality.judge(docs).collect()}
    assert 0.18 < got[10].character_distance < 0.24
    assert [i for i in got if not got[i].kept] == [10]


def test_junk_without_a_reference_of_its_own_goes(spark):
    # Made-up prose and junk. Texts 20 to 23 have no language or a rare one, 24 to 30 a common
    # one without a list of words.
    rng = random.Random(5)
    junk = [" ".join(f"{rng.randint(0, 10**6)}|BUY#{i}" for i in range(300)) for _ in range(3)]
    other = [_prose(rng, 300).replace("the", "het").replace("of", "van") for _ in range(8)]
    rows = [*[(_prose(rng, 300), "en") for _ in range(20)], (other[0], None), (junk[0], None),
            (other[1], "xx"), (junk[1], "xx"), *[(text, "nl") for text in other[2:]],
            (junk[2], "nl")]
    docs = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)],
                                 "doc_id long, text string, lang string")
    kept = {r.doc_id for r in quality.keep_good_documents(docs).collect()}
    assert set(range(len(rows))) - kept == {21, 23, 30}


def test_archives_read_back_from_any_range(spark, tmp_path):
    pages = spark.createDataFrame(
        [(i, f"http://x.test/{i}\n", html) for i, html in
         enumerate(["<p>é</p>" * 40, "short", "short", None, "<p>é</p>" * 40, "z" * 300_000])],
        "page_id long, url string, html string")
    archives = warc.write_archives(warc.page_records(pages), str(tmp_path / "archives"))
    for size in (97, 1 << 20):
        got = {r.record_id: r for r in warc.read_archives(archives, size).collect()}
        assert len(got) == 6
        assert (got["urn:page:4"].record_type, got["urn:page:4"].refers_to) == (
            "revisit", "urn:page:0")
        assert got["urn:page:4"].payload_bytes == 360 and got["urn:page:4"].payload is None
        assert got["urn:page:0"].payload.decode() == "<p>é</p>" * 40
        assert got["urn:page:2"].record_type == "response" and got["urn:page:3"].payload == b""


def test_repeated_passages_go_and_short_repeats_stay(spark):
    rows = [(1, "a b\nc d\n\ne f\ng h"), (2, "new\na b\nc d\ne f\nlast"), (3, "a b\nc d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.document.doc_id: r.text for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert got == {1: rows[0][1], 2: "new\nlast", 3: rows[2][1]}


def test_copies_of_short_texts_go_and_short_common_lines_stay(spark):
    one = "a line of its own that has more than ten words"
    texts = [one, one, f"{one}\n\nand more", f"{one}\nand more", f"{one}\n\nand more",
             "see also", "see also", "see\nalso", "see\nalso"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert got == {i: texts[i] for i in (0, 2, 5, 6, 7, 8)}


def test_contamination_with_and_without_hash_set(spark):
    passage = "One two three four five six seven eight nine ten eleven"
    docs = spark.createDataFrame([(1, f"so: {passage.upper()}! bye"), (2, "one two three")],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(7, passage), (8, "bye")], "item_id long, text string")
    for limit in (0, 100):
        found = decontaminate.find_contamination(docs, items, max_hashes=limit)
        got = {r.document.doc_id: (r.n_words, r.n_hit, sorted(r["items"])) for r in found.collect()}
        assert got == {1: (13, 12, [7, 8]), 2: (3, 0, [])}
    cut = {r.doc_id: r.text for r in decontaminate.cut_contaminated(docs, items).collect()}
    assert cut == {1: "so: ", 2: "one two three"}


def test_benchmark_rows_without_an_id_count(spark):
    docs = spark.createDataFrame([(1, "so one two three"), (2, "four")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "One two"), (None, "three"), (7, "three")],
                                  "item_id long, text string")
    for limit in (0, 100):
        found = decontaminate.find_contamination(docs, items, max_hashes=limit)
        got = {r.document.doc_id: (r.n_hit, r["items"]) for r in found.collect()}
        assert got == {1: (3, [7]), 2: (0, [])}
    assert [r.doc_id for r in decontaminate.drop_contaminated(docs, items).collect()] == [2]


def test_secrets_need_their_checksum():
    # Invented credentials.
    body = "A1b2C3d4E5f6G7h8I9j0K1l2M3n4O5"
    number, tail = zlib.crc32(body.encode()), ""
    for _ in range(6):
        number, digit = divmod(number, 62)
        tail = secret_scan.BASE62[digit] + tail
    text = f"İ Password: 'abcdefghijkl' ghp_{body}{tail} ghp_{body}000000 token=short"
    kinds = [(kind, text[a:b]) for a, b, kind in secret_scan.find_secrets(text)]
    assert kinds == [("assign", "Password: 'abcdefghijkl"), ("github", f"ghp_{body}{tail}")]


def test_surrogates_are_consistent_and_distinct(spark):
    # Invented people and numbers.
    texts = ["Ask MR. JOHN SMITH or jo@site.org, card 4111111111111111.",
             "Mr. John Smith (JO@SITE.ORG) and Mrs. Ann Bell, Г-жа Анна Белая, 10.1.2.3"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    a, b = [r.text for r in surrogates.replace_personal_data(docs, "key").orderBy(
        "document.doc_id").collect()]
    assert not re.search("(?i)smith|jo@site|4111111111111111|Ann |Белая|10.1.2.3", a + b)
    assert re.search(r"MR\. (\w+ \w+)", a)[1].title() == re.search(r"Mr\. (\w+ \w+)", b)[1]
    assert re.search(r"\S+@[\w.]+\w", a)[0] == re.search(r"\((\S+@\S+)\)", b)[1].lower()


def test_short_names_follow_the_full_name_of_their_text(spark):
    # Invented people and numbers.
    texts = ["Smith came. Mr. John Smith, then Mr. Smith, SMITH and John Smith met Mrs. Smith and Smithson.",
             "Mr. Smith called (212) 555-0147 about 078-05-1120. Smith-Jones and John stay.", None, "Smith"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = surrogates.replace_personal_data(docs.union(docs), "key").orderBy("document.doc_id").collect()
    assert [r.text for r in rows[::2]] == [r.text for r in rows[1::2]]
    first, second, null, bare = [r.text for r in rows[::2]]
    full = re.fullmatch(r"(\w+) came\. Mr\. (\w+ \w+), then Mr\. (\w+), (\w+) and (\w+ \w+) met "
                        r"Mrs\. (\w+) and Smithson\.", first)
    last = full[2].split()[1]
    assert (full[1], full[3], full[4], full[5]) == (last, last, last.upper(), full[2])
    assert full[6] not in (last, "Smith") and last != "Smith"
    other = re.fullmatch(r"Mr\. (\w+) called (\(\d{3}\) 555-\d{4}) about (\d{3}-\d\d-\d{4})\. "
                         r"Smith-Jones and John stay\.", second)
    assert {other[1], other[2], other[3]}.isdisjoint({"Smith", last, "(212) 555-0147", "078-05-1120"})
    assert null is None and bare == "Smith"  # nothing shows that this is a person
    assert [r.n_replaced for r in rows[::2]] == [6, 3, 0, 0]


def test_new_shard_takes_rows_only_into_itself(spark):
    tree = sharding.ShardTree.even(11)
    rows = spark.range(4000).withColumnRenamed("id", "doc_id")
    both = sharding.place(sharding.place(rows, tree, "old"), tree.grown(), "new")
    moved = both.where("old <> new").groupBy("new").count().collect()
    assert [r.new for r in moved] == [11] and 200 < moved[0]["count"] < 500


def test_tokens_match_the_rank_file_library():
    tiktoken = pytest.importorskip("tiktoken")
    import base64
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE)
    with open(path, "rb") as file:
        raw = file.read()
    ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, raw.splitlines())}
    pattern = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
    other = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    mine = bpe.ByteBpe(raw)
    for text in ("", "  it's  naïve\x1c\x85 😀😀\n\n x", "的" * 50 + " 12345", "a" * 3000):
        ids = mine.encode(text)
        assert ids.tolist() == other.encode_ordinary(text)
        assert mine.decode(ids).decode() == text
