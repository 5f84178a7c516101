"""Operators where a corpus is unkind: used-up numbers, shared templates, clashing columns."""

import random

from pyspark.sql import functions as F

from tickcast.llm import near_dup, sharding, surrogates, warc
from tickcast.session import new_run_dir


def test_a_used_up_exchange_still_gets_distinct_surrogates(spark, tmp_path):
    # Made-up numbers: every one that the fictional exchange has.
    entities = spark.range(10_000).select(
        F.lit("phone").alias("kind"), F.format_string("+1-555-%04d", "id").alias("entity"))
    some = spark.range(300).select(F.lit("address").alias("kind"), F.format_string(
        "10.0.%d.%d", F.floor(F.col("id") / 256), F.col("id") % 256).alias("entity"))
    found = surrogates.assign_surrogates(entities.union(some), "key", str(tmp_path / "a")).toPandas()
    assert len(found) == found.entity.nunique() == found.surrogate.nunique() == 10_300
    assert not set(found.entity) & set(found.surrogate)
    phones = found[found.kind == "phone"].surrogate
    assert phones.str.fullmatch(r"\+1-\d{3}-\d{4}").all()


def test_pages_with_a_common_template_are_not_candidates(spark):
    rng = random.Random(9)
    template = [f"t{i}" for i in range(100)]
    texts = [" ".join(template + [f"w{rng.randrange(10**6)}" for _ in range(100)])
             for _ in range(400)]
    texts += [texts[0] + " more", texts[1] + " more"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    prints = docs.select("doc_id", F.lit(0).cast("long").alias("text_hash"),
                         F.col("text").cast("binary").alias("text")).mapInArrow(
        near_dup._fingerprint(2), "doc_id long, text_hash long, n_shingles long, node binary, "
        "bands array<long>, signature binary")
    shared = prints.select(F.explode("bands").alias("band")).groupBy("band").count()
    assert shared.agg(F.max("count")).first()[0] > 5
    assert near_dup.candidate_links(prints, 80).distinct().count() < 10
    groups = {r.doc_id: r.component_id for r in near_dup.near_duplicates(docs, 2).collect()}
    assert groups == {i: {400: 0, 401: 1}.get(i, i) for i in range(402)}


def test_archives_are_read_once(spark, tmp_path, monkeypatch):
    rng = random.Random(4)
    pages = spark.createDataFrame(
        [(i, "http://a.example", "".join(rng.choices("abcdefgh <>", k=rng.choice([10, 900, 9_000]))))
         for i in range(3_000)], "page_id long, url string, html string")
    folder = new_run_dir(spark, "archives")
    written = warc.write_archives(warc.page_records(pages).coalesce(1), folder).collect()
    read, found, opened = [], [], warc._open

    class Counted:
        def __init__(self, file):
            self.file, self.seek = file, file.seek

        def read(self, size):
            data = self.file.read(size)
            read.append(len(data))
            return data

        def __enter__(self):
            return self

        def __exit__(self, *error):
            self.file.close()

    class Store:
        def __init__(self, store):
            self.store = store

        def open_input_file(self, name):
            return Counted(self.store.open_input_file(name))

    def counted(path):
        store, name = opened(path)
        return Store(store), name

    monkeypatch.setattr(warc, "_open", counted)
    total = sum(a.bytes for a in written)
    for archive in written:
        for start in range(0, archive.bytes, 1 << 20):
            found += [r["record_id"] for r in warc.read_range(archive.path, start, start + (1 << 20))]
    assert len(found) == len(set(found)) == 3_000
    assert total > 3 << 20 and sum(read) <= 2 * total


def test_slots_keep_columns_of_any_name(spark, tmp_path):
    rows = spark.range(50).selectExpr("id AS doc_id", "cast(id % 3 AS int) AS shard", "7 AS start",
                                      "8 AS block", "9 AS within", "1 AS slot", "2 AS rows", "3 AS row")
    got = sharding.number_slots(rows, str(tmp_path / "a"), rows_per_block=10).toPandas()
    assert set(got.columns) == set(rows.columns)
    assert (got[["start", "block", "within", "rows", "row"]] == [7, 8, 9, 2, 3]).all().all()
    for _, slots in got.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))
