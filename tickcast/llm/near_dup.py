"""Group near-duplicate documents with b-bit MinHash.

A document's shingles are its distinct runs of consecutive words (ASCII
letters in lower case, words split at ASCII white space). Documents are linked
if their shingle sets overlap by ``SIMILARITY`` percent or more (Jaccard), and
groups are the connected components of those links.

1. Every document gets ``BANDS * ROWS`` minima. Each band of ``ROWS`` minima
   is a bucket key; of all minima only ``BITS`` low bits are kept, packed into
   a signature. Two sets at the limit share no bucket once in 20 million
   times; more similar ones, far more rarely.
2. Documents with equal sets count once from here on. Those that share a bucket
   are compared by signature: bit counts, corrected for chance collisions. Pairs
   that may reach the limit, directly or through others, form candidate groups;
   a template that pages merely have in common forms none.
3. Within a candidate group, such pairs are confirmed on the full sets unless
   already connected.

Large buckets and groups are cut into blocks, and each pair of blocks is compared
in a place of its own, so no pair is missed.

A text of fewer words than a shingle is one shingle as a whole. Null texts and
texts without words have no shingles and are linked with nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickcast.llm.graph import connected_components
from tickcast.llm.tables import read_corpus
from tickcast.session import materialize, new_run_dir, ship_package

SIMILARITY = 80
SHINGLE_WORDS = 5
BANDS, ROWS, BITS = 32, 4, 4
MINIMA = BANDS * ROWS
# Five standard deviations of the estimate below the limit.
ESTIMATE_MARGIN = 0.18
# Shingles of a candidate group that one task compares with as many others.
BLOCK_SHINGLES = 1_000_000
# Signatures of a bucket that are compared at once with as many others.
BLOCK_SIGNATURES = 4_096

_rng = np.random.default_rng(20)
_FACTORS = _rng.integers(1, 2**32, (MINIMA, 1), dtype=np.uint32) | np.uint32(1)
_SHIFTS = _rng.integers(1, 2**32, (MINIMA, 1), dtype=np.uint32)
_MIX = np.uint64(0x9E3779B97F4A7C15)
_SPREAD = np.uint64(0xC2B2AE3D27D4EB4F)


def shingle_hashes(text: bytes | None, words_each: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a UTF-8 text's shingles."""
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    each = min(words_each, len(words))
    mixed = hashes[:len(words) - each + 1] + np.uint64(each)
    for i in range(1, each):
        mixed = (mixed * _MIX ^ mixed >> np.uint64(31)) + hashes[i:i + len(mixed)]
    mixed = (mixed ^ mixed >> np.uint64(32)) * _SPREAD
    return np.unique(mixed ^ mixed >> np.uint64(29))


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of every hash function over a set of shingles."""
    low = np.full(MINIMA, 2**32 - 1, np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(values), 1024):
        piece = values[start:start + 1024] * _FACTORS
        piece += _SHIFTS
        np.minimum(low, piece.min(axis=1), out=low)
    return low


def pack_bits(low: np.ndarray) -> bytes:
    """``BITS`` low bits of every mixed minimum, one bit plane after another."""
    mixed = (low * np.uint32(2654435761)) >> np.uint32(32 - BITS)
    return np.packbits((mixed >> np.arange(BITS, dtype=np.uint32)[:, None]) & 1, axis=1).tobytes()


def estimated_similarity(one: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Jaccard estimates of one signature against rows of others (uint64 planes)."""
    differ = np.bitwise_or.reduce((one ^ many).reshape(len(many), BITS, -1), axis=1)
    agree = 1 - np.bitwise_count(differ).sum(axis=1) / MINIMA
    chance = 2.0 ** -BITS
    return (agree - chance) / (1 - chance)


def _fingerprint(words_each: int):
    kind = pa.schema([("doc_id", pa.int64()), ("text_hash", pa.int64()), ("n_shingles", pa.int64()),
                      ("node", pa.binary()), ("bands", pa.list_(pa.int64())),
                      ("signature", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, nodes, bands, signatures = [], [], [], []
            for text in batch.column("text"):
                shingles = shingle_hashes(text.as_py(), words_each)
                counts.append(len(shingles))
                if not len(shingles):
                    nodes.append(None), bands.append(None), signatures.append(None)
                    continue
                low = minima(shingles)
                nodes.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                signatures.append(pack_bits(low))
                bands.append([xxhash.xxh3_64_intdigest(band.tobytes(), seed=i) - 2**63
                              for i, band in enumerate(low.reshape(BANDS, ROWS))])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_hash"), pa.array(counts, pa.int64()),
                 pa.array(nodes, pa.binary()), pa.array(bands, pa.list_(pa.int64())),
                 pa.array(signatures, pa.binary())], schema=kind)

    return run


def link_group(nodes: list[bytes], signatures: np.ndarray, sets: list[np.ndarray],
               similarity: int, block: np.ndarray | None = None) -> list[tuple[bytes, bytes]]:
    """Links that connect what is connected among some documents.

    With ``block`` (0 or 1 for each), only pairs across the two blocks are compared.
    """
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    _, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    present = np.zeros(numbers.max() + 1, np.int32)
    group, links = np.arange(len(nodes)), []
    for i in range(len(nodes) - 1):
        later = np.arange(i + 1, len(nodes))
        open_ = group[later] != group[i]
        # Sizes further apart than the limit allow cannot reach it.
        open_ &= 100 * np.minimum(sizes[later], sizes[i]) >= similarity * np.maximum(
            sizes[later], sizes[i])
        if block is not None:
            open_ &= block[later] != block[i]
        later = later[open_]
        if len(later):
            guess = estimated_similarity(signatures[i], signatures[later])
            later = later[guess >= similarity / 100 - ESTIMATE_MARGIN]
        if not len(later):
            continue
        mine = numbers[starts[i]:starts[i] + sizes[i]]
        present[mine] = 1
        if len(later) > 50:
            shared = np.add.reduceat(present[numbers], starts)[later]
        else:
            shared = np.array([present[numbers[starts[j]:starts[j] + sizes[j]]].sum()
                               for j in later])
        present[mine] = 0
        alike = later[100 * shared >= similarity * (sizes[i] + sizes[later] - shared)]
        for j in alike:
            if group[j] != group[i]:
                links.append((nodes[i], nodes[j]))
                group[group == group[j]] = group[i]
    return links


def alike_signatures(signatures: np.ndarray, similarity: int, block: np.ndarray | None = None
                     ) -> list[tuple[int, int]]:
    """Pairs of rows that connect all those whose estimates may reach the limit.

    With ``block`` (0 or 1 for each), only pairs across the two blocks are compared.
    """
    group, links = np.arange(len(signatures)), []
    for i in range(len(signatures) - 1):
        later = np.flatnonzero(group[i + 1:] != group[i]) + i + 1
        if block is not None:
            later = later[block[later] != block[i]]
        if not len(later):
            continue
        guess = estimated_similarity(signatures[i], signatures[later])
        for j in later[guess >= similarity / 100 - ESTIMATE_MARGIN]:
            if group[j] != group[i]:
                links.append((i, int(j)))
                group[group == group[j]] = group[i]
    return links


def _compare_buckets(similarity: int):
    """Link alike documents in each run of rows with one ``cell``."""
    def compare(rows: pa.Table) -> pa.RecordBatch:
        cells, blocks = rows["cell"].to_numpy(), rows["block"].to_numpy()
        signatures = np.stack([np.frombuffer(s.as_py(), np.uint64) for s in rows["signature"]])
        starts = np.flatnonzero(np.r_[True, np.diff(cells) != 0, True])
        links = []
        for start, end in zip(starts[:-1], starts[1:]):
            block = blocks[start:end]
            across = (block != block.min()).astype(int) if block.min() != block.max() else None
            links += [(start + i, start + j) for i, j in
                      alike_signatures(signatures[start:end], similarity, across)]
        nodes = rows["node"].combine_chunks()
        ends = np.array(links, np.int64).reshape(-1, 2).T
        return pa.RecordBatch.from_arrays([nodes.take(pa.array(at)) for at in ends], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None  # the last cell of a batch may go on in the next one
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            rows = rows if waiting is None else pa.concat_tables([waiting, rows])
            if rows.num_rows:
                cells = rows["cell"].to_numpy()
                complete = int(np.searchsorted(cells, cells[-1]))
                if complete:
                    yield compare(rows.slice(0, complete))
                waiting = rows.slice(complete)
        if waiting is not None:
            yield compare(waiting)

    return run


def candidate_links(prints: DataFrame, similarity: int) -> DataFrame:
    """Links (``a``, ``b``) between nodes that share a bucket and may reach the limit.

    ``prints`` has ``node``, ``bands`` and ``signature``; equal nodes are one.
    Buckets with the same members, as copies have in most bands, are compared once.
    """
    nodes = prints.where("node IS NOT NULL").select("node", "bands", "signature").dropDuplicates(
        ["node"])
    banded = nodes.select("node", F.explode("bands").alias("band"))
    members = F.xxhash64("node").cast("decimal(20,0)")
    buckets = (banded.groupBy("band").agg(F.count("*").alias("size"), F.sum(members).alias("sum"),
                                          F.min("node").alias("first"))
               .where("size > 1").groupBy("first", "size", "sum").agg(F.min("band").alias("band")))
    blocks = F.ceil(F.col("size") / BLOCK_SIGNATURES).cast("int")
    placed = (banded.join(buckets.select("band", blocks.alias("blocks")), "band")
              .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    cell = F.xxhash64("band", F.least("block", "other"), F.greatest("block", "other"))
    rows = placed.select("node", "block", cell.alias("cell")).join(
        nodes.select("node", "signature"), "node")
    return (rows.repartition("cell").sortWithinPartitions("cell")
            .mapInArrow(_compare_buckets(similarity), "a binary, b binary"))


def _compare_cells(words_each: int, similarity: int):
    def run(table: pa.Table) -> pa.Table:
        signatures = np.stack([np.frombuffer(s.as_py(), np.uint64) for s in table["signature"]])
        sets = [shingle_hashes(t.as_py(), words_each) for t in table["text"]]
        blocks = table["block"].to_numpy()
        across = (blocks != blocks.min()).astype(int) if blocks.min() != blocks.max() else None
        links = link_group(table["node"].to_pylist(), signatures, sets, similarity, across)
        return pa.table({"a": pa.array([a for a, _ in links], pa.binary()),
                         "b": pa.array([b for _, b in links], pa.binary())})

    return run


def near_duplicates(docs: DataFrame, words_each: int = SHINGLE_WORDS,
                    similarity: int = SIMILARITY) -> DataFrame:
    """One row per document with its group.

    Returns ``doc_id``, ``text_hash`` (``xxhash64`` of the text), ``n_shingles``,
    ``component_id`` (the group's smallest ``doc_id``; a null id counts only
    where there is no other) and ``group_key`` (equal within a group; null
    without shingles). ``doc_id`` is a whole number.
    """
    spark = docs.sparkSession
    ship_package(spark)
    work = new_run_dir(spark, "near-duplicates")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        F.xxhash64("text").alias("text_hash"),
                        F.col("text").cast("binary").alias("text"))
    prints = materialize(texts.mapInArrow(
        _fingerprint(words_each), "doc_id long, text_hash long, n_shingles long, node binary, "
        "bands array<long>, signature binary"), f"{work}/fingerprints")

    groups = connected_components(candidate_links(prints, similarity), f"{work}/candidates")

    # One row of documents stands for each distinct set.
    found = (prints.where("node IS NOT NULL").groupBy("node").agg(
        F.min(F.struct("text_hash", "doc_id", "n_shingles", "signature")).alias("one")))
    members = materialize(groups.join(found, "node").select(
        "node", "root", "one.text_hash", "one.n_shingles", "one.signature"), f"{work}/members")
    blocks = members.groupBy("root").agg(
        F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    placed = members.join(blocks, "root").withColumn(
        "block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    whole = texts.join(placed, "text_hash").dropDuplicates(["node"])
    cells = whole.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "root", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        "block", "node", "signature", "text")
    links = cells.groupBy("root", "low", "high").applyInArrow(
        _compare_cells(words_each, similarity), "a binary, b binary")
    components = connected_components(links, f"{work}/links")

    grouped = prints.drop("bands", "signature").join(components, "node", "left").withColumn(
        "group_key", F.coalesce("root", "node"))
    smallest = grouped.where("root IS NOT NULL").groupBy("root").agg(
        F.min("doc_id").alias("smallest"))
    copies = grouped.where("root IS NULL AND node IS NOT NULL").groupBy("node").agg(
        F.min("doc_id").alias("smallest"))
    firsts = smallest.withColumnRenamed("root", "group_key").union(
        copies.withColumnRenamed("node", "group_key"))
    return grouped.join(firsts, "group_key", "left").select(
        "doc_id", "text_hash", "n_shingles",
        F.coalesce("smallest", "doc_id").alias("component_id"), "group_key")


def keep_one_of_each(docs: DataFrame, words_each: int = SHINGLE_WORDS,
                     similarity: int = SIMILARITY) -> DataFrame:
    """The documents with one left of every group, and those without shingles.

    The one with the smallest ``doc_id`` stays; of rows that share it, one.
    """
    found = near_duplicates(docs, words_each, similarity)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")
    stay = (found.where("group_key IS NOT NULL").groupBy("group_key")
            .agg(F.min(order).alias("one")).select("one.doc_id", "one.text_hash"))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("id"),
                       F.xxhash64("text").alias("hash"))
    same = rows["id"].eqNullSafe(stay["doc_id"]) & (rows["hash"] == stay["text_hash"])
    first = rows.join(stay, same, "left_semi").dropDuplicates(["id", "hash"])
    blank = ~F.coalesce(F.col("row.text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    return first.union(rows.where(blank)).select("row.*")


def near_duplicate_report_job(spark: SparkSession, tables_dir: str, words_each: int = 2
                              ) -> DataFrame:
    """Group of every document, linking those that share 80 % of their word pairs."""
    found = near_duplicates(read_corpus(spark, tables_dir, "documents"), words_each)
    return found.select("doc_id", "n_shingles", "component_id",
                        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
