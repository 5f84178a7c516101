"""Best-fit packing of token sequences with a fixed number of open bins.

Training reads sequences of at most ``size`` tokens. Documents are placed as
they come: into the open sequence whose free space fits most tightly, else into
a new one. A bitset has one bit for each amount of free space that some open
sequence has, so the tightest fit is its lowest set bit at or above the length.
When ``open_bins`` sequences are open and another is needed, the fullest closes.

Every task packs its own documents, so the sequences still open at its end are
part-filled. The pieces in them are then packed again in the same way, longest
first.

A null text counts as empty, and an empty text holds only the end token. Equal
documents and repeated ids are packed like any others. Columns other than
``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import json
import math
import os
import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from tokenizers import Tokenizer

from tickcast.llm.bpe import byte_characters
from tickcast.llm.tables import read_corpus
from tickcast.session import materialize, new_run_dir, ship_package

VOCABULARY_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_TOKEN = 1
OPEN_BINS = 1024
# Pieces of part-filled sequences that one task of the second pass packs.
LEFTOVERS_PER_TASK = 100_000
# Added to the sequence numbers of the second pass.
SECOND_PASS = 1 << 62
# A Python worker remembers the ids of this many recent words.
REMEMBERED_WORDS = 500_000
LONGEST_REMEMBERED = 64
ROWS_PER_BATCH = 8_192

PIECE = T.StructType([
    T.StructField("piece", T.IntegerType()),
    T.StructField("start", T.LongType()),
    T.StructField("length", T.LongType()),
    T.StructField("ids_crc32", T.LongType()),
    T.StructField("ids", T.BinaryType()),
    T.StructField("sequence_id", T.LongType()),
    T.StructField("offset", T.LongType()),
    T.StructField("closed", T.BooleanType()),
])


class OpenBins:
    """Part-filled sequences of one task, found by their free space."""

    def __init__(self, size: int, most: int, first_id: int = 0):
        self.size, self.most, self.next_id = size, most, first_id
        self._free = 0  # bit f is set while a sequence with f free places is open
        self._by_free: dict[int, list[tuple[int, list]]] = {}
        self._open = 0

    def _take(self, free: int) -> tuple[int, list]:
        bins = self._by_free[free]
        taken = bins.pop()
        if not bins:
            del self._by_free[free]
            self._free ^= 1 << free
        self._open -= 1
        return taken

    def place(self, length: int, item: tuple) -> list[tuple[int, list]]:
        """Place an item; return the sequences that this closes, as (id, [(offset, item)])."""
        closed = []
        fitting = self._free >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            number, items = self._take(free)
        else:
            if self._open >= self.most:
                closed.append(self._take((self._free & -self._free).bit_length() - 1))
            free, number, items = self.size, self.next_id, []
            self.next_id += 1
        items.append((self.size - free, item))
        free -= length
        if free:
            self._by_free.setdefault(free, []).append((number, items))
            self._free |= 1 << free
            self._open += 1
        else:
            closed.append((number, items))
        return closed

    def rest(self) -> list[tuple[int, list]]:
        """The sequences that are still open."""
        return [one for bins in self._by_free.values() for one in bins]


class WordIds(dict):
    """Token ids of text parts between spaces, as little-endian unsigned 32-bit numbers.

    The vocabulary's tokens never span white space, so the ids of a text are
    those of its parts in a row. A part is normalised and cut by the rules that
    the vocabulary file states, and the ``tokenizers`` library merges each cut.
    """

    def __init__(self, vocabulary: str):
        super().__init__({"": b""})
        tokenizer = Tokenizer.from_str(vocabulary)
        self._normal = tokenizer.normalizer.normalize_str
        self._merge = tokenizer.model.tokenize
        cut = json.loads(vocabulary)["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self._cut = regex.compile(cut.replace(r"\s", r"\p{White_Space}")).findall
        self._shown = dict(enumerate(byte_characters()))
        self._packed = [struct.pack("<I", i) for i in range(tokenizer.get_vocab_size())]
        self._merged: dict[str, bytes] = {}

    def _cut_ids(self, cut: str) -> bytes:
        ids = self._merged.get(cut)
        if ids is None:
            shown = cut.encode().decode("latin-1").translate(self._shown)
            ids = b"".join([self._packed[token.id] for token in self._merge(shown)])
            if len(cut) <= LONGEST_REMEMBERED:
                self._merged[cut] = ids
        return ids

    def __missing__(self, part: str) -> bytes:
        # Up to U+00FF, the vocabulary's normal form only differs in case.
        normal = part.lower() if part.isascii() or max(part) < "Ā" else self._normal(part)
        if normal.isalpha():
            ids = self._cut_ids(normal)
        else:
            ids = b"".join(map(self._cut_ids, self._cut(normal)))
        if len(part) <= LONGEST_REMEMBERED:
            self[part] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a whole text."""
        if len(self) > REMEMBERED_WORDS:
            self.clear()
            self._merged.clear()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=2)
def _worker_ids(vocabulary: str) -> WordIds:
    return WordIds(vocabulary)


def _first_id() -> int:
    """Sequence numbers of this task start here; no two tasks of a pass share one."""
    return TaskContext.get().partitionId() << 32


def _place_all(items: Iterator[tuple], bins: OpenBins, kinds: pa.Schema
               ) -> Iterator[pa.RecordBatch]:
    """Pack items (their length in the fourth place); rows leave once their sequence closes."""
    rows: list[tuple] = []

    def batches(least: int) -> Iterator[pa.RecordBatch]:
        while len(rows) >= least:
            columns = zip(zip(*rows[:ROWS_PER_BATCH]), kinds)
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, field.type) for values, field in columns], schema=kinds)
            del rows[:ROWS_PER_BATCH]

    for item in items:
        for number, placed in bins.place(item[3], item):
            rows.extend((*one, number, offset, True) for offset, one in placed)
        yield from batches(ROWS_PER_BATCH)
    for number, placed in bins.rest():
        rows.extend((*one, number, offset, False) for offset, one in placed)
    yield from batches(1)


def pack_documents(docs: DataFrame, work_dir: str, vocabulary_path: str | None = None,
                   size: int = SEQUENCE_TOKENS, end_token: int = END_TOKEN,
                   open_bins: int = OPEN_BINS, keep_ids: bool = True) -> DataFrame:
    """Pack all documents into sequences of at most ``size`` tokens.

    A document's tokens are those of its text and ``end_token``. Only documents
    longer than ``size`` are cut, into pieces of ``size`` tokens and a rest.
    Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (the
    document's tokens before it), ``length``, ``ids_crc32``, ``ids`` (little-
    endian unsigned 32-bit numbers; null unless ``keep_ids``), ``sequence_id``
    and ``offset`` (its place in that sequence). Joined by offset, the pieces of
    a sequence leave no gap. Placements are written to ``work_dir``.

    The vocabulary file is read by Spark's driver and sent to the executors.
    """
    spark = docs.sparkSession
    ship_package(spark)
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    with open(path, encoding="utf-8") as file:
        vocabulary = spark.sparkContext.broadcast(file.read())
    schema = T.StructType([docs.schema["doc_id"], *PIECE])
    kinds = to_arrow_schema(schema)
    end = np.array([end_token], "<u4").tobytes()

    def pieces(batch: pa.RecordBatch) -> Iterator[tuple]:
        encode = _worker_ids(vocabulary.value).encode
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            ids = encode(text.as_py() or "") + end
            for number, start in enumerate(range(0, len(ids), 4 * size)):
                part = ids[start:start + 4 * size]
                yield (doc_id, number, start // 4, len(part) // 4, zlib.crc32(part),
                       part if keep_ids else None)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = (item for batch in batches for item in pieces(batch))
        return _place_all(items, OpenBins(size, open_bins, _first_id()), kinds)

    def repack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = (item for batch in batches
                 for item in zip(*(column.to_pylist() for column in batch.columns)))
        return _place_all(items, OpenBins(size, open_bins, _first_id() + SECOND_PASS), kinds)

    placed = materialize(docs.select("doc_id", "text").mapInArrow(pack, schema),
                         f"{work_dir}/placed")
    left = placed.where("NOT closed").drop("sequence_id", "offset", "closed")
    tasks = max(1, math.ceil(left.count() / LEFTOVERS_PER_TASK))
    longest_first = (left.repartition(tasks)
                     .sortWithinPartitions(F.desc("length"), "doc_id", "piece"))
    repacked = materialize(longest_first.mapInArrow(repack, schema), f"{work_dir}/repacked")
    return placed.where("closed").union(repacked).drop("closed")


def packed_pieces_job(spark: SparkSession, tables_dir: str,
                      vocabulary_path: str | None = None) -> DataFrame:
    """Place of every piece of every document in the packed sequences."""
    docs = read_corpus(spark, tables_dir, "documents")
    packed = pack_documents(docs, new_run_dir(spark, "packing"), vocabulary_path, keep_ids=False)
    return packed.drop("ids")
