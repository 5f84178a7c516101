"""Byte-level BPE: encode whole texts to token ids and decode ids to bytes.

A text is cut into words by the vocabulary's split pattern. Each word's UTF-8
bytes are written as one printable character per byte and merged by the
``tokenizers`` library's BPE model, whose merges are derived from a rank file
(one ``base64-token rank`` pair a line). Decoding reverses the byte table, so
tokens that end inside a multi-byte character join up again.

A null text has no tokens, like an empty one. Every other column is kept; an
input column named as an output column is replaced.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import models

from tickcast.llm.tables import read_corpus
from tickcast.session import ship_package

SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                 r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# A Python worker remembers the ids of this many recent words, and of as many before them.
REMEMBERED_WORDS = 300_000


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1),
             *range(ord("®"), ord("ÿ") + 1)}
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)]


class ByteBpe:
    """Encoder and decoder of one rank file's vocabulary."""

    def __init__(self, rank_file: bytes):
        ranks = {base64.b64decode(token): int(rank)
                 for token, rank in map(bytes.split, rank_file.splitlines()) if token}
        by_byte = dict(enumerate(byte_characters()))
        shown = {token: token.decode("latin-1").translate(by_byte) for token in ranks}
        # Every pair of tokens that joins into a token is a merge, lowest rank first.
        merges = [(shown[token[:i]], shown[token[i:]])
                  for token in sorted(ranks, key=ranks.get) for i in range(1, len(token))
                  if token[:i] in ranks and token[i:] in ranks]
        self._by_byte = by_byte
        self._model = models.BPE(vocab={shown[t]: r for t, r in ranks.items()}, merges=merges,
                                 ignore_merges=True)
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._recent: dict[str, bytes] = {}
        self._earlier: dict[str, bytes] = {}
        parts = [b""] * (max(ranks.values()) + 1)
        to_byte = {c: b for b, c in by_byte.items()}
        for token, rank in ranks.items():
            parts[rank] = bytes(to_byte[c] for c in shown[token])
        self._lengths = np.array([len(p) for p in parts], np.int64)
        self._starts = np.cumsum(self._lengths) - self._lengths
        self._bytes = np.frombuffer(b"".join(parts), np.uint8)

    def _word(self, word: str) -> bytes:
        shown = word.encode("utf-8", "replace").decode("latin-1").translate(self._by_byte)
        return np.array([t.id for t in self._model.tokenize(shown)], np.int32).tobytes()

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of a text (int32)."""
        recent, found = self._recent, []
        for word in self._split(text or ""):
            ids = recent.get(word)
            if ids is None:
                if len(recent) >= REMEMBERED_WORDS:
                    self._earlier, self._recent = recent, {}
                    recent = self._recent
                ids = recent[word] = self._earlier.get(word) or self._word(word)
            found.append(ids)
        return np.frombuffer(b"".join(found), np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for; whole characters only once tokens are joined."""
        lengths = self._lengths[ids]
        before = np.cumsum(lengths) - lengths
        places = np.arange(int(lengths.sum())) + np.repeat(self._starts[ids] - before, lengths)
        return self._bytes[places].tobytes()

    def offsets(self, text: str | None, ids: np.ndarray) -> np.ndarray:
        """First and one-past-last character of each token (rows of two).

        A token that holds part of a character covers that whole character.
        """
        raw = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
        character = np.cumsum((raw & 0xC0) != 0x80) - 1
        ends = np.cumsum(self._lengths[ids])
        return np.stack([character[ends - self._lengths[ids]], character[ends - 1] + 1], axis=1)


@lru_cache(maxsize=2)
def _worker_bpe(rank_file: bytes) -> ByteBpe:
    return ByteBpe(rank_file)


def _lists(rows: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    ends = np.cumsum([0, *map(len, rows)])
    values = np.concatenate(rows) if rows else np.empty(0, np.int32)
    if ends[-1] >= 2**31:
        raise ValueError("too many tokens in one Arrow batch; lower "
                         "spark.sql.execution.arrow.maxRecordsPerBatch")
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, kind))


class Tokenizer:
    """Column functions of one vocabulary, for use in any DataFrame.

    ``rank_path`` is read once by the driver and sent to the executors, which
    need no access to it.
    """

    def __init__(self, spark: SparkSession, rank_path: str):
        ship_package(spark)
        with open(rank_path, "rb") as file:
            shared = spark.sparkContext.broadcast(file.read())

        @F.arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            bpe = _worker_bpe(shared.value)
            return _lists([bpe.encode(t.as_py()) for t in texts], pa.int32())

        @F.arrow_udf("binary")
        def decode(tokens: pa.Array) -> pa.Array:
            bpe = _worker_bpe(shared.value)
            return pa.array([bpe.decode(np.asarray(t.values, np.int32)) if t.is_valid else None
                             for t in tokens], pa.binary())

        @F.arrow_udf("array<int>")
        def ends(texts: pa.Array, tokens: pa.Array) -> pa.Array:
            bpe = _worker_bpe(shared.value)
            return _lists([bpe.offsets(t.as_py(), np.asarray(i.values, np.int32))[:, 1]
                           for t, i in zip(texts, tokens)], pa.int32())

        self._encode, self._decode, self._ends = encode, decode, ends

    def encode(self, text: Column | str) -> Column:
        """Token ids of a text column."""
        return self._encode(text)

    def decode(self, ids: Column | str) -> Column:
        """Bytes of a token id column; null for null."""
        return self._decode(ids)

    def token_ends(self, text: Column | str, ids: Column | str) -> Column:
        """Character offset just past each token."""
        return self._ends(text, ids)


def default_rank_path() -> str:
    """The multilingual rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def encode_documents(docs: DataFrame, rank_path: str | None = None) -> DataFrame:
    """Add ``token_ids`` (array of int) and ``decoded`` (the ids' bytes) to each document."""
    tokenizer = Tokenizer(docs.sparkSession, rank_path or default_rank_path())
    return (docs.withColumn("token_ids", tokenizer.encode("text"))
            .withColumn("decoded", tokenizer.decode("token_ids")))


def token_digests_job(spark: SparkSession, tables_dir: str,
                      rank_path: str | None = None) -> DataFrame:
    """Token count and digests of the ids and the decoded bytes, for every document."""
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", "text")
    return encode_documents(docs, rank_path).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256)
        .alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
