"""Packing against the plain tokenizer and a plain best-fit search."""

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from tickcast.llm import packing

# Made-up texts with marks, spaces and letters that tokenizers treat in special ways.
ODD_TEXTS = [
    None, "", " ", "\n\n", "One two  three\tfour\r\nfive", "It's we'll I'M 'tis 's",
    "café café ́", "a\x1cb\x85c d　e", "ΑΣ ΟΔΟΣ. İstanbul ŉ",
    "price $$$12.50!!! 3x", "naïve😀👍🏽 русский 漢字かな", "<|endoftext|> <|startoftext|>",
    "x" * 30_000, "word " * 9_000, "One two  three\tfour\r\nfive",
]


def _plain_pieces(rows, size):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY_FILE))
    tokenizer.encode_special_tokens = True
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for piece, start in enumerate(range(0, len(ids), size)):
            part = np.array(ids[start:start + size], "<u4").tobytes()
            yield doc_id, piece, start, len(part) // 4, zlib.crc32(part), part


def test_every_piece_is_placed_once_without_gaps(spark, tmp_path):
    rows = [*enumerate(ODD_TEXTS), (None, "no id"), (3, "again")]
    docs = spark.createDataFrame([(i, t, 7, "x") for i, t in rows],
                                 "doc_id long, text string, length int, closed string")
    got = packing.pack_documents(docs.repartition(3), str(tmp_path / "a")).collect()
    key = lambda r: (r[0] is None, r[0] or 0, r[1], r[4])
    pieces = sorted([(r.doc_id, r.piece, r.start, r.length, r.ids_crc32, bytes(r.ids)) for r in got],
                    key=key)
    assert pieces == sorted(_plain_pieces(rows, 4096), key=key)
    sequences = {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 4096
    assert len(sequences) <= -(-sum(r.length for r in got) // 4096) + 1


def test_no_documents(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id string, text string")
    assert packing.pack_documents(docs, str(tmp_path / "a")).collect() == []


def test_bins_are_chosen_by_tightest_fit_and_the_fullest_closes():
    rng = random.Random(3)
    size, most = 50, 4
    bins, open_free, sequences = packing.OpenBins(size, most), [], {}
    for item in range(2_000):
        length = rng.randint(1, size)
        closed = bins.place(length, item)
        fitting = [free for free in open_free if free >= length]
        expected = 0
        if fitting:
            open_free.remove(min(fitting))
            left = min(fitting) - length
        else:
            if len(open_free) == most:
                open_free.remove(min(open_free))
                expected += 1
            left = size - length
        if left:
            open_free.append(left)
        else:
            expected += 1
        assert len(closed) == expected
        sequences.update(closed)
    assert len(bins.rest()) == len(open_free) <= most
    sequences.update(bins.rest())
    assert sorted(i for items in sequences.values() for _, i in items) == list(range(2_000))
