"""Find credentials in whole texts.

An Aho-Corasick automaton finds the keywords that every known credential
format starts with; the format's regular expression is tried only there, and
formats that embed a checksum count only if it holds. Bare hexadecimal runs
have no keyword and are found by one plain pattern.

A null text has no secrets. Offsets count characters, the end exclusive.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
import string
import zlib
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickcast.llm.tables import read_corpus
from tickcast.session import ship_package

# The kinds every scan reports, in the order that breaks ties of position.
BASE_KINDS = ("assign", "access", "hex")
ASSIGN_VALUE_LENGTH = 12
HEX = re.compile(r"[0-9a-f]{16,}")
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase


def _long_value(match: re.Match) -> bool:
    return len(match[2]) >= ASSIGN_VALUE_LENGTH


def _crc32_tail(match: re.Match) -> bool:
    """The last six characters are the CRC-32 of the random part, in base 62."""
    body, number = match[1], 0
    for character in body[-6:]:
        number = number * 62 + BASE62.index(character)
    return number == zlib.crc32(body[:-6].encode())


def _json_header(match: re.Match) -> bool:
    """The first part of a signed web token is a JSON object that names its algorithm."""
    part = match[1]
    try:
        header = json.loads(base64.urlsafe_b64decode(part + "=" * (-len(part) % 4)))
    except (binascii.Error, ValueError):
        return False
    return isinstance(header, dict) and "alg" in header


def _any(match: re.Match) -> bool:
    return True


_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE)

# kind: (keywords in lower case, pattern tried where a keyword starts, further test)
FORMATS = {
    "assign": (("password", "passwd", "secret", "token", "apikey", "api_key"),
               _ASSIGN, _long_value),
    "access": (("akia",), re.compile(r"AKIA[A-Z0-9]{14,}"), _any),
    "github": (("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
               re.compile(r"gh[pousr]_([A-Za-z0-9]{36})(?![A-Za-z0-9])"), _crc32_tail),
    "npm": (("npm_",), re.compile(r"npm_([A-Za-z0-9]{36})(?![A-Za-z0-9])"), _crc32_tail),
    "gitlab": (("glpat-",), re.compile(r"glpat-[A-Za-z0-9_-]{20,}"), _any),
    "google": (("aiza",), re.compile(r"AIza[A-Za-z0-9_-]{35}(?![A-Za-z0-9_-])"), _any),
    "slack": (("xoxb-", "xoxp-", "xoxa-", "xoxr-"),
              re.compile(r"xox[bpar]-[0-9]{8,}-[A-Za-z0-9-]{10,}"), _any),
    "stripe": (("sk_live_", "rk_live_"), re.compile(r"[sr]k_live_[A-Za-z0-9]{16,}"), _any),
    "jwt": (("eyj",),
            re.compile(r"(eyJ[A-Za-z0-9_-]+)\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"), _json_header),
    "private_key": (("-----begin ",),
                    re.compile(r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"
                               r"(?:[^-]+-----END (?:[A-Z]+ )*PRIVATE KEY-----)?"), _any),
}
KINDS = (*BASE_KINDS, *(kind for kind in FORMATS if kind not in BASE_KINDS))
_LOWER = {ord(c): c.lower() for c in string.ascii_uppercase}


@lru_cache(maxsize=1)
def _keywords() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for kind, (words, _, _) in FORMATS.items():
        for word in words:
            automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


def find_secrets(text: str | None) -> list[tuple[int, int, str]]:
    """All secrets of a text as (start, end, kind), by start, then by kind as listed."""
    if not text:
        return []
    lowered = text.lower()
    if len(lowered) != len(text):  # a few capitals have longer lower-case forms
        lowered = text.translate(_LOWER)
    found = [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    starts = sorted({(end + 1 - length, kind)
                     for end, (kind, length) in _keywords().iter(lowered)})
    past = dict.fromkeys(FORMATS, 0)
    for start, kind in starts:
        _, pattern, holds = FORMATS[kind]
        if start >= past[kind] and (match := pattern.match(text, start)):
            past[kind] = match.end()
            if holds(match):
                found.append((start, match.end(), kind))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def secret_spans(spark: SparkSession, text: Column | str) -> Column:
    """Secrets of a text column: array of (kind, start, end), empty where there are none."""
    ship_package(spark)

    @F.arrow_udf("array<struct<kind:string,start:int,end:int>>")
    def scan(texts: pa.Array) -> pa.Array:
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        return pa.array([[{"kind": k, "start": a, "end": b} for a, b, k in
                          find_secrets(t.as_py())] for t in texts], pa.list_(kind))

    return scan(text)


def find_document_secrets(docs: DataFrame) -> DataFrame:
    """Add ``secrets`` to each document (an input column of that name is replaced)."""
    return docs.withColumn("secrets", secret_spans(docs.sparkSession, "text"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _of_kind(kind: str) -> Column:
    return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")


def secret_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, digest and list of the secrets in every document."""
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_document_secrets(docs).select("doc_id", "secrets")
    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id", *[_of_kind(k).alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))
