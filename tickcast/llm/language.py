"""Language identification with error-correcting output codes.

Every language has a codeword of bits. One linear classifier per bit, over
hashed byte 1- to 3-grams of the lower-cased text, predicts whether the text's
language has that bit set. The language whose codeword costs the least
logistic loss, each bit weighted by its classifier's accuracy, is chosen; a
near tie is flagged as ambiguous.

The classifiers are fitted on a sample of labelled documents of bounded size
(``SAMPLE_PER_LANGUAGE``, chosen by hash); predictions read whole texts. Texts
that are null or hold no letter are ``und`` with score 0. With fewer than two
labelled languages the only one, or ``und``, is predicted.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickcast.llm.tables import read_corpus
from tickcast.session import ship_package

FEATURES = 1 << 12
SAMPLE_PER_LANGUAGE, SAMPLE_TOTAL = 250, 10_000
ROUNDS = 120
LEARNING_RATE = 1.0
RIDGE = 1e-4
# Answers whose best and second-best language are closer than this are ambiguous.
AMBIGUOUS_MARGIN = 0.2
UNKNOWN = "und"
_PIECE_BYTES = 1 << 20


def _lowered() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    table[ord("A"):ord("Z") + 1] += 32
    table[[9, 10, 11, 12, 13]] = 32
    return table


_LOWER = _lowered()


def gram_slots(raw: bytes) -> np.ndarray:
    """Feature numbers of all 1-, 2- and 3-grams of some UTF-8 bytes."""
    b = _LOWER[np.frombuffer(raw, np.uint8)]
    two = b[:-1] * np.uint32(257) + b[1:] + np.uint32(1 << 10)
    three = two[:-1] * np.uint32(263) + b[2:] + np.uint32(1 << 20)
    grams = np.concatenate([b, two, three]) * np.uint32(2654435761)
    return grams >> np.uint32(32 - FEATURES.bit_length() + 1)


def gram_shares(text: bytes) -> np.ndarray:
    """The text's features: square roots of its gram shares, a vector of length one."""
    counts = np.zeros(FEATURES)
    for start in range(0, len(text), _PIECE_BYTES):
        piece = text[max(0, start - 2):start + _PIECE_BYTES]
        counts += np.bincount(gram_slots(piece), minlength=FEATURES)
    return np.sqrt(counts / max(1.0, counts.sum())).astype(np.float32)


def codewords(languages: int) -> np.ndarray:
    """One row of +1 and -1 per language.

    Up to six languages get every distinct split in two; more get the most
    widely spaced of a number of random codes.
    """
    if languages <= 6:
        splits = np.arange(1, max(2, 2 ** (languages - 1)))
        return 1 - 2 * ((splits[None, :] >> np.arange(languages)[:, None]) & 1)
    rng = np.random.default_rng(languages)
    length = int(np.ceil(10 * np.log2(languages)))

    def spacing(code: np.ndarray) -> int:
        return int((length - (code @ code.T - 2 * length * np.eye(languages))).min())

    return max((rng.choice([-1, 1], (languages, length)) for _ in range(200)), key=spacing)


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    codes: np.ndarray
    weights: np.ndarray  # one column per bit, the last row its intercept
    trust: np.ndarray  # weight of each bit's loss

    def predict(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Best language number and probability-like shares of all, for rows of features."""
        outputs = features @ self.weights[:-1] + self.weights[-1]
        losses = np.logaddexp(0, -outputs[:, None, :] * self.codes[None]) @ self.trust
        shares = np.exp(-(losses - losses.min(axis=1, keepdims=True)))
        shares /= shares.sum(axis=1, keepdims=True)
        return losses.argmin(axis=1), shares


def fit(features: np.ndarray, labels: list[str]) -> LanguageModel:
    """Fit one logistic classifier per code bit by accelerated gradient descent."""
    languages, numbers = np.unique(labels, return_inverse=True)
    codes = codewords(len(languages))
    wanted = codes[numbers].astype(np.float32)
    x = np.hstack([features, np.ones((len(features), 1), np.float32)])
    share = 1.0 / np.bincount(numbers)[numbers] / len(languages)  # languages weigh the same
    weights = ahead = np.zeros((x.shape[1], codes.shape[1]), np.float32)
    for step in range(ROUNDS):
        pull = -wanted * share[:, None] / (1 + np.exp(np.clip(wanted * (x @ ahead), -30, 30)))
        moved = ahead - 4 * LEARNING_RATE * (x.T @ pull + RIDGE * ahead)
        weights, ahead = moved, moved + step / (step + 3) * (moved - weights)
    right = share @ ((x @ weights) * wanted > 0)
    trust = np.clip(2 * right - 1, 0.05, 1)
    return LanguageModel(tuple(map(str, languages)), codes, weights, trust / trust.mean())


def _features_of(texts: pa.Array) -> np.ndarray:
    return np.stack([gram_shares(t.as_py().encode("utf-8", "replace")) for t in texts])


def train(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel | None:
    """Fit on at most ``per_language`` documents of each language, chosen by hash.

    ``labelled`` has ``doc_id``, ``text`` and ``lang``. Of many languages, each gives
    fewer documents: ``SAMPLE_TOTAL`` in all, so that their features (16 KB a document)
    fit the driver, but at least one. None without rows.
    """
    ship_package(labelled.sparkSession)

    @F.arrow_udf("array<float>")
    def features(texts: pa.Array) -> pa.Array:
        rows = _features_of(texts)
        return pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), FEATURES).cast(
            pa.list_(pa.float32()))

    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    totals = {r.lang: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not totals:
        return None
    per_language = max(1, min(per_language, SAMPLE_TOTAL // len(totals)))
    # Twice the wanted share by hash, so that chance leaves no language short; then cut.
    share = F.coalesce(*[F.when(F.col("lang") == lang, F.lit(2.0 * per_language / n))
                         for lang, n in totals.items()])
    draw = F.pmod(F.xxhash64(F.lit("sample"), "doc_id", "text"), F.lit(1 << 30)) / float(1 << 30)
    order = "row_number() OVER (PARTITION BY lang ORDER BY draw)"
    sample = (usable.select("lang", "text", draw.alias("draw")).where(F.col("draw") < share)
              .withColumn("place", F.expr(order)).where(F.col("place") <= per_language)
              .select("lang", features("text").alias("features")).toPandas())
    return fit(np.stack(sample["features"].to_numpy()), sample["lang"].tolist())


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``ambiguous`` (input columns so named are replaced)."""
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<language:string,score:double,margin:double>")
    def predict(texts: pa.Array) -> pa.Array:
        found, model = [], shared.value
        for start in range(0, len(texts), 256):
            best, shares = model.predict(_features_of(texts.slice(start, 256)))
            ranked = np.sort(np.column_stack([shares, np.zeros(len(shares))]), axis=1)
            found += [{"language": model.languages[b], "score": float(r[-1]),
                       "margin": float(r[-1] - r[-2])} for b, r in zip(best, ranked)]
        kind = pa.struct([("language", pa.string()), ("score", pa.float64()),
                          ("margin", pa.float64())])
        return pa.array(found, kind)

    unknown = F.struct(F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("score"),
                       F.lit(0.0).alias("margin"))
    readable = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    guess = predict(F.coalesce("text", F.lit(""))) if model else unknown
    answer = F.when(readable, guess).otherwise(unknown)
    rows = docs.select(F.struct("*").alias("row"), answer.alias("answer"))
    added = {"lang_pred": "answer.language", "score": "answer.score"}
    return rows.select(
        *[F.col(f"row.`{c}`").alias(c) for c in docs.columns
          if c.lower() not in (*added, "ambiguous")],
        *[F.col(path).alias(name) for name, path in added.items()],
        (F.col("answer.margin") < AMBIGUOUS_MARGIN).alias("ambiguous"))


def language_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them are held out of training."""
    docs = read_corpus(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2,
                          F.lit(False))
    model = train(docs.where(~held_out).select("doc_id", "text", "lang"))
    return identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")
