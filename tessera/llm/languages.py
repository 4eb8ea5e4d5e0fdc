"""Language identification by error-correcting output codes.

Every language has a codeword of bits, far from all others. One linear classifier on
hashed letter trigrams predicts each bit. A text gets the language whose codeword costs
least, where each bit's loss is weighted by how reliable its classifier is; wrong bits
are outvoted by the others. A text whose second-best codeword is nearly as cheap is
flagged as ambiguous.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import map_batches, text_bytes
from tessera.sources.tables import read_table

BUCKETS = 2048
UNKNOWN = "und"
# A-Z in lower case, bytes of other scripts as they are, anything else as a space.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


@dataclass(frozen=True)
class LanguageModel:
    """Languages, their codewords of -1 and 1, and a weighted linear classifier per bit."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray


def codewords(languages: int, seed: int = 1) -> np.ndarray:
    """A codeword per language: all ways to split few languages in two, or random splits of many."""
    if languages <= 7:
        splits = np.arange(max(1, 2 ** max(0, languages - 1) - 1))
        bits = (splits[None, :] >> np.arange(max(0, languages - 1))[:, None]) & 1
        return np.vstack([np.ones((1, len(splits)), int), 2 * bits - 1])[:languages]
    draw, best, width = np.random.default_rng(seed), None, int(np.ceil(10 * np.log2(languages)))
    for _ in range(50):
        codes = draw.choice([-1, 1], (languages, width))
        alike = codes @ codes.T
        worst = alike[~np.eye(languages, dtype=bool)].max()
        if best is None or worst < best[0]:
            best = worst, codes
    return best[1]


def trigrams(text: bytes) -> np.ndarray:
    """Square roots of the hashed trigram shares of a whole text; zeros where it is too short."""
    codes = np.frombuffer(b" " + text.translate(LETTERS) + b" ", np.uint8).astype(np.uint32)
    hashed = (codes[:-2] * 0x9E3779B1 + codes[1:-1] * 0x85EBCA6B + codes[2:] * 0xC2B2AE35) >> 21
    blank = (codes[:-2] == 32) & (codes[1:-1] == 32)
    counts = np.bincount(hashed[~blank], minlength=BUCKETS).astype(np.float32)
    return np.sqrt(counts / max(1.0, counts.sum()))


def has_letter(text: bytes) -> bool:
    if not text.isascii():
        return any(map(str.isalpha, text.decode("utf-8", "replace")))
    return len(text.translate(LETTERS).strip()) > 0


def fit_bits(features: np.ndarray, wanted: np.ndarray, steps: int = 300, rate: float = 0.3,
             penalty: float = 1e-5) -> np.ndarray:
    """Logistic regression for every column of ``wanted`` at once; the last weight is a constant."""
    x = np.hstack([features, np.ones((len(features), 1), np.float32)])
    w = np.zeros((x.shape[1], wanted.shape[1]), np.float32)
    m, v = 0 * w, 0 * w
    for step in range(1, steps + 1):
        slope = -x.T @ (wanted / (1 + np.exp(wanted * (x @ w)))).astype(np.float32) / len(x) + penalty * w
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope ** 2
        w = w - rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return w


def train_languages(docs: DataFrame, sample_documents: int = 4000) -> LanguageModel:
    """Learn every language in ``docs.lang``; rows without one are left out.

    The sample is bounded: about ``sample_documents`` in all, the same number of each
    language where it has them, drawn by a hash of their id.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((0, 1)), np.zeros((BUCKETS + 1, 1)), np.ones(1))
    each = sample_documents / len(languages)
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, each / sizes[lang]))])
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [trigrams(t).astype(np.float16).tobytes() for t in text_bytes(batch.column(1))]
        return pa.record_batch([batch.column(0), pa.array(found, pa.binary())], ["lang", "features"])

    rows = map_batches(known.where(chosen).select("lang", "text"), run, "lang string, features binary").collect()
    rows.sort(key=lambda r: (r.lang, r.features))
    codes = codewords(len(languages))
    x = np.array([np.frombuffer(r.features, np.float16) for r in rows], np.float32).reshape(-1, BUCKETS)
    wanted = codes[[languages.index(r.lang) for r in rows]]
    weights = fit_bits(x, wanted)
    right = ((x @ weights[:-1] + weights[-1]) * wanted > 0).mean(axis=0)
    return LanguageModel(languages, codes, weights, np.maximum(2 * right - 1, 0.01))


def decode(model: LanguageModel, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per text: the language's place, its probability among all, and whether another is nearly as likely."""
    loss = np.logaddexp(0, -bits[:, None, :] * model.codes[None, :, :]) @ model.reliability
    likely = np.exp(loss.min(axis=1, keepdims=True) - loss)
    likely /= likely.sum(axis=1, keepdims=True)
    ranked = np.sort(likely, axis=1)
    second = ranked[:, -2] if likely.shape[1] > 1 else np.zeros(len(likely))
    return likely.argmax(axis=1), ranked[:, -1], ranked[:, -1] < 2 * second


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score, ambiguous`` for every row of ``docs``.

    Texts that are null or have no letter are ``und`` with score 0, as is everything if
    no language was learned.
    """

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = text_bytes(batch.column(1))
        lettered = np.array([has_letter(t) for t in texts], bool) & bool(model.languages)
        names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        unclear = np.zeros(len(texts), bool)
        if lettered.any():
            x = np.array([trigrams(t) for t, known in zip(texts, lettered) if known])
            place, scores[lettered], unclear[lettered] = decode(model, x @ model.weights[:-1] + model.weights[-1])
            names[lettered] = np.array(model.languages, object)[place]
        return pa.record_batch([batch.column(0).cast(pa.int64()), pa.array(names, pa.string()), pa.array(scores),
                                pa.array(unclear)], ["doc_id", "lang_pred", "score", "ambiguous"])

    return map_batches(docs.select("doc_id", "text"), run,
                       "doc_id long, lang_pred string, score double, ambiguous boolean")


def held_out_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of all ``documents``; every fifth one is kept from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = predict_languages(docs, train_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), *found.columns[1:])
