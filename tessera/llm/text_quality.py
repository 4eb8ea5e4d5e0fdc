"""A quality classifier learned from good examples and unlabelled text.

Only documents known to be good are trusted; all other web text is unlabelled, a
mixture of good and bad. With the share of good text (the class prior), the error on
bad text follows from the two: what the unlabelled text costs as "bad", less what its
good part costs. A flexible model can push that difference below zero by fitting the
examples themselves, so it is clipped there (non-negative unbiased risk).

The prior is estimated from the same two kinds of text: among texts that look best to a
first model, nearly all are good, so their share in unlabelled text over their share in
good text is the share of good text (best bin estimation, Garg et al. 2021).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.line_labels import FEATURES, line_features
from tessera.llm.words import drawn, map_batches, text_bytes
from tessera.sources.tables import read_table

HIDDEN = 16
WIDTH = 2 * len(FEATURES) + 6


@dataclass(frozen=True)
class QualityModel:
    """A small network on standardised features; ``prior`` is its answer where it learned nothing."""

    mean: np.ndarray
    scale: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    prior: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """The probability that a text is good."""
        return 1 / (1 + np.exp(-_forward(self, (features - self.mean) / self.scale)[1]))


def _forward(model: QualityModel, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.tanh(x @ model.inner[1:] + model.inner[0])
    return hidden, hidden @ model.outer[1:] + model.outer[0]


def text_features(text: bytes) -> np.ndarray:
    """How a text looks: its lines (means by words, and extremes) and its words. Empty texts have zeros."""
    out = np.zeros(WIDTH, np.float32)
    words = text.split()
    if not words:
        return out
    lines, sizes, repeats = line_features(text.split(b"\n"))
    share = np.array(sizes, np.float32) / len(words)
    n = len(FEATURES)
    out[:n], out[n:2 * n] = share @ lines, lines.max(axis=0)
    letters = sum(map(len, words))
    out[2 * n:] = (np.log1p(len(words)), letters / len(words), len(set(words)) / len(words), repeats / len(sizes),
                   (len(text) - len(text.translate(None, bytes(range(128, 256))))) / letters,
                   (text.count(b".") + text.count(b",")) / len(words))
    return out


def fit_quality(good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 1500, batch: int = 512,
                rate: float = 0.01, penalty: float = 1e-4, seed: int = 1) -> QualityModel:
    """Minimise the non-negative risk over random batches of both kinds of text."""
    if not len(good) or not len(unlabelled):
        return QualityModel(np.zeros(WIDTH), np.ones(WIDTH), np.zeros((WIDTH + 1, HIDDEN)),
                            np.append(np.log(prior / (1 - prior)), np.zeros(HIDDEN)), prior)
    draw = np.random.default_rng(seed)
    mean, scale = unlabelled.mean(axis=0), unlabelled.std(axis=0) + 1e-3
    good, unlabelled = (good - mean) / scale, (unlabelled - mean) / scale
    weights = [draw.normal(0, WIDTH ** -0.5, (WIDTH + 1, HIDDEN)), np.zeros(HIDDEN + 1)]
    weights[1][1:] = draw.normal(0, 0.1, HIDDEN)
    first, second = [0 * w for w in weights], [0 * w for w in weights]
    for step in range(1, steps + 1):
        p, u = good[draw.integers(0, len(good), batch)], unlabelled[draw.integers(0, len(unlabelled), batch)]
        x = np.concatenate([p, u])
        model = QualityModel(mean, scale, *weights, prior)
        hidden, out = _forward(model, x)
        answer = 1 / (1 + np.exp(-out))
        as_bad = np.logaddexp(0, out)
        bad_risk = as_bad[batch:].mean() - prior * as_bad[:batch].mean()
        slope = np.zeros(2 * batch)
        if bad_risk >= 0:
            slope[:batch] = prior * (answer[:batch] - 1) - prior * answer[:batch]
            slope[batch:] = answer[batch:]
        else:  # step back from the fit that made it negative
            slope[:batch], slope[batch:] = prior * answer[:batch], -answer[batch:]
        slope /= batch
        back = np.outer(slope, weights[1][1:]) * (1 - hidden ** 2)
        slopes = [np.vstack([back.sum(axis=0), x.T @ back]), np.append(slope.sum(), hidden.T @ slope)]
        pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for w, g, m, v in zip(weights, slopes, first, second):
            g += penalty * w
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= pace * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return QualityModel(mean, scale, *weights, prior)


def class_prior(good: np.ndarray, unlabelled: np.ndarray, doubt: float = 0.1) -> float:
    """The share of good text among unlabelled text, from the scores a model gave to unseen texts of both kinds.

    The cut between the best texts and the others is where the upper bound of the estimate
    is lowest. One good and one bad text are added, so the result lies between 0 and 1.
    """
    if not len(good) or not len(unlabelled):
        return 0.5
    cuts = np.unique(good)
    of_good = 1 - np.searchsorted(np.sort(good), cuts) / len(good)
    of_all = 1 - np.searchsorted(np.sort(unlabelled), cuts) / len(unlabelled)
    error = np.sqrt(np.log(4 / doubt) / 2) * (len(good) ** -0.5 + len(unlabelled) ** -0.5)
    best = np.argmin((of_all + error) / of_good)
    return (min(1.0, of_all[best] / of_good[best]) * len(unlabelled) + 1) / (len(unlabelled) + 2)


def train_quality_model(docs: DataFrame, labels: DataFrame, sample_good: int = 15_000,
                        sample_unlabelled: int = 15_000) -> QualityModel:
    """Fit on ``docs``, trusting those that ``labels`` marks as good; other labels are not read.

    The sample is bounded: about so many good and so many unlabelled documents, drawn by a
    hash of their id; whether the latter are good is not looked at. One half of it fits the
    model whose scores of the other half give the class prior. Repeated rows count as often
    as they come. Without good examples or documents every text scores 0.5.
    """
    chosen = (drawn(labels.where("quality = 1"), sample_good, seed=1).select("doc_id", F.lit(True).alias("good"))
              .unionByName(drawn(docs, sample_unlabelled, seed=2).select("doc_id", F.lit(False).alias("good")))
              .distinct())

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [text_features(t).tobytes() for t in text_bytes(batch.column(0))]
        return pa.record_batch([batch.column(1), pa.array(found, pa.binary())], ["good", "features"])

    rows = map_batches(docs.join(F.broadcast(chosen), "doc_id").select("text", "good"), run,
                       "good boolean, features binary").collect()
    rows.sort(key=lambda r: (r.good, r.features))
    features = np.array([np.frombuffer(r.features, np.float32) for r in rows], float).reshape(-1, WIDTH)
    good = np.array([r.good for r in rows], bool)
    good, unlabelled = features[good], features[~good]
    first = fit_quality(good[::2], unlabelled[::2], 0.5)
    prior = class_prior(first.score(good[1::2]), first.score(unlabelled[1::2]))
    return fit_quality(good, unlabelled, prior)


def quality_scores(docs: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """``doc_id, score, predicted`` for every row of ``docs``; null texts count as empty."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        score = model.score(np.array([text_features(t) for t in text_bytes(batch.column(1))], float))
        return pa.record_batch([batch.column(0).cast(pa.int64()), pa.array(score),
                                pa.array((score >= threshold).astype(np.int32))], ["doc_id", "score", "predicted"])

    return map_batches(docs.select("doc_id", "text"), run, "doc_id long, score double, predicted int")


def held_out_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all ``documents``; every fifth one and its label are kept from training."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train_quality_model(docs.where(~held_out), labels.where(~held_out))
    return quality_scores(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
