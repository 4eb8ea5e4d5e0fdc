"""Quality rules that read a text line by line: content or boilerplate.

Fixed rules first reject texts that are too short or mostly repeat themselves.
The others are labelled line by line by a linear-chain conditional random field:
each line has surface features (symbols, capitals, repeats, missing full stop),
neighbouring lines influence each other, and Viterbi decoding finds the likeliest
labelling of the whole text. A text is kept if enough of its words stand on
content lines.

The field is fitted on a bounded sample of documents with a quality label. Lines
of good documents count as content, unless they repeat or carry a legal notice;
lines of bad documents count as boilerplate.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import drawn, map_batches, stored, text_bytes
from tessera.sources.tables import read_table

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\r\x0b\x0c"
UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = UPPER.lower()
DIGITS = b"0123456789"
NOTICE = re.compile(rb"licen[sc]ed? under|copyright|all rights reserved|terms of (?:use|service)|"
                    rb"privacy policy|accept cookies|subscribe|click here|javascript", re.I)
FEATURES = ("bias", "symbol", "symbols_third", "symbols_each_word", "capitals_half", "capitals_most",
            "exclamations", "digits", "one_or_two_words", "few_words", "few_distinct", "stutter",
            "columns", "repeats_line", "notice", "no_full_stop", "starts_small")
REPEATS, NOTES = FEATURES.index("repeats_line"), FEATURES.index("notice")
WINDOW = 8


@dataclass(frozen=True)
class LineModel:
    """Weights of the field: content against boilerplate, and label changes between lines."""

    weights: np.ndarray
    start: np.ndarray
    change: np.ndarray


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words inside runs of ``window`` (a power of two) words that occur twice or more in the text."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    seen: dict[bytes, int] = {}
    code = np.fromiter((seen.setdefault(w, len(seen)) for w in words), np.int64, len(words))
    width = 1
    while width < window:  # equal codes stand for equal runs of `width` words
        pairs = code[:-width] * (int(code.max()) + 1) + code[width:]
        distinct, code = np.unique(pairs, return_inverse=True)
        if len(distinct) == len(pairs):
            return 0
        width *= 2
    twice = (np.bincount(code)[code] > 1).astype(np.int64)
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:n] += twice
    edges[window:] -= twice
    return int((np.cumsum(edges)[:-1] > 0).sum())


def _without(data: bytes, chars: bytes) -> int:
    return len(data) - len(data.translate(None, chars))


def line_features(lines: list[bytes]) -> tuple[np.ndarray, list[int], int]:
    """Features of the lines that have a word, their word counts, and how many repeat an earlier line."""
    rows, sizes, seen, repeats = [], [], set(), 0
    for line in lines:
        words = line.split()
        n = len(words)
        if not n:
            continue
        again = line in seen
        repeats += again
        seen.add(line)
        symbols, capitals = _without(line, SYMBOLS), _without(line, UPPER)
        letters = capitals + _without(line, LOWER)
        stutter = sum(map(bytes.__eq__, words, words[1:])) if n > 5 else 0
        rows.append((
            1, symbols > 0, 3 * symbols > n, symbols > n, 2 * capitals > letters, 10 * capitals > 9 * letters > 0,
            2 * line.count(b"!") > n, 3 * _without(line, DIGITS) > len(line), n < 3, n < 6,
            n > 5 and 2 * len(set(words)) < n, 3 * stutter > n, 5 * line.count(b"|") > n, again,
            NOTICE.search(line) is not None, words[-1][-1:] not in b".!?:;\"'", words[0][:1].islower()))
        sizes.append(n)
    return np.array(rows, np.float32).reshape(-1, len(FEATURES)), sizes, repeats


def viterbi(model: LineModel, features: np.ndarray) -> list[int]:
    """The likeliest labels of a text's lines, 1 for content; of equal ones, the more boilerplate."""
    change = model.change.tolist()
    (bad, good), back = model.start.tolist(), []
    for i, score in enumerate((features @ model.weights).tolist()):
        if i:
            to_bad = (bad + change[0][0], good + change[1][0])
            to_good = (bad + change[0][1], good + change[1][1])
            back.append((to_bad[1] > to_bad[0], to_good[1] > to_good[0]))
            bad, good = max(to_bad), max(to_good)
        good += score
    labels = [int(good > bad)]
    for step in reversed(back):
        labels.append(int(step[labels[-1]]))
    return labels[::-1]


def content_share(model: LineModel, features: np.ndarray, sizes: list[int]) -> float:
    """Share of the words that stand on content lines; 0 without words."""
    if not sizes:
        return 0.0
    return sum(n for n, label in zip(sizes, viterbi(model, features)) if label) / sum(sizes)


def fit_lines(features: np.ndarray, labels: np.ndarray, real: np.ndarray, steps: int = 150,
              rate: float = 0.1, penalty: float = 1e-3) -> LineModel:
    """Maximise the penalised likelihood of labelled line sequences.

    ``features`` is (sequences, lines, features), ``labels`` (sequences, lines) and
    ``real`` marks lines that exist; sequences are filled up at their end.
    """
    s, t, f = features.shape
    total = max(1.0, float(real.sum()))
    theta, m, v = np.zeros(f + 6), np.zeros(f + 6), np.zeros(f + 6)
    pairs = real[:, 1:]
    seen = np.zeros(f + 6)
    seen[:f] = np.einsum("stf,st->f", features, labels * real)
    seen[f:f + 2] = np.bincount(labels[:, 0].astype(int), minlength=2)
    steps_seen = (labels[:, :-1] * 2 + labels[:, 1:]).astype(int)[pairs > 0]
    seen[f + 2:] = np.bincount(steps_seen, minlength=4)
    for step in range(1, steps + 1):
        start, change = theta[f:f + 2], theta[f + 2:].reshape(2, 2)
        local = np.zeros((s, t, 2))
        local[:, :, 1] = features @ theta[:f]
        ahead, behind = np.empty((s, t, 2)), np.zeros((s, t, 2))
        ahead[:, 0] = start + local[:, 0]
        for i in range(1, t):
            new = np.logaddexp(ahead[:, i - 1, :1] + change[0], ahead[:, i - 1, 1:] + change[1]) + local[:, i]
            ahead[:, i] = np.where(real[:, i, None] > 0, new, ahead[:, i - 1])
        for i in range(t - 2, -1, -1):
            into = local[:, i + 1] + behind[:, i + 1]
            new = np.logaddexp(change[:, 0] + into[:, :1], change[:, 1] + into[:, 1:])
            behind[:, i] = np.where(real[:, i + 1, None] > 0, new, 0.0)
        norm = np.logaddexp(ahead[:, -1, 0], ahead[:, -1, 1])
        one = np.exp(ahead + behind - norm[:, None, None])
        both = np.exp(ahead[:, :-1, :, None] + change + (local + behind)[:, 1:, None, :] - norm[:, None, None, None])
        expected = np.concatenate([np.einsum("stf,st->f", features, one[:, :, 1] * real), one[:, 0].sum(0),
                                   (both * pairs[:, :, None, None]).sum((0, 1)).ravel()])
        slope = (seen - expected) / total - penalty * theta
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope ** 2
        theta = theta + rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return LineModel(theta[:f].astype(np.float32), theta[f:f + 2], theta[f + 2:].reshape(2, 2))


def train_line_model(docs: DataFrame, labels: DataFrame, sample_documents: int = 2000,
                     sequence_lines: int = 64, sample_sequences: int = 20_000) -> LineModel:
    """Fit the field on labelled documents.

    About ``sample_documents`` labelled documents are drawn, by a hash of their id. Their
    lines are cut into sequences of up to ``sequence_lines``, of which ``sample_sequences``
    or so are used, from all parts of the documents. Without any labelled document, every
    line counts as content.
    """
    chosen = drawn(labels.where(F.col("quality").isNotNull()), sample_documents).select("doc_id", "quality")

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [(f[i:i + sequence_lines].astype(np.uint8).tobytes(), quality)
                 for t, quality in zip(text_bytes(batch.column(0)), batch.column(1).to_pylist())
                 for f in [line_features(t.split(b"\n"))[0]] for i in range(0, len(f), sequence_lines)]
        return pa.record_batch([pa.array([f for f, _ in found], pa.binary()),
                                pa.array([q for _, q in found], pa.int32())], ["features", "quality"])

    sequences = stored(map_batches(docs.join(F.broadcast(chosen), "doc_id").select("text", "quality"), run,
                                   "features binary, quality int")
                       .withColumn("row", F.monotonically_increasing_id()), "line-sequences")
    known = [(np.frombuffer(r.features, np.uint8).reshape(-1, len(FEATURES)), r.quality)
             for r in drawn(sequences, sample_sequences, "row").collect()]
    if not known:
        return LineModel(np.eye(len(FEATURES), dtype=np.float32)[0], np.zeros(2), np.zeros((2, 2)))
    known.sort(key=lambda r: (r[1], r[0].tobytes()))
    t = max(len(x) for x, _ in known)
    features = np.zeros((len(known), t, len(FEATURES)), np.float32)
    truth, real = np.zeros((len(known), t)), np.zeros((len(known), t))
    for i, (x, quality) in enumerate(known):
        features[i, :len(x)], real[i, :len(x)] = x, 1
        truth[i, :len(x)] = (x[:, REPEATS] + x[:, NOTES] == 0) * (quality == 1)
    return fit_lines(features, truth, real)


def judge(text: bytes, model: LineModel, min_words: int = 20, max_repeated: float = 0.3,
          min_content: float = 0.5) -> tuple[int, int, int, int, int, bool, float, bool]:
    """Counts, verdict of the fixed rules, content share and final verdict for one text."""
    words = text.split()
    features, sizes, repeats = line_features(text.split(b"\n"))
    again = repeated_words(words)
    chars = sum(map(len, words)) - _without(text, bytes(range(0x80, 0xC0)))
    failed = len(words) < min_words or again > max_repeated * len(words)
    share = content_share(model, features, sizes)
    return (len(words), chars, _without(text, SYMBOLS), repeats, again, failed, share,
            not failed and share >= min_content)


RESULT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, content_share double, kept boolean")


def line_quality(docs: DataFrame, model: LineModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs`` with its counts, ``content_share`` and whether it is ``kept``.

    Null and empty texts have no word and fail. Repeated rows and null ids are
    judged like any other row.
    """
    names = ["doc_id", *(c.split()[0] for c in RESULT.split(", "))]
    types = [pa.int64()] * 6 + [pa.bool_(), pa.float64(), pa.bool_()]

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = zip(*(judge(t, model) for t in text_bytes(batch.column(1))))
        return pa.record_batch([batch.column(0).cast(pa.int64()),
                                *(pa.array(c, k) for c, k in zip(found, types[1:]))], names)

    return map_batches(docs.select(F.col(id_col), F.col(text_col)), run, f"doc_id long, {RESULT}")


def keep_content(docs: DataFrame, model: LineModel, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text passes; every column stays as it is."""
    at = docs.columns.index(text_col)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.filter(pa.array([judge(t, model)[-1] for t in text_bytes(batch.column(at))], pa.bool_()))

    return map_batches(docs, run, docs.schema)


def line_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge all ``documents`` with a field fitted on those that ``labels`` covers."""
    docs = read_table(spark, data_dir, "documents")
    return line_quality(docs, train_line_model(docs, read_table(spark, data_dir, "labels")))
