"""Log-likelihood of whole documents under a gated recurrent language model.

Word counts of all training documents are kept as a table. The most frequent words
are symbols of the network; every other word falls into one of a few symbols by its
last two bytes, and within such a symbol words are told apart by their counts. The
network (see ``recurrent``) is fitted in two steps: first on a bounded number of
documents in one task, then by all tasks at once, each on the documents it holds,
and their weights are averaged by the number of words they saw.

Texts are split into words once to count them and once to read them: what is stored then
is each text's symbols and all that its score owes to counts. Training and scoring start
from those symbols. Scoring carries the state from the first word of a document to its end
mark. Counts of frequent words travel with the model, in a dictionary of bounded size;
those of all other words are joined from the table.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.llm import recurrent
from tessera.llm.words import drawn, stored, text_bytes
from tessera.sources.tables import read_table

ENDINGS = 64  # symbols shared by less frequent words
SYMBOLS = recurrent.SHAPES["embed"][0]
PRIOR = 0.1
END_WORD = b""


@dataclass(frozen=True)
class Vocabulary:
    """Frequent words with the symbol and count of each, and the totals of all training words."""

    index: dict[bytes, int]
    symbol: np.ndarray
    count: np.ndarray
    words: int
    distinct: int
    ending_totals: np.ndarray


def ending_symbol(word: bytes) -> int:
    """The symbol of a word that has none of its own."""
    return SYMBOLS - ENDINGS + zlib.crc32(word[-2:]) % ENDINGS


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, n`` over all texts, A-Z in lower case; the end mark of each text is the empty word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter({END_WORD: batch.num_rows})
            for text in text_bytes(batch.column(0)):
                counts.update(text.lower().split())
            yield pa.record_batch([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())],
                                  ["word", "n"])

    return docs.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def build_vocabulary(counts: DataFrame, frequent_words: int = 300_000) -> Vocabulary:
    """Frequent words, by count and then by bytes, and totals over all words of ``counts``.

    Frequent are all words above the lowest count that leaves ``frequent_words`` at most.
    """
    named, level = counts.where(F.length("word") > 0), F.floor(16 * F.log2("n"))
    lowest, held = math.inf, 0
    for r in sorted(named.groupBy(level.alias("level")).count().collect(), reverse=True):
        held += r["count"]
        if held > frequent_words:
            break
        lowest = r.level
    top = named.where(level >= F.lit(float(lowest))).orderBy(F.desc("n"), "word").toArrow()
    words = [END_WORD, *top["word"].to_pylist()]
    own = SYMBOLS - ENDINGS
    named = counts.sparkSession.createDataFrame([(w,) for w in words[:own]], "word binary")
    ending = F.crc32(F.substring("word", -2, 2)) % ENDINGS
    total = counts.agg(F.sum("n"), F.count(F.lit(1)), F.sum(F.when(F.length("word") == 0, F.col("n")))).first()
    rest = (counts.join(F.broadcast(named), "word", "left_anti").groupBy(ending.alias("e"))
            .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("v")).collect())
    totals = np.full(ENDINGS, PRIOR)
    for r in rest:
        totals[r.e] += r.n + PRIOR * r.v
    symbol = np.array([i if i < own else ending_symbol(w) for i, w in enumerate(words)], np.int64)
    return Vocabulary({w: i for i, w in enumerate(words)}, symbol, np.array([total[2] or 0, *top["n"].to_pylist()]),
                      total[0] or 0, total[1], totals)


def _look_up(vocabulary: Vocabulary, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[list[bytes]]]:
    """For all words of the texts in a row: place in the vocabulary (-1: none) and symbol; per text, words without."""
    find, places, others = vocabulary.index.get, [], []
    for text in texts:
        words = text.lower().split()
        found = np.fromiter(map(find, words, repeat(-1)), np.int32, len(words))
        others.append([words[i] for i in np.flatnonzero(found < 0).tolist()])
        places += [found, [0]]
    place = np.concatenate(places).astype(np.int64)
    symbol = vocabulary.symbol[place]
    symbol[place < 0] = [ending_symbol(w) for words in others for w in words]
    return place, symbol, others


def read_words(docs: DataFrame, vocabulary: Vocabulary, *also: str) -> DataFrame:
    """``symbols`` (two bytes each) of every row of ``docs`` and what its score owes to counts.

    ``n_frequent`` words are in the vocabulary and ``frequent_log`` adds up their counts'
    logarithms; ``within_log`` is the part of the score that tells words of one symbol apart;
    ``others`` are the words whose counts are not known yet. ``row`` numbers the rows;
    ``doc_id`` and the columns ``also`` named are kept.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, own = shared.value, SYMBOLS - ENDINGS
        logs = np.log10(vocabulary.count + PRIOR)
        within = np.concatenate([np.zeros(own), -np.log10(vocabulary.ending_totals)])
        for batch in batches:
            if not batch.num_rows:
                continue
            place, symbol, others = _look_up(vocabulary, text_bytes(batch.column(0)))
            starts = np.concatenate([[0], np.flatnonzero(place == 0) + 1])
            known = np.where(place >= 0, logs[place], 0.0)  # words without a place follow from the join
            sums = [np.add.reduceat(x, starts[:-1]) for x in (
                (place >= 0).astype(np.int64), known, within[symbol] + np.where(symbol >= own, known, 0.0))]
            symbols = pa.Array.from_buffers(pa.binary(), batch.num_rows, [
                None, pa.py_buffer((2 * starts).astype(np.int32)), pa.py_buffer(symbol.astype("<i2"))])
            yield pa.record_batch([*batch.columns[1:], pa.array(np.diff(starts)), *map(pa.array, sums), symbols,
                                   pa.array(others, pa.list_(pa.binary()))], names)

    kept = docs.select("text", F.col("doc_id").cast("long").alias("doc_id"), *also)
    found = StructType.fromDDL("n_tokens long, n_frequent long, frequent_log double, within_log double, "
                               "symbols binary, others array<binary>")
    schema = StructType(kept.schema.fields[1:] + found.fields)
    names = schema.names
    return stored(kept.mapInArrow(run, schema).withColumn("row", F.monotonically_increasing_id()), "read-words")


def _symbols(column: pa.Array) -> np.ndarray:
    """The symbols of all texts in a row."""
    return np.frombuffer(b"".join(column.to_pylist()), "<i2").astype(np.int64)


def _average(fitted: DataFrame) -> DataFrame:
    """Weights averaged by ``words`` within each partition; rows stream through one at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, weights = 0, 0.0
        for batch in batches:
            for n, w in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                total, weights = total + n, weights + n * np.frombuffer(w, np.float32).astype(float)
        if total:
            yield pa.record_batch([pa.array([total]), pa.array([(weights / total).astype(np.float32).tobytes()])],
                                  ["words", "weights"])

    return fitted.mapInArrow(run, "words long, weights binary")


def fit_network(read: DataFrame, first_documents: int = 1000, first_passes: int = 4) -> np.ndarray:
    """Weights of the network, fitted to every symbol of ``read``; about ``first_documents`` begin."""

    def fit(texts: DataFrame, start: np.ndarray, **how) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            net, seen = recurrent.unpack(start), 0
            for batch in batches:
                if batch.num_rows:
                    symbols = _symbols(batch.column(0))
                    net, seen = recurrent.train(net, symbols, **how), seen + len(symbols)
            if seen:
                yield pa.record_batch([pa.array([seen]), pa.array([recurrent.pack(net).tobytes()])],
                                      ["words", "weights"])
        return texts.select("symbols").mapInArrow(run, "words long, weights binary")

    def weights(rows: list, start: np.ndarray) -> np.ndarray:
        return np.frombuffer(rows[0].weights, np.float32) if rows else start

    start = recurrent.pack(recurrent.new_network())
    first = drawn(read, first_documents).coalesce(1)
    start = weights(fit(first, start, streams=64, rate=5e-3, passes=first_passes).collect(), start)
    fitted = fit(read, start, rate=5e-4)
    groups = F.pmod(F.xxhash64("weights"), F.lit(64))
    return weights(_average(_average(fitted.repartition(64, groups)).repartition(1)).collect(), start)


def network_scores(read: DataFrame, weights: np.ndarray) -> DataFrame:
    """``row, network_log``: the network's log10 probability of the symbols of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = recurrent.unpack(weights)
        for batch in batches:
            if batch.num_rows:
                symbols = _symbols(batch.column(1))
                starts = np.concatenate([[0], np.flatnonzero(symbols == recurrent.END)[:-1] + 1])
                found = recurrent.log_probabilities(net, symbols, starts).astype(float) / math.log(10)
                yield pa.record_batch([batch.column(0), pa.array(np.add.reduceat(found, starts))],
                                      ["row", "network_log"])

    return read.select("row", "symbols").mapInArrow(run, "row long, network_log double")


def score_documents(docs: DataFrame, learn: Column, frequent_words: int = 300_000) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` of every row of ``docs``.

    The model learns from the rows for which ``learn`` holds. ``score`` is its log10
    probability of the whole text, ``base_score`` that of independent words. A text without
    words (null too) is its end mark alone. Repeated rows and rows without an id are scored
    like any other; an empty table gives an empty one.
    """
    docs = docs.select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learn"))
    counts = stored(word_counts(docs.where("learn")), "word-counts")
    vocabulary = build_vocabulary(counts, frequent_words)
    read = read_words(docs, vocabulary, "learn")
    scored = stored(network_scores(read, fit_network(read.where("learn"))), "network-scores")
    count = F.coalesce("n", F.lit(0))
    others = (read.select("row", F.explode("others").alias("word")).join(counts, "word", "left").groupBy("row")
              .agg(F.sum(F.log10(count + PRIOR)).alias("other_log"),
                   F.sum((count > 0).cast("long")).alias("n_other")))
    other_log = F.coalesce("other_log", F.lit(0.0))
    base = math.log10(vocabulary.words + PRIOR * (vocabulary.distinct + 1))
    return read.drop("symbols", "others").join(scored, "row").join(others, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_frequent") + F.coalesce("n_other", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.words).cast("long").alias("train_tokens"),
        (F.col("frequent_log") + other_log - F.col("n_tokens") * base).alias("base_score"),
        (F.col("network_log") + F.col("within_log") + other_log).alias("score"))


def held_out_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all ``documents`` with a model that has not seen every tenth of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    scores = score_documents(docs, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])
