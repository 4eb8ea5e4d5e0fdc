"""Near-duplicate documents by SimHash, linked through pivot distance tables.

A document's fingerprint has 64 bits; a bit is set if more than half of the
hashes of its word shingles have it. Documents whose fingerprints differ in few
bits are linked, and linked documents form a group.

Copies share one fingerprint, so links are searched between distinct
fingerprints only. Each is stored with its Hamming distances to reference
fingerprints (the pivots). By the triangle inequality, two fingerprints that are
``d`` bits apart differ by at most ``d`` in every one of these distances; pairs
that differ by more in any are discarded, the others are verified bit by bit.
Pairs are met only where some blocks of their bits agree: of ``d + 2`` blocks, two
at least hold no differing bit, so every link is met under the key of two blocks.
"""

from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import map_batches, stored, text_bytes
from tessera.operators.components import connected_components
from tessera.sources.tables import read_table

HASH_SEED = 42
BITS = 64


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """The fingerprint of one text as an unsigned integer; 0 if it has no word."""
    words = text.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    digest = xxhash.xxh64_intdigest
    if n == 1:
        hashes = np.array([digest(b" ".join(words), HASH_SEED)], np.uint64)
    else:
        joined = b" ".join(words)
        ends = np.cumsum([len(w) + 1 for w in words])
        starts = np.concatenate(([0], ends[:-1]))[:n].tolist()
        ends = (ends - 1)[shingle_words - 1:].tolist()
        hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends)), np.uint64, n)
    return int(np.packbits(2 * _bit_counts(hashes) > n, bitorder="little").view("<u8")[0])


def _bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashes have each bit; bytes are summed in runs too short to overflow."""
    total = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 255 * 1024):
        part = hashes[start:start + 255 * 1024].astype("<u8", copy=False)
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        whole = len(bits) // 255 * 255
        if whole:
            runs = np.add.reduce(bits[:whole].reshape(-1, 255, BITS), axis=1, dtype=np.uint8)
            total += runs.sum(axis=0, dtype=np.int64)
        total += np.add.reduce(bits[whole:], axis=0, dtype=np.uint8)
    return total


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``doc_id, row_key, fingerprint`` (a signed long holding the 64 bits) of every row."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = np.array([simhash(t, shingle_words) for t in text_bytes(batch.column(2))], np.uint64)
        return pa.record_batch([batch.column(0).cast(pa.int64()), batch.column(1), pa.array(found.view(np.int64))],
                               ["doc_id", "row_key", "fingerprint"])

    return map_batches(docs.select(F.col(id_col), _row_key(id_col, text_col).alias("row_key"), F.col(text_col)), run,
                       "doc_id long, row_key long, fingerprint long")


def _row_key(id_col: str, text_col: str) -> Column:
    """Tells rows apart that share an id or have none."""
    return F.xxhash64(F.col(id_col), F.col(text_col))


def fingerprint_links(distinct: DataFrame, max_bits: int = 2, pivots: int = 8) -> DataFrame:
    """Pairs ``u < v`` of fingerprints that differ in 1 to ``max_bits`` bits.

    ``distinct`` has each ``fingerprint`` once.
    """
    draw = random.Random(BITS)
    references = [draw.getrandbits(BITS) - (1 << BITS - 1) for _ in range(pivots)]
    table = distinct.select("fingerprint", *[
        F.bit_count(F.col("fingerprint").bitwiseXOR(F.lit(r))).cast("byte").alias(f"to_{i}")
        for i, r in enumerate(references)])
    blocks = max_bits + 2
    cuts = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [sum(1 << b for b in range(cuts[i], cuts[i + 1])) for i in range(blocks)]
    masks = [m - (1 << BITS) if m >> BITS - 1 else m for m in masks]
    keys = F.array(*[F.struct(F.lit(k).cast("byte").alias("blocks"),
                              F.col("fingerprint").bitwiseAND(F.lit(masks[i] | masks[j])).alias("bits"))
                     for k, (i, j) in enumerate(itertools.combinations(range(blocks), 2))])
    keyed = table.select(F.explode(keys).alias("key"), "*").select("key.*", "fingerprint",
                                                                  *[f"to_{i}" for i in range(pivots)])
    a, b = keyed.alias("a"), keyed.alias("b")
    near = F.col("a.fingerprint") < F.col("b.fingerprint")
    for i in range(pivots):
        near = near & (F.abs(F.col(f"a.to_{i}") - F.col(f"b.to_{i}")) <= max_bits)
    near = near & (F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= max_bits)
    same_key = (F.col("a.blocks") == F.col("b.blocks")) & (F.col("a.bits") == F.col("b.bits"))
    return (a.join(b, same_key & near)
            .select(F.col("a.fingerprint").alias("u"), F.col("b.fingerprint").alias("v")).distinct())


def _first_of_group(prints: DataFrame, max_bits: int, pivots: int) -> DataFrame:
    """For each ``fingerprint``, the ``first`` row of its group: by id, rows without one last."""
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key"))
    distinct = prints.groupBy("fingerprint").agg(first.alias("own_first"))
    links = stored(fingerprint_links(distinct.select("fingerprint"), max_bits, pivots), "simhash-links")
    labels = stored(connected_components(links).withColumnRenamed("id", "fingerprint"), "simhash-labels")
    linked = distinct.join(labels, "fingerprint", "left")
    first = linked.where(F.col("label").isNotNull()).groupBy("label").agg(F.min("own_first").alias("first"))
    return linked.join(first, "label", "left").select("fingerprint", F.coalesce("first", "own_first").alias("first"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, pivots: int = 8,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id, fingerprint, component_id``.

    ``fingerprint`` is written as 16 hexadecimal digits; ``component_id`` is the
    smallest id of the documents reachable over links. Texts without a word (null
    too) have fingerprint zero and are linked like any other. Repeated rows are
    returned as often as they come; rows without an id keep a null id and take the
    group of their fingerprint. An empty table gives an empty one.
    """
    prints = stored(fingerprints(docs, shingle_words, id_col, text_col), "simhash")
    return prints.join(_first_of_group(prints, max_bits, pivots), "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"))


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, pivots: int = 8) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of each group, the row with the smallest ``doc_id`` stays.

    All columns are kept. Rows without an id stay only where their whole group has none.
    Different texts under one id are judged apart; of equal rows, one stays.
    """
    prints = stored(fingerprints(docs, shingle_words), "simhash")
    kept = _first_of_group(prints, max_bits, pivots).select(F.col("first.row_key").alias("_row_key")).distinct()
    return (docs.withColumn("_row_key", _row_key("doc_id", "text")).join(kept, "_row_key", "left_semi")
            .dropDuplicates(["_row_key", "doc_id"]).select(*docs.columns))


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all ``documents``: 3-word shingles, 2 differing bits at most."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), shingle_words=3, max_bits=2)
