"""Packing tokenized documents into training sequences of one length.

A document longer than a sequence is cut into full pieces, of which the first may
be shorter. What remains is a bin-packing problem in which only lengths matter, so
it is solved on the number of pieces of each length, a table no longer than a
sequence. For the longest piece left, combinations of one, two or three lengths
that fill its gap exactly are looked up and consumed as often as their counts
allow; where none exists, the longest piece that fits goes in and the search goes
on with the rest of the gap. Pieces then take the places planned for their length.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.tokens import encoder
from tessera.llm.words import map_batches, stored
from tessera.sources.tables import read_table

END_ID = 2
PLACE = "length int, first long, copies int, sequences long, sequence long, at int"


def token_pieces(docs: DataFrame, tokenizer_dir: str, max_tokens: int = 1024, with_ids: bool = True,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize every row and cut it: ``doc_id, piece, start, length, ids_crc32`` and ``ids``.

    An end id follows each text; null and empty texts consist of it alone. Repeated
    rows give repeated pieces. ``with_ids=False`` leaves out the ids themselves.
    """

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        encode, end = encoder(tokenizer_dir).encode, END_ID.to_bytes(4, "little")
        rows = []
        for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            ids = encode(text or "") + end
            cuts = list(range(len(ids) // 4 % max_tokens, len(ids) // 4, max_tokens)) + [len(ids) // 4]
            cuts = cuts if cuts[0] == 0 else [0, *cuts]
            for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                part = ids[4 * a:4 * b]
                rows.append((doc, piece, a, b - a, zlib.crc32(part), part if with_ids else None))
        doc, piece, start, length, crc, part = zip(*rows)
        columns = {"doc_id": pa.array(doc, pa.int64()), "piece": pa.array(piece, pa.int32()),
                   "start": pa.array(start, pa.int64()), "length": pa.array(length, pa.int64()),
                   "ids_crc32": pa.array(crc, pa.int64())}
        if with_ids:
            columns["ids"] = pa.array([np.frombuffer(p, "<i4") for p in part], pa.list_(pa.int32()))
        return pa.record_batch(columns)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return map_batches(docs.select(F.col(id_col), F.col(text_col)), run, schema)


def _exact_fill(gap: int, left: np.ndarray) -> Iterator[tuple[int, ...]]:
    """One, two or three lengths that add up to ``gap``, from those with pieces ``left``; long ones first."""
    there = left > 0
    if there[gap]:
        yield (gap,)

    def pairs(total: int) -> np.ndarray:
        low = np.arange(1, total // 2 + 1)
        return low[there[low] & there[total - low]]

    for a in pairs(gap):
        yield (gap - int(a), int(a))
    for c in np.flatnonzero(there[:gap - 1])[::-1]:
        for a in pairs(gap - int(c))[:1]:
            yield (int(c), gap - int(c) - int(a), int(a))


def plan_sequences(counts: dict[int, int], max_tokens: int = 1024) -> list[tuple[int, int, int, int, int, int]]:
    """Places for pieces, given how many there are of each length.

    Each place reads ``length, first, copies, sequences, sequence, at``: of the pieces
    of this length, those numbered from ``first`` go in groups of ``copies`` into so many
    ``sequences`` from number ``sequence`` on, each group starting ``at`` this token.
    """
    left = np.zeros(max_tokens + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    taken, places, sequence = Counter(), [], 0
    for longest in range(max_tokens, 0, -1):
        while left[longest]:
            pattern, gap = [(longest, 1)], max_tokens - longest
            spare = left.copy()
            spare[longest] -= 1
            while gap and spare[:gap + 1].any():
                fill = next((f for f in _exact_fill(gap, spare)
                             if all(spare[n] >= k for n, k in Counter(f).items())), None)
                if fill:
                    pattern += [(n, 1) for n in fill]
                    break
                best = int(np.flatnonzero(spare[:gap + 1])[-1])
                copies = min(gap // best, int(spare[best]))
                pattern.append((best, copies))
                spare[best] -= copies
                gap -= copies * best
            uses = Counter()
            for n, copies in pattern:
                uses[n] += copies
            times, at = min(int(left[n]) // k for n, k in uses.items()), 0
            for n, copies in pattern:
                places.append((n, taken[n], copies, times, sequence, at))
                taken[n] += copies * times
                left[n] -= copies * times
                at += copies * n
            sequence += times
    return places


def best_fit_pack(pieces: DataFrame, max_tokens: int = 1024, buckets: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece; other columns stay as they are.

    ``pieces`` has ``doc_id, piece, ids_crc32`` and a ``length`` of 1 to ``max_tokens``, and
    should be a stored table, since it is read twice. Pieces of one length are numbered
    within hash ``buckets``, so that a length that most pieces have is spread over many
    tasks. Equal rows are interchangeable.
    """
    spark = pieces.sparkSession
    bucket = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets))
    keyed = pieces.withColumn("_bucket", bucket)
    sizes = keyed.groupBy("length", "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    counts = {r.length: r.n for r in sizes.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    plan = spark.createDataFrame(plan_sequences(counts, max_tokens), PLACE)
    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    order = Window.partitionBy("length", "_bucket").orderBy("doc_id", "piece", "ids_crc32")
    ranked = (keyed.withColumn("_rank", F.row_number().over(order) - 1)
              .join(sizes, ["length", "_bucket"]).withColumn("_rank", F.col("_rank") + F.col("_before")))
    p = F.broadcast(plan.select(*[F.col(c).alias(f"_{c}") for c in plan.columns]))
    index = F.col("_rank") - F.col("_first")
    inside = (index >= 0) & (index < F.col("_copies") * F.col("_sequences"))
    return (ranked.join(p, (F.col("length") == F.col("_length")) & inside)
            .select(*pieces.columns,
                    (F.col("_sequence") + F.floor(index / F.col("_copies"))).cast("long").alias("sequence_id"),
                    (F.col("_at") + F.pmod(index, F.col("_copies")) * F.col("length")).cast("long").alias("offset")))


def packed_sequences(docs: DataFrame, tokenizer_dir: str, max_tokens: int = 1024) -> DataFrame:
    """The training sequences themselves: ``sequence_id, ids``, at most ``max_tokens`` ids each."""
    placed = best_fit_pack(stored(token_pieces(docs, tokenizer_dir, max_tokens), "token-pieces"), max_tokens)
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return placed.groupBy("sequence_id").agg(F.flatten(parts["ids"]).alias("ids"))


def packing_layout(docs: DataFrame, tokenizer_dir: str, max_tokens: int = 1024) -> DataFrame:
    """Where every piece of every document goes, without the ids."""
    pieces = stored(token_pieces(docs, tokenizer_dir, max_tokens, with_ids=False), "piece-lengths")
    return best_fit_pack(pieces, max_tokens)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Layout of all ``documents`` in sequences of 1024 tokens; TOKENIZER_DIR names the vocabulary folder."""
    return packing_layout(read_table(spark, data_dir, "documents"), os.environ["TOKENIZER_DIR"])
