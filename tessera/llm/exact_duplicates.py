"""Exact duplicates of texts, with the most frequent ones taken out before the shuffle.

Texts are compared by digest. A Misra-Gries pass keeps a bounded number of counters and
names every digest that may be frequent; these are counted exactly, and the verified
ones, with the row that stays of each, are broadcast. Their copies are settled where they
are read. The remaining digests have few copies each and are grouped by an ordinary
shuffle. Texts are read once and never shuffled to find the copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import stored
from tessera.sources.tables import read_table

FREQUENT = 0.0005  # share of all rows from which a text is settled by broadcast: at most 2000 such texts


def text_digest(text: Column) -> Column:
    """SHA-256 of the text in lowercase hexadecimal; null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def _winners(rows: DataFrame) -> DataFrame:
    """Per digest, the row that stays (largest id, then latest row) and the number of copies."""
    return rows.groupBy("text_sha256").agg(F.max(F.struct("doc_id", "row")).alias("winner"),
                                           F.count(F.lit(1)).alias("group_size"))


def frequent_winners(rows: DataFrame, share: float = FREQUENT) -> DataFrame:
    """The winners of all digests that at least this share of the rows has: 1 / ``share`` at most."""
    candidates = (rows.stat.freqItems(["text_sha256"], share)
                  .select(F.explode("text_sha256_freqItems").alias("text_sha256")))
    counted = _winners(rows.join(F.broadcast(candidates), "text_sha256", "left_semi"))
    return counted.where(F.col("group_size") >= F.lit(share) * rows.select(F.count(F.lit(1))).scalar())


def copies(docs: DataFrame, share: float = FREQUENT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when identical; null counts as empty. Of equal texts the row with the
    largest id stays, one without an id only where none has one; of rows that also share
    the id, one stays. ``keep_id`` is the id of the row that stays. An empty table gives an
    empty one. Other columns are not read.
    """
    rows = stored(docs.select(F.col(id_col).alias("doc_id"), text_digest(F.col(text_col)).alias("text_sha256"),
                              F.monotonically_increasing_id().alias("row")), "text-digests")
    frequent = stored(frequent_winners(rows, share), "frequent-texts")
    settled = rows.join(F.broadcast(frequent), "text_sha256")
    others = rows.join(F.broadcast(frequent.select("text_sha256")), "text_sha256", "left_anti")
    return settled.unionByName(others.join(_winners(others), "text_sha256")).select(
        "doc_id", F.col("winner.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("winner.row")).alias("kept"), "text_sha256")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact duplicates among all ``documents``, with the row that stays of each."""
    return copies(read_table(spark, data_dir, "documents"))


# One row per document; of equal texts the largest doc_id stays.
DOCUMENT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
