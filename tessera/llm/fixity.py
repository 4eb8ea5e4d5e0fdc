"""Fixity audit of replicated web archives with Merkle trees.

An archive is a set of WARC files. Every record has a SHA-256 digest; a node covers
an ordered range of offsets in one file and hashes the digests within it, and nodes are
hashed together up to one root per file. Replicas that hold the same bytes have the same
roots. Where roots differ, only the branches that mismatch are descended, down to the
records that are damaged, missing or surplus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.words import stored

RANGE_BYTES = 1 << 20
FAN_OUT = 16


def warc_records(pages: DataFrame, date: str = "1970-01-01T00:00:00Z", pages_per_file: int = 4096) -> DataFrame:
    """Pages as WARC resource records: ``file, offset, url, record``.

    ``page_id`` decides the file and the order in it; rows of one id follow each other by
    URL and content. A null page has an empty body. Records lie in a file without gaps.
    """
    body, url = F.coalesce("html", F.lit("")), F.coalesce("url", F.lit(""))
    identity = F.regexp_replace(F.md5(F.concat_ws("\n", "page_id", url, body)),
                                "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5")
    record = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:uuid:"), identity,
        F.lit(f">\r\nWARC-Date: {date}\r\nWARC-Target-URI: "), url,
        F.lit("\r\nWARC-Payload-Digest: sha256:"), F.sha2(body, 256),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"),
        F.lit("\r\n\r\n"), body, F.lit("\r\n\r\n"))
    files = max(1, -(-pages.count() // pages_per_file))
    before = (Window.partitionBy("file").orderBy("page_id", "url", "digest")
              .rowsBetween(Window.unboundedPreceding, -1))
    return (pages.select("page_id", "url", record.alias("record"), F.sha2(body, 256).alias("digest"),
                         F.pmod(F.xxhash64("page_id"), F.lit(files)).alias("file"))
            .withColumn("offset", F.coalesce(F.sum(F.octet_length("record").cast("long")).over(before), F.lit(0)))
            .select("file", "offset", "url", "record"))


def _hashed(digests: Column) -> Column:
    """One digest of ``(order, digest)`` pairs in their order."""
    return F.sha2(F.array_join(F.transform(F.array_sort(digests), lambda d: d["digest"]), ""), 256)


def merkle_tree(records: DataFrame) -> DataFrame:
    """``level, file, node, digest``: records at level 0 (``node`` is the offset), roots at the highest.

    A repeated offset is hashed with all its records. A node hashes 16 children at most,
    or the records that begin within one mebibyte.
    """
    leaves = (records.select("file", F.col("offset").alias("node"), F.sha2("record", 256).alias("digest"))
              .groupBy("file", "node").agg(F.array_join(F.sort_array(F.collect_list("digest")), "").alias("digest")))
    leaves = stored(leaves, "record-digests")
    furthest = leaves.agg(F.max("node")).first()[0] or 0
    level, width, levels = leaves, RANGE_BYTES, [leaves.withColumn("level", F.lit(0))]
    while True:
        step = RANGE_BYTES if len(levels) == 1 else FAN_OUT
        level = (level.groupBy("file", F.floor(F.col("node") / step).alias("parent"))
                 .agg(_hashed(F.collect_list(F.struct("node", "digest"))).alias("digest"))
                 .withColumnRenamed("parent", "node"))
        levels.append(level.withColumn("level", F.lit(len(levels))))
        if furthest < width:
            break
        width *= FAN_OUT
    tree = levels[0]
    for upper in levels[1:]:
        tree = tree.unionByName(upper)
    return stored(tree.select("level", "file", "node", "digest"), "merkle-tree")


def compare_trees(original: DataFrame, replica: DataFrame) -> DataFrame:
    """``file, offset, state`` of every record in which two trees differ.

    ``state`` is ``damaged``, ``missing`` (in the replica) or ``surplus``. Trees of different
    height are compared from the highest level that both have, which covers every file.
    """
    top = min(t.agg(F.max("level")).first()[0] or 0 for t in (original, replica))
    open_nodes = None
    for level in range(top, -1, -1):
        a, b = (t.where(F.col("level") == level).select("file", "node", F.col("digest").alias(name))
                for t, name in ((original, "here"), (replica, "there")))
        if open_nodes is not None:
            parent = F.floor(F.col("node") / (RANGE_BYTES if level == 0 else FAN_OUT))
            a, b = (t.withColumn("parent", parent).join(open_nodes, ["file", "parent"], "left_semi").drop("parent")
                    for t in (a, b))
        differing = a.join(b, ["file", "node"], "full").where(~F.col("here").eqNullSafe(F.col("there")))
        if level:
            open_nodes = stored(differing.select("file", F.col("node").alias("parent")), "mismatching-branches")
    state = F.when(F.col("there").isNull(), "missing").when(F.col("here").isNull(), "surplus").otherwise("damaged")
    return differing.select("file", F.col("node").alias("offset"), state.alias("state"))


def audit_replica(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Compare two sets of ``file, offset, record``; an empty result means equal bytes."""
    return compare_trees(merkle_tree(original), merkle_tree(replica))
