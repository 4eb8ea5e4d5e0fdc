"""Connected components of an undirected graph, labelled by their smallest vertex.

Alternating *large-star* and *small-star* rounds (Kiveris, Lattanzi, Mirrokni,
Rastogi, Vassilvitskii, "Connected Components in MapReduce and Beyond", 2014)
contract every component to a star around its minimum in a logarithmic number
of rounds, where plain label propagation needs as many rounds as the longest
chain. Each round is two grouped aggregates and two joins; the edge set is
checkpointed to the shared checkpoint folder after every round, so lineage
stays one round deep and a lost executor recomputes at most one round. The
Spark driver only reads a convergence flag per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import checkpoint_root


def _both_directions(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour larger than u to the smallest vertex of u's neighbourhood."""
    d = _both_directions(edges)
    m = d.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (d.where(F.col("v") > F.col("u")).join(m, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link u and its smaller neighbours to the smallest of them."""
    d = _both_directions(edges).where(F.col("v") <= F.col("u"))
    m = d.groupBy("u").agg(F.min("v").alias("m"))
    linked = d.join(m, "u")
    out = (linked.select(F.col("v").alias("u"), F.col("m").alias("v"))
           .unionByName(m.select("u", F.col("m").alias("v"))))
    return out.where(F.col("u") != F.col("v")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every vertex points at one vertex at most, and never at one that points further.

    One job: per vertex, the number of edges leaving it and whether one enters it.
    """
    out_degree = edges.groupBy("u").agg(F.count(F.lit(1)).alias("_out"))
    entered = edges.select(F.col("v").alias("u")).distinct().withColumn("_in", F.lit(True))
    bad = (out_degree.join(entered, "u", "full_outer")
           .where((F.col("_out") > 1) | (F.col("_out").isNotNull() & F.col("_in").isNotNull())))
    return bad.limit(1).count() == 0


def connected_components(edges: DataFrame, vertices: DataFrame | None = None) -> DataFrame:
    """Map every vertex to the smallest vertex of its component.

    ``edges`` has columns ``u`` and ``v`` (self-loops and repeats allowed);
    ``vertices`` has ``id`` (isolated vertices map to themselves). Returns
    ``id, label``.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    e = (edges.where(F.col("u").isNotNull() & F.col("v").isNotNull() & (F.col("u") != F.col("v")))
         .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    e = e.checkpoint()
    while not _is_star_forest(e):
        e = _small_star(_large_star(e)).checkpoint()
    # Every remaining edge is (leaf, root) with root the component minimum.
    ids = _both_directions(edges).select(F.col("u").alias("id")).where(F.col("id").isNotNull())
    if vertices is not None:
        ids = ids.unionByName(vertices.select("id").where(F.col("id").isNotNull()))
    ids = ids.distinct()
    labels = e.select(F.col("u").alias("id"), F.col("v").alias("label"))
    return (ids.join(labels, "id", "left")
            .select("id", F.coalesce("label", "id").alias("label")))
