"""Centroid clustering of integer vectors with exact distances from bit planes.

A vector has 64 integer components. Its planes are 64-bit words: word ``b`` holds bit ``b``
of every component, and the last one the signs (two's complement), so a vector takes as
many words as its widest component has bits. A dot product is the sum over all pairs of
planes of their common ones, counted by AND and popcount and weighted by the powers of
two of both planes. Squared distances follow from dot products. All numbers are exact
integers, so results do not depend on partitioning.

Each round reads the stored planes once and sends back one sum per centroid and component.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import stored
from tessera.sources.tables import read_table

COMPONENTS = 64
WIDEST = 28  # bits of a component, so that squared distances fit in 64


def plane_weights(n: int) -> np.ndarray:
    """What a one in each of ``n`` planes is worth: powers of two, the last negative."""
    weights = 1 << np.arange(n, dtype=np.int64)
    weights[-1] *= -1
    return weights


def to_planes(vectors: np.ndarray) -> np.ndarray:
    """The planes of integer vectors, one row of unsigned words for each."""
    low, high = int(vectors.min(initial=0)), int(vectors.max(initial=0))
    width = max(high.bit_length(), (~low).bit_length()) + 1
    if width > WIDEST:
        raise ValueError(f"components take {width} bits, of which {WIDEST} are supported")
    planes = [np.packbits((vectors >> b & 1).astype(np.uint8), axis=1, bitorder="little").view("<u8")
              for b in range(width)]
    return np.concatenate(planes, axis=1).astype(np.uint64)


def from_planes(planes: np.ndarray) -> np.ndarray:
    """The integer vectors that the planes were made of."""
    bits = np.unpackbits(np.ascontiguousarray(planes, "<u8").view(np.uint8), axis=1, bitorder="little")
    return np.einsum("npc,p->nc", bits.reshape(*planes.shape, COMPONENTS), plane_weights(planes.shape[1]))


def dot_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Dot products of vectors given as planes along the last axis; the other axes are matched as NumPy does."""
    out = np.zeros(np.broadcast_shapes(a.shape[:-1], b.shape[:-1]), np.int64)
    for i, own in enumerate(plane_weights(a.shape[-1])):
        for j, other in enumerate(plane_weights(b.shape[-1])):
            out += own * other * np.bitwise_count(a[..., i] & b[..., j])
    return out


def nearest(planes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of the nearest centroid and the squared distance to it; of equal ones the first."""
    distances = (dot_products(planes, planes)[:, None] + dot_products(centroids, centroids)
                 - 2 * dot_products(planes[:, None], centroids))
    cluster = distances.argmin(axis=1)
    return cluster, distances[np.arange(len(planes)), cluster]


def _planes_of(column: pa.ListArray) -> np.ndarray:
    """Stored planes as one array; narrower vectors are widened by repeating their signs."""
    sizes = np.diff(column.offsets.to_numpy())
    place = np.minimum(np.arange(sizes.max()), sizes[:, None] - 1) + column.offsets.to_numpy()[:-1, None]
    return column.values.to_numpy().view(np.uint64)[place]


def quantized(vectors: DataFrame, scale: int = 64, id_col: str = "vec_id",
              vector_col: str = "embedding") -> DataFrame:
    """``vec_id, planes`` of every vector, its components turned into ``floor(scale * x)``.

    Vectors that are null, have another number of components than 64, or hold a null or
    non-finite one are left out. Components that need more than 28 bits raise an error.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = batch.column(1).flatten().to_numpy().reshape(-1, COMPONENTS)
                planes = to_planes(np.floor(scale * x).astype(np.int64)).view(np.int64)
                yield pa.record_batch([batch.column(0), pa.array(list(planes))], ["vec_id", "planes"])

    x = F.col(vector_col).cast("array<double>")
    usable = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return (vectors.where((F.size(vector_col) == COMPONENTS) & usable)
            .select(F.col(id_col).cast("long").alias("vec_id"), x.alias("x"))
            .mapInArrow(run, "vec_id long, planes array<long>"))


def first_centroids(packed: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors with the smallest SHA-256 of ``seed:vec_id``, in that order; those without an id last."""
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = packed.orderBy(key.asc_nulls_last(), "planes").limit(k).collect()
    return _planes_of(pa.array([r.planes for r in rows], pa.list_(pa.int64()))) if rows else np.empty((0, 1), np.uint64)


def assigned(packed: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``vec_id, cluster, distance`` of every vector."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cluster, distance = nearest(_planes_of(batch.column(1)), centroids)
                yield pa.record_batch([batch.column(0), pa.array(cluster, pa.int32()), pa.array(distance)],
                                      ["vec_id", "cluster", "distance"])

    return packed.mapInArrow(run, "vec_id long, cluster int, distance long")


def moved_centroids(packed: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Every centroid moved to the mean of its vectors, rounded down; one without vectors stays."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(centroids), COMPONENTS + 1), np.int64)
        for batch in batches:
            if batch.num_rows:
                planes = _planes_of(batch.column(1))
                cluster, _ = nearest(planes, centroids)
                members = (cluster == np.arange(len(centroids))[:, None]).astype(np.int64)
                total += members @ np.column_stack([from_planes(planes), np.ones(len(planes), np.int64)])
        cluster, place = np.nonzero(total)
        yield pa.record_batch([pa.array(cluster), pa.array(place), pa.array(total[cluster, place])],
                              ["cluster", "place", "total"])

    sums = (packed.mapInArrow(run, "cluster long, place long, total long")
            .groupBy("cluster", "place").agg(F.sum("total").alias("total")).collect())
    total = np.zeros((len(centroids), COMPONENTS + 1), np.int64)
    for r in sums:
        total[r.cluster, r.place] = r.total
    filled = total[:, -1] > 0
    vectors = from_planes(centroids)
    vectors[filled] = total[filled, :-1] // total[filled, -1:]
    return to_planes(vectors)


def clusters(vectors: DataFrame, k: int = 16, rounds: int = 3, seed: int = 1, scale: int = 64,
             id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per usable vector: ``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256``.

    ``distance`` is squared; the inertias are its sums over the cluster and over all
    vectors. The digest is that of the final centroid's components, joined by commas.
    With fewer than ``k`` vectors each one starts a cluster. Of equally near centroids the
    smaller number wins. Repeated rows count as often as they come; an empty table gives
    an empty one.
    """
    packed = stored(quantized(vectors, scale, id_col, vector_col), "bit-planes")
    centroids = first_centroids(packed, k, seed)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved_centroids(packed, centroids)
    rows = stored(assigned(packed, centroids), "clusters")
    digests = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
               for i, c in enumerate(from_planes(centroids).tolist())]
    named = packed.sparkSession.createDataFrame(digests, "cluster int, centroid_sha256 string")
    inertia = rows.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    whole = rows.select(F.sum("distance")).scalar()
    return rows.join(F.broadcast(inertia.join(named, "cluster")), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", whole.alias("inertia"), "centroid_sha256")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """16 clusters of all ``embeddings`` after three rounds."""
    return clusters(read_table(spark, data_dir, "embeddings"))
