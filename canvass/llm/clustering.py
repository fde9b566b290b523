"""Clustering of vectors by exact distances from bit planes.

A vector of 64 whole numbers is stored as bit planes: bit b of all components
is one 64-bit word. The product of two vectors is then a sum over pairs of their
planes, of the number of bits set in both, weighted by the planes' values. With
nine planes a vector takes 72 bytes, and no product is ever rounded.

Vectors never move: each round every task assigns its own and adds them up, and
only these sums, one row for each centroid and component, are combined.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.llm.common import saved
from canvass.llm.integer_vectors import component_sums, floor_means, integer_vectors, matrix
from canvass.sources.crm import read_table

SIZE = 64  # components of a vector, one for each bit of a word


def weights(planes: int) -> np.ndarray:
    """Value of each plane: powers of two, the sign plane's negative."""
    return np.array([1 << b for b in range(planes - 1)] + [-(1 << (planes - 1))], np.int64)


def pack(values: np.ndarray, planes: int) -> np.ndarray:
    """Whole numbers (rows, 64) as bit planes (rows, planes)."""
    bits = (values[:, None, :] >> np.arange(planes)[None, :, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=2).view(np.uint64)[:, :, 0]


def unpack(packed: np.ndarray) -> np.ndarray:
    """The whole numbers of bit planes."""
    bits = np.unpackbits(np.ascontiguousarray(packed)[:, :, None].view(np.uint8), axis=2)
    return np.einsum("npc,p->nc", bits, weights(packed.shape[1]))


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of packed vectors; the leading shapes are broadcast."""
    total: np.ndarray | int = 0
    for i, wi in enumerate(weights(a.shape[-1])):
        for j, wj in enumerate(weights(b.shape[-1])):
            total = total + np.bitwise_count(a[..., i] & b[..., j]).astype(np.int64) * (wi * wj)
    return total


def assign(packed: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each vector's nearest centroid; of equally
    near ones, the smaller number."""
    distances = products(packed, packed)[:, None] + products(centroids, centroids)[None, :] - 2 * products(
        packed[:, None, :], centroids[None, :, :])
    nearest = distances.argmin(axis=1)
    return nearest, distances[np.arange(len(packed)), nearest]


def cluster(rows: DataFrame, key: str, vector: str, clusters: int = 40, rounds: int = 5, scale: int = 256,
            seed: int = 2) -> tuple[DataFrame, np.ndarray]:
    """``id, cluster, distance`` of every vector, and the centroids.

    Components are taken as floor(scale * x). Vectors take part if they have
    exactly 64 components, none NULL or non-finite, and none of 2**27 or more
    when scaled. Centroids start as the vectors whose ids have the smallest
    hashes; fewer vectors give fewer centroids, and none an empty result. Rows
    that repeat an id are clustered like others. ``rounds`` times, all vectors are
    assigned and centroids moved to their means, rounded down.
    """
    spark = rows.sparkSession
    whole = integer_vectors(rows, key, vector, scale).where(F.size("v") == SIZE)
    largest = whole.agg(F.max(F.array_max(F.transform("v", lambda x: F.greatest(x, -1 - x))))).first()[0]
    planes = int(largest or 0).bit_length() + 1

    def packing(batches):
        for batch in batches:
            packed = pack(matrix(batch.column("v"), SIZE), planes)
            yield pa.record_batch([batch.column("id"), pa.array([r.tobytes() for r in packed], pa.binary())],
                                  ["id", "planes"])

    def read(batch: pa.RecordBatch) -> np.ndarray:
        return np.frombuffer(b"".join(batch.column("planes").to_pylist()), np.uint64).reshape(-1, planes)

    id_type = whole.schema["id"].dataType.simpleString()
    vectors = saved(whole.select("id", "v").mapInArrow(packing, f"id {id_type}, planes binary"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = vectors.orderBy(order.asc_nulls_last(), "planes").limit(clusters).collect()
    if not first:
        return vectors.select("id", F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance")), np.zeros(
            (0, SIZE), np.int64)
    centroids = unpack(np.frombuffer(b"".join(r.planes for r in first), np.uint64).reshape(-1, planes))

    def adding(current: np.ndarray):
        def run(batches):
            counts, sums = np.zeros(len(current), np.int64), np.zeros(current.shape, np.int64)
            for batch in batches:
                packed = read(batch)
                n, s = component_sums(assign(packed, pack(current, planes))[0], unpack(packed), len(current))
                counts, sums = counts + n, sums + s
            yield pa.record_batch([np.repeat(np.arange(len(current)), SIZE), np.tile(np.arange(SIZE), len(current)),
                                   np.repeat(counts, SIZE), sums.ravel()], ["cluster", "at", "n", "total"])
        return run

    for _ in range(rounds):
        parts = vectors.mapInArrow(adding(centroids), "cluster long, at long, n long, total long")
        added = parts.groupBy("cluster", "at").agg(F.sum("n"), F.sum("total")).orderBy("cluster", "at").collect()
        table = np.array([tuple(r) for r in added], np.int64)
        centroids = floor_means(centroids, table[::SIZE, 2], table[:, 3].reshape(-1, SIZE))

    final = centroids

    def assigning(batches):
        for batch in batches:
            nearest, distance = assign(read(batch), pack(final, planes))
            yield pa.record_batch([batch.column("id"), nearest.astype(np.int32), distance], ["id", "cluster", "distance"])

    return vectors.mapInArrow(assigning, f"id {id_type}, cluster int, distance long"), final


def run_vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector's cluster and distance, with the sums over its cluster and all
    vectors (NULL if beyond 64 bits) and a digest of its centroid."""
    found, centroids = cluster(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    found = saved(found)
    digests = [(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())]
    sums = found.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))
    known = spark.createDataFrame(digests, "cluster int, centroid_sha256 string").join(sums, "cluster")
    inertia = found.select(F.try_sum("distance")).scalar()
    return found.join(F.broadcast(known), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", inertia.alias("inertia"),
        "centroid_sha256")
