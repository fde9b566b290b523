"""Short codes for vectors: each part of a vector is replaced by the number of
the nearest entry in that part's codebook.

The nearest entry is found in a tree of near neighbours. A node holds a few split
points; every other entry belongs to its nearest split point. For each pair of a
split point and a group, the node keeps the least and the largest distance between
them. A query measures its distance to the split points, and whole groups drop
out where the triangle inequality rules out anything as near as the best so far.
Distances are whole numbers; their roots are only used to rule out groups, with a
margin for rounding, so ties always reach the comparison of whole numbers.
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

FANOUT = 16  # split points of a node
MARGIN = 2.0**-50  # relative error of a few rounded roots


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances between the rows of two whole-number matrices, in
    floating point where all values stay whole there."""
    if len(a) and len(b):
        largest = int(max(np.abs(a).max(), np.abs(b).max()))
        if 4 * a.shape[1] * largest**2 < 2**53:
            a, b = a.astype(np.float64), b.astype(np.float64)
    return ((a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2 * (a @ b.T)).astype(np.int64)


class NeighbourTree:
    """A tree over some ``entries`` of a codebook, given by their ``numbers``."""

    def __init__(self, entries: np.ndarray, numbers: np.ndarray | None = None):
        numbers = np.arange(len(entries)) if numbers is None else numbers
        self.groups: list[NeighbourTree | None] = []
        if len(numbers) <= 2 * FANOUT:
            self.splits, self.points = numbers, entries[numbers]
            return
        # Split points far from each other: each is the farthest from those before.
        chosen, apart = [0], squared_distances(entries[numbers], entries[numbers[:1]])[:, 0]
        while len(chosen) < FANOUT:
            chosen.append(int(apart.argmax()))
            apart = np.minimum(apart, squared_distances(entries[numbers], entries[numbers[chosen[-1:]]])[:, 0])
        self.splits, self.points = numbers[chosen], entries[numbers[chosen]]
        rest = np.delete(numbers, np.unique(chosen))
        between = squared_distances(self.points, entries[rest])
        nearest = between.argmin(axis=0)
        self.least, self.most = np.zeros((FANOUT, FANOUT)), np.zeros((FANOUT, FANOUT))
        for group in range(FANOUT):
            members = nearest == group
            self.groups.append(NeighbourTree(entries, rest[members]) if members.any() else None)
            if members.any():
                self.least[:, group] = np.sqrt(between[:, members].min(axis=1))
                self.most[:, group] = np.sqrt(between[:, members].max(axis=1))

    def search(self, queries: np.ndarray, best: np.ndarray, number: np.ndarray, rows: np.ndarray) -> None:
        """Improve ``best`` (squared distances) and ``number`` of the given rows."""
        found = squared_distances(queries[rows], self.points)
        near = found.min(axis=1)
        first = np.where(found == near[:, None], self.splits, np.iinfo(np.int64).max).min(axis=1)
        better = (near < best[rows]) | ((near == best[rows]) & (first < number[rows]))
        best[rows[better]], number[rows[better]] = near[better], first[better]
        away = np.sqrt(found)
        for group, tree in enumerate(self.groups):
            if tree is None:
                continue
            reach = np.sqrt(best[rows])[:, None]
            margin = (away + reach + self.most[:, group]) * MARGIN
            possible = ((away - reach <= self.most[:, group] + margin)
                        & (away + reach >= self.least[:, group] - margin)).all(axis=1)
            if possible.any():
                tree.search(queries, best, number, rows[possible])


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each part's nearest entry; of equally near
    ones, the smaller number."""
    best = np.full(len(parts), np.iinfo(np.int64).max)
    number = np.full(len(parts), np.iinfo(np.int64).max)
    if len(parts):
        NeighbourTree(entries).search(parts, best, number, np.arange(len(parts)))
    return number, best


def encode(rows: DataFrame, key: str, vector: str, carry: tuple[str, ...] = (), parts: int = 4, entries: int = 256,
           rounds: int = 4, scale: int = 1024) -> tuple[DataFrame, np.ndarray]:
    """``id``, ``row`` (the columns named in ``carry``), ``code`` (two hex digits
    for each part) and ``error`` (squared distance to the coded vector) of every
    vector, and the codebooks (part, entry, component).

    Components are taken as floor(scale * x). NULL vectors and those with NULL,
    non-finite or, when scaled, components of 2**27 or more are left out, as are
    vectors of another length than most, and all if that length can't be cut into
    equal parts. Codebooks start as the parts of the vectors with the smallest ids;
    fewer vectors give fewer entries. ``rounds`` times, all parts are assigned and
    used entries moved to their means, rounded down. ``entries`` is 256 at most.
    """
    whole = saved(integer_vectors(rows, key, vector, scale, carry))
    usual = whole.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    size = usual["n"] if usual and usual["n"] % parts == 0 else 0
    vectors = whole.where((F.size("v") == size) & (F.size("v") > 0))
    first = vectors.orderBy(F.col("id").asc_nulls_last(), "v").limit(entries).collect()
    schema = f"id {whole.schema['id'].dataType.simpleString()}, row {whole.schema['row'].dataType.simpleString()}"
    if not first:
        return vectors.select("id", "row", F.lit("").alias("code"), F.lit(0).cast("bigint").alias("error")), np.zeros(
            (parts, 0, 0), np.int64)
    width = size // parts
    books = np.array([r.v for r in first], np.int64).reshape(-1, parts, width).transpose(1, 0, 2)

    def cut(batch: pa.RecordBatch) -> np.ndarray:
        return matrix(batch.column("v"), size).reshape(-1, parts, width)

    def adding(current: np.ndarray):
        def run(batches):
            n = current.shape[1]
            counts, sums = np.zeros((parts, n), np.int64), np.zeros(current.shape, np.int64)
            for batch in batches:
                vectors = cut(batch)
                for p in range(parts):
                    c, s = component_sums(nearest_entries(vectors[:, p], current[p])[0], vectors[:, p], n)
                    counts[p] += c
                    sums[p] += s
            yield pa.record_batch([np.arange(sums.size), np.repeat(counts.ravel(), width), sums.ravel()],
                                  ["at", "n", "total"])
        return run

    for _ in range(rounds):
        added = vectors.select("v").mapInArrow(adding(books), "at long, n long, total long").groupBy("at").agg(
            F.sum("n"), F.sum("total")).orderBy("at").collect()
        table = np.array([tuple(r) for r in added], np.int64)
        books = floor_means(books.reshape(-1, width), table[::width, 1], table[:, 2].reshape(-1, width)).reshape(
            books.shape)

    final = books

    def coding(batches):
        for batch in batches:
            vectors = cut(batch)
            found = [nearest_entries(vectors[:, p], final[p]) for p in range(parts)]
            codes = np.stack([number for number, _ in found], axis=1).astype(np.uint8)
            yield pa.record_batch([batch.column("id"), batch.column("row"), pa.array([c.tobytes().hex() for c in codes]),
                                   sum(error for _, error in found)], ["id", "row", "code", "error"])

    return vectors.mapInArrow(coding, f"{schema}, code string, error long"), final


def run_vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector's code and error, with the error of all vectors of its label
    (NULL if beyond 64 bits) and a digest of the codebooks."""
    coded, books = encode(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding", ("label",))
    coded = saved(coded.select("id", "row.label", "code", "error"))
    labels = coded.groupBy(F.col("label").alias("__label")).agg(F.try_sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(labels, F.col("label").eqNullSafe(F.col("__label"))).select(
        F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
