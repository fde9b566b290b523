"""Approximate nearest neighbours by largest inner product.

The vectors are dealt out into parts of similar ones. In each part, a graph links
every vector to its nearest ones. It starts from neighbours within blocks and
improves by NN-descent: whoever shares a neighbour is compared, and better links
replace worse ones. A query walks the graphs of the parts nearest to it greedily,
from a few starting points to their neighbours, and on from the best found.

A graph is built and walked in one task and never leaves it. Vectors are shuffled
once to find copies and once to their part, and only queries go to several parts,
so what is moved grows with the input. Up to some ``MOST`` times ``VISITED`` / 2
vectors, every query sees all parts. Equal vectors are one node of a graph.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from canvass.sources.crm import read_table

PARTS = 12  # parts of a table that isn't too large for so few
LEAST, MOST = 500, 250_000  # vectors wanted in a part
VISITED = 2 * PARTS  # most parts that a query is sent to
SAMPLE = 100  # vectors for each part, from which the parts' centres are found
DEGREE = 32  # neighbours kept for each vector
BLOCK = 5000  # vectors compared with each other at the start
TREES = 2  # different ways of forming such blocks
ROUNDS = 8  # of NN-descent, at most
HOOD = 8  # neighbours each way that meet in a round
BEAM = 64  # best vectors that a query keeps on its walk
STEP = 4  # of them that it moves on from at once


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """``id, v`` without vectors that are NULL, all zero, or hold NULL or
    non-finite numbers."""
    exact = "float" if vectors.schema[vector].dataType.simpleString() == "array<float>" else "double"
    return vectors.select(vectors[key].cast("long").alias("id"), vectors[vector].cast(f"array<{exact}>").alias("v")).where(
        ~F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
        & F.exists("v", lambda x: x != 0) & F.col("id").isNotNull())


def _even(values: np.ndarray, longest: float) -> np.ndarray:
    """``values`` with one more number, which makes all vectors equally long, so
    that the largest inner product is also the smallest angle."""
    rest = np.sqrt(np.maximum(longest - (values.astype(float) ** 2).sum(axis=1), 0))
    return np.column_stack([values, rest]).astype(np.float32)


def centres_of(sample: np.ndarray, parts: int) -> np.ndarray:
    """A row for each of about ``parts`` parts, the centre of its vectors. Where
    many vectors are near one centre, several parts share it."""
    sample = np.unique(sample, axis=0)
    centres = sample[np.random.default_rng(1).permutation(len(sample))[:parts]]
    for _ in range(6):
        cell = _nearness(sample, centres).argmax(axis=1)
        size = np.bincount(cell, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, cell, sample)
        centres = np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], centres)
    return np.repeat(centres, np.maximum(1, np.round(size * parts / len(sample))).astype(int), axis=0)


def _nearness(values: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return values @ centres.T - (centres ** 2).sum(axis=1) / 2


def _packed(rows: DataFrame, parts_of: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """``id, vector, parts``: vectors as bytes, with the parts they go to."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            values = batch.column(1).flatten().to_numpy().reshape(batch.num_rows, -1)
            yield pa.record_batch([batch.column(0), pa.array([v.tobytes() for v in values], pa.binary()),
                                   pa.array(list(parts_of(values).astype(np.int32)), pa.list_(pa.int32()))],
                                  ["id", "vector", "parts"])

    return rows.select("id", "v").mapInArrow(pack, "id long, vector binary, parts array<int>")


def _first(ids: np.ndarray) -> np.ndarray:
    """Where in its row a number stands for the first time."""
    order = np.argsort(ids, axis=1, kind="stable")
    ordered = np.take_along_axis(ids, order, 1)
    new = np.ones(ids.shape, bool)
    np.put_along_axis(new, order[:, 1:], ordered[:, 1:] != ordered[:, :-1], 1)
    return new


def _best(near: np.ndarray, keep: int, *others: np.ndarray) -> list[np.ndarray]:
    """The ``keep`` largest of each row of ``near``, in any order, and what
    ``others`` hold at their places."""
    if keep >= near.shape[1]:
        return [near, *others]
    order = np.argpartition(-near, keep - 1, axis=1)[:, :keep]
    return [np.take_along_axis(x, order, 1) for x in (near, *others)]


def neighbour_graph(values: np.ndarray) -> np.ndarray:
    """The row numbers of ``DEGREE`` near vectors for each row of ``values``."""
    count, chance = len(values), np.random.default_rng(1)
    keep = min(DEGREE, count - 1)
    if not keep:
        return np.zeros((count, 1), np.int32)
    near, links = np.zeros((count, 0), np.float32), np.zeros((count, 0), np.int32)
    blocks = math.ceil(count / BLOCK)
    for _ in range(TREES if blocks > 1 else 1):
        signs = values @ chance.standard_normal((values.shape[1], 16)).astype(np.float32) > 0
        own, ids = np.full((count, keep), -np.inf, np.float32), np.zeros((count, keep), np.int32)
        for block in np.array_split(np.argsort(signs @ (1 << np.arange(16)), kind="stable"), blocks):
            for rows in np.array_split(np.arange(len(block)), math.ceil(len(block) / 1000)):
                found = values[block[rows]] @ values[block].T
                found[np.arange(len(rows)), rows] = -np.inf
                found, at = _best(found, keep, np.broadcast_to(np.arange(len(block)), found.shape))
                own[block[rows], :found.shape[1]], ids[block[rows], :found.shape[1]] = found, block[at]
        near, links = np.hstack([near, own]), np.hstack([links, ids])
        near[~_first(links)] = -np.inf
        near, links = _best(near, keep, links)
    for _ in range(ROUNDS):
        # Whom a vector is linked to, and some of those that are linked to it.
        mixed = chance.permutation(count * keep)
        to = links.ravel()[mixed]
        order = np.argsort(to, kind="stable")
        to, by = to[order], (mixed // keep)[order]
        nth = np.arange(len(to)) - np.searchsorted(to, to)
        back = np.repeat(np.arange(count, dtype=np.int32)[:, None], HOOD, axis=1)
        back[to[nth < HOOD], nth[nth < HOOD]] = by[nth < HOOD]
        hoods = np.hstack([links[:, chance.permutation(keep)[:HOOD]], back])
        better = 0
        for start in range(0, count, 500):
            rows = np.arange(start, min(start + 500, count))
            others = np.hstack([links[rows], hoods[hoods[rows]].reshape(len(rows), -1)])
            found = np.matmul(values[others], values[rows][:, :, None])[:, :, 0]
            found[~_first(others) | (others == rows[:, None])] = -np.inf
            found, others = _best(found, keep, others)
            better += np.count_nonzero(found.min(axis=1) > near[rows].min(axis=1) + 1e-6)
            near[rows], links[rows] = found, others
        if better < 0.05 * count:
            break
    return links


def walk(values: np.ndarray, links: np.ndarray, queries: np.ndarray, beam: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Numbers of queries and, for each, those of the up to ``beam`` nearest rows
    of ``values`` that it finds on the graph ``links``; -1 fills up."""
    # Long vectors are near to many queries; the others are spread over the part.
    starts = np.unique(np.append(np.argsort(values[:, -1], kind="stable")[:16], np.linspace(0, len(values) - 1, 48).astype(int)))
    many = max(1, min(1000, 50_000_000 // len(values)))
    for first in range(0, len(queries), many):
        number = np.arange(first, min(first + many, len(queries)))
        seen = np.zeros((len(number), len(values)), bool)
        seen[:, starts] = True
        near, ids = _best(queries[number] @ values[starts].T, beam, np.broadcast_to(starts, (len(number), len(starts))))
        ahead = np.ones(ids.shape, bool)
        while len(number):
            step = np.argsort(np.where(ahead, -near, np.inf), axis=1)[:, :STEP]
            going = np.take_along_axis(ahead, step, 1)
            np.put_along_axis(ahead, step, False, 1)
            onward = links[np.take_along_axis(np.maximum(ids, 0), step, 1)].reshape(len(ids), -1)
            new = np.repeat(going, links.shape[1], axis=1) & ~seen[number[:, None] - first, onward]
            row, column = np.nonzero(new)
            seen[number[row] - first, onward[row, column]] = True
            new &= _first(np.where(new, onward, -1))
            row, column = np.nonzero(new)
            found = np.full(onward.shape, -np.inf, np.float32)
            found[row, column] = np.einsum("ij,ij->i", values[onward[row, column]], queries[number[row]])
            near, ids, ahead = _best(np.hstack([near, found]), beam, np.hstack([ids, np.where(new, onward, -1)]),
                                     np.hstack([ahead, new]))
            done = ~ahead.any(axis=1)
            if done.any():
                yield number[done], ids[done]
                number, near, ids, ahead = number[~done], near[~done], ids[~done], ahead[~done]


def _search(kind: str, longest: float, wanted: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search(nodes: pa.Table, queries: pa.Table) -> pa.Table:
        """The ``wanted`` nearest in one part for each query, by inner product in
        double precision; ties go to the smaller id."""
        names, lengths, far, ids = [], [], [], []
        if len(nodes) and len(queries):
            values, asked = (np.frombuffer(b"".join(t["vector"].to_pylist()), kind).reshape(len(t), -1)
                             for t in (nodes, queries))
            copies = nodes["ids"].combine_chunks()
            begin, of_copies = copies.offsets.to_numpy(), copies.values.to_numpy()
            even = _even(values, longest)
            flat = np.column_stack([asked, np.zeros(len(asked))]).astype(np.float32)
            for number, found in walk(even, neighbour_graph(even), flat, max(BEAM, 2 * wanted)):
                row, column = np.nonzero(found >= 0)
                node = found[row, column]
                score = np.einsum("ij,ij->i", values[node].astype(float), asked[number[row]].astype(float))
                count = begin[node + 1] - begin[node]
                at = np.repeat(begin[node] - np.cumsum(count) + count, count) + np.arange(count.sum())
                row, score, own = np.repeat(row, count), np.repeat(score, count), of_copies[at]
                order = np.lexsort((own, -score, row))
                order = order[np.arange(len(row)) - np.searchsorted(row, row) < wanted]
                names.append(number)
                lengths.append(np.bincount(row[order], minlength=len(number)))
                far.append(-score[order])
                ids.append(own[order])
        names, lengths, ids = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (names, lengths, ids))
        near = pa.StructArray.from_arrays([np.concatenate([np.zeros(0), *far]), ids], ["far", "id"])
        offsets = np.append(0, np.cumsum(lengths)).astype(np.int32)
        return pa.table({"name": queries["name"].take(pa.array(names)), "near": pa.ListArray.from_arrays(offsets, near)})
    return search


def _parts(rows: DataFrame, usual: Row) -> np.ndarray:
    """The centres of the parts for ``rows``, from a sample of them."""
    parts = max(min(PARTS, math.ceil(usual["rows"] / LEAST)), math.ceil(usual["rows"] / MOST))
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE * parts).select("v").collect()
    return centres_of(_even(np.array([r.v for r in sample]), usual["longest"]), parts)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, wanted: int = 20, key: str = "vec_id",
                       vector: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the nearest of ``vectors`` for each row of
    ``queries``, which has the same columns, other than the one with its own id.
    Ties go to the smaller id. Vectors that differ from most in length are left out."""
    rows = usable(vectors, key, vector)
    squares = F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    usual = rows.groupBy(F.size("v").alias("n")).agg(F.count("*").alias("rows"), F.max(squares).alias("longest")).orderBy(
        F.desc("rows"), "n").first()
    if usual is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("v") == usual["n"])
    centres, longest = _parts(rows, usual), usual["longest"]
    kind = "<f4" if rows.schema["v"].dataType.simpleString() == "array<float>" else "<f8"

    def own_part(values: np.ndarray) -> np.ndarray:
        near = _nearness(_even(values, longest), centres)
        # Of parts with one centre, a vector's last digits choose.
        same = near >= near.max(axis=1, keepdims=True)
        digits = np.ascontiguousarray(values).view(np.uint32).sum(axis=1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        nth = (digits >> np.uint64(32)) % same.sum(axis=1).astype(np.uint64)
        return (np.cumsum(same, axis=1) > nth[:, None]).argmax(axis=1)[:, None]

    def near_parts(values: np.ndarray) -> np.ndarray:
        scaled = values * np.sqrt(longest / (values.astype(float) ** 2).sum(axis=1, keepdims=True))
        near = _nearness(np.column_stack([scaled, np.zeros(len(values))]), centres)
        return np.argsort(-near, axis=1, kind="stable")[:, :VISITED]

    # Of equal vectors, only the smallest ids can be among a query's nearest.
    place = F.dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    nodes = _packed(rows, own_part).withColumn("place", place).where(F.col("place") <= wanted + 1).groupBy("vector").agg(
        F.collect_set("id").alias("ids"), F.first(F.col("parts")[0]).alias("part"))
    packed = _packed(usable(queries, key, vector).where(F.size("v") == usual["n"]), near_parts).withColumn(
        "name", F.md5("vector"))
    sent = packed.groupBy("name").agg(F.first("vector").alias("vector"), F.first("parts").alias("parts")).select(
        "name", "vector", F.explode("parts").alias("part"))
    found = nodes.groupBy("part").cogroup(sent.groupBy("part")).applyInArrow(
        _search(kind, longest, wanted + 1), "name string, near array<struct<far: double, id: long>>")
    nearest = found.groupBy("name").agg(F.array_sort(F.flatten(F.collect_list("near"))).alias("near"))
    asked = packed.select(F.col("id").alias("query_id"), "name").distinct()
    others = F.slice(F.filter("near", lambda x: x["id"] != F.col("query_id")), 1, wanted)
    return asked.join(nearest, "name").select("query_id", F.posexplode(others).alias("place", "near")).select(
        "query_id", (F.col("place") + 1).alias("rank"), F.col("near.id").alias("vec_id"), (-F.col("near.far")).alias("score"))


def run_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest of all vectors for every twentieth one."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
