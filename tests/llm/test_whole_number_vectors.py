"""Clusters and codes of vectors against plain calculations over all pairs."""

import hashlib

import numpy as np
import pytest

from canvass.llm import clustering, vector_codes

SCHEMA = "vec_id long, v array<double>, label int, cluster string, id string, row int"


def nearest(values, entries):
    distances = ((values[:, None, :] - entries[None]) ** 2).sum(axis=2)
    found = distances.argmin(axis=1)
    return found, distances[np.arange(len(values)), found]


def moved(values, entries, found):
    return np.array([values[found == k].sum(axis=0) // (found == k).sum() if (found == k).any() else entry
                     for k, entry in enumerate(entries)])


@pytest.fixture(scope="module")
def vectors():
    """Made-up vectors with many ties, repeated rows, very large numbers and unusable rows."""
    pick = np.random.default_rng(3)
    made = [list(map(float, v)) for v in pick.integers(-2, 3, (150, 64)) / 256]
    made += [made[0], made[0], [900.0] * 64, [-900.0] + [0.0] * 63]
    bad = [None, [], [1.0] * 63, [None] + [0.0] * 63, [float("nan")] * 64, [float("inf")] * 64, [1e30] * 64]
    return [(i, v, i % 3 or None, "x", "y", 1) for i, v in enumerate(made + bad)], len(made)


def test_packed_planes_give_exact_products():
    values = np.random.default_rng(1).integers(-2**26, 2**26, (20, 64))
    packed = clustering.pack(values, 28)
    assert (clustering.unpack(packed) == values).all()
    assert (clustering.products(packed[:, None], packed[None]) == values @ values.T).all()


def test_clusters_equal_plain_ones(spark, vectors):
    rows, good = vectors
    got, centroids = clustering.cluster(spark.createDataFrame(rows, SCHEMA), "vec_id", "v", clusters=9, rounds=3)
    values = np.floor(256 * np.array([r[1] for r in rows[:good]])).astype(np.int64)
    order = sorted(range(good), key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())
    entries = values[order[:9]]
    for _ in range(3):
        entries = moved(values, entries, nearest(values, entries)[0])
    found, distance = nearest(values, entries)
    assert (centroids == entries).all()
    assert sorted(map(tuple, got.collect())) == list(zip(range(good), found.tolist(), distance.tolist()))


def test_codes_equal_plain_ones(spark, vectors):
    rows, good = vectors
    got, books = vector_codes.encode(spark.createDataFrame(rows, SCHEMA), "vec_id", "v", ("label", "id", "row"),
                                     entries=100, rounds=2)
    values = np.floor(1024 * np.array([r[1] for r in rows[:good]])).astype(np.int64).reshape(good, 4, 16)
    codes, errors = [], 0
    for p in range(4):
        entries = values[:100, p]
        for _ in range(2):
            entries = moved(values[:, p], entries, nearest(values[:, p], entries)[0])
        found, error = nearest(values[:, p], entries)
        assert (books[p] == entries).all()
        codes.append(found)
        errors = errors + error
    want = [(i, "".join(f"{part[i]:02x}" for part in codes), int(errors[i])) for i in range(good)]
    got = got.select("id", "code", "error", "row.label", "row.id").orderBy("id").collect()
    assert [tuple(r)[:3] for r in got] == want and [r[3] for r in got] == [r[2] for r in rows[:good]]


@pytest.mark.parametrize("spread", [1, 3, 1000, 2**27])
def test_tree_finds_the_nearest_entry_with_the_smallest_number(spread):
    pick = np.random.default_rng(spread)
    entries, parts = pick.integers(-spread, spread, (256, 3)), pick.integers(-spread, spread, (500, 3))
    entries[100:120] = entries[7]
    number, distance = vector_codes.nearest_entries(parts, entries)
    found, least = nearest(parts, entries)
    assert (number == found).all() and (distance == least).all()


def test_no_vectors(spark):
    none = spark.createDataFrame([(1, None, None, None, None, None)], SCHEMA)
    for rows in (none, none.limit(0)):
        assert clustering.cluster(rows, "vec_id", "v")[0].collect() == []
        assert vector_codes.encode(rows, "vec_id", "v", ("label",))[0].collect() == []
