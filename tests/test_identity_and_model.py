"""Identity clusters against union-find; the propensity model on held-out
supporters."""

import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from canvass.operators.components import connected_components
from canvass.plans import identity, propensity
from canvass.sources.crm import Crm


def union_find_clusters(path):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    groups = {}
    for r in pq.read_table(path).to_pylist():
        if r["email"] is not None and r["email"].strip(" "):
            groups.setdefault(("e", r["email"].strip(" ").lower()), set()).add(r["id"])
        parts = [r["first_name"], r["last_name"], r["city"], r["state"]]
        if all(p is not None for p in parts):
            f, l, c, s = (p.strip(" ") for p in parts)
            key = (f.lower(), l.lower(), c.lower(), s.upper())
            if all(key):
                groups.setdefault(("n",) + key, set()).add(r["id"])
    linked = set()
    for ids in groups.values():
        ids = sorted(ids)
        if len(ids) > 1:
            linked.update(ids)
            for i in ids[1:]:
                a, b = find(ids[0]), find(i)
                if a != b:
                    parent[max(a, b)] = min(a, b)
    comp = {i: find(i) for i in linked}
    sizes = {}
    for c in comp.values():
        sizes[c] = sizes.get(c, 0) + 1
    return sorted((i, c, sizes[c]) for i, c in comp.items())


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
def test_clusters_match_union_find(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    got = sorted(tuple(r) for r in
                 identity.supporter_identity_clusters(Crm(spark, data_dir)).collect())
    assert got == union_find_clusters(os.path.join(data_dir, "supporters.parquet"))


def test_long_chain_settles(spark):
    # 1-2 share k1, 2-3 share k2, ... a path of 30 records.
    edges = [(i, f"k{i}") for i in range(1, 31)] + [(i + 1, f"k{i}") for i in range(1, 30)]
    df = spark.createDataFrame(edges, "node long, key string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == {i: 1 for i in range(1, 31)}


def test_shuffled_chain_needs_few_rounds(spark, monkeypatch):
    from canvass.operators import components
    rounds, contract = [], components._contracted
    monkeypatch.setattr(components, "_contracted", lambda links: rounds.append(1) or contract(links))
    ids = np.random.default_rng(3).permutation(500).tolist()
    df = spark.createDataFrame(list(zip(ids, ids[1:])), "a long, b long")
    got = components.linked_components(df).collect()
    assert sorted(r.node for r in got) == list(range(500)) and {r.component for r in got} == {0}
    assert len(rounds) <= 20


def test_propensity_beats_chance_on_holdout(spark, sf001):
    scored = propensity.donor_propensity(Crm(spark, sf001)).toPandas()
    assert scored.score.between(0, 1).all() and set(scored.label) <= {0, 1}
    hold = scored[scored.user_id % propensity.HOLDOUT_MODULUS == 0]
    pos = hold[hold.label == 1].score.to_numpy()
    neg = hold[hold.label == 0].score.to_numpy()
    ranks = np.argsort(np.argsort(np.concatenate([pos, neg]))) + 1
    auc = (ranks[:len(pos)].sum() - len(pos) * (len(pos) + 1) / 2) / (len(pos) * len(neg))
    assert auc >= 0.58


def test_hot_key_is_split_without_changing_components(spark):
    # One key shared by 120 records, plus a chain hanging off one of them.
    edges = [(i, "hot") for i in range(1, 121)] + [(120, "a"), (500, "a"), (500, "b"), (501, "b")]
    df = spark.createDataFrame(edges, "node long, key string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == {n: 1 for n in list(range(1, 121)) + [500, 501]}
