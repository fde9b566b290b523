"""Which documents are linked as near copies."""

import numpy as np
import pyarrow as pa

from canvass.llm import near_duplicates


def test_every_pair_of_a_crowded_bucket_is_compared(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BUCKET", 4)
    # Made-up signatures: all nodes share one bucket, and only 2i and 2i + 1 are alike.
    rows = [(i, bytes([(i // 2 * 37 + j * (i // 2 + 3)) % 251 for j in range(near_duplicates.COORDINATES)]),
             [7, *range(1000 * i, 1000 * i + near_duplicates.BANDS - 1)]) for i in range(1, 61)]
    signed = spark.createDataFrame(rows, "node long, signature binary, bands array<long>")
    found = {tuple(sorted((r.a, r.b))) for r in near_duplicates._links(signed).collect()}
    assert found == {(i, i + 1) for i in range(2, 60, 2)}


def test_only_pairs_that_reach_the_limit_are_linked(spark):
    def pair(name, shared, own):  # runs of five words: ``shared`` in both texts, ``own`` more in each
        start = [f"{name}w{i}" for i in range(shared + 4)]
        return [" ".join(start + [f"{name}{side}{i}" for i in range(own)]) for side in "xy"]
    texts = [t for k in range(15) for t in pair(f"at{k}", 400, 50) + pair(f"under{k}", 390, 55)]  # 0.8 and 0.78
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.id: r.class_id.id for r in near_duplicates.duplicate_classes(docs).collect()}
    assert got == {i: i - 1 if i % 4 == 1 else i for i in range(len(texts))}


def test_open_pairs_of_a_group_are_compared_exactly(spark):
    # Made-up copies, each with its own changes, so that most pairs are near the limit.
    base = [f"w{i}" for i in range(400)]
    texts = []
    for k in range(40):
        words = list(base)
        for at in range(3 + k % 5):
            words[(k * 37 + at * 31) % 400] = f"own{k}x{at}"
        texts.append(" ".join(words))
    runs = [{tuple(t.split()[i:i + 5]) for i in range(396)} for t in texts]
    expected = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if len(runs[i] & runs[j]) >= 0.8 * len(runs[i] | runs[j]):
                expected = [min(expected[i], expected[j]) if e in (expected[i], expected[j]) else e for e in expected]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.id: r.class_id.id for r in near_duplicates.duplicate_classes(docs).collect()}
    assert 1 < len(set(expected)) < len(texts)
    assert got == dict(enumerate(expected))


def test_sets_are_compared_in_pieces(monkeypatch):
    monkeypatch.setattr(near_duplicates, "CELLS", 35)
    cells = [range(0, 100), range(5, 105), range(10, 110), range(15, 115), range(300, 400), range(50, 150)]
    doc = np.repeat(np.arange(6), 100)
    found = near_duplicates._first_similar(doc, np.concatenate(cells).astype(np.uint64), 6)
    assert found.tolist() == [0, 0, 0, 0, 4, 5]


def test_groups_are_whole_across_batches():
    values = [1, 1, 2, 2, 2, 2, 2, 3, 4, 4]
    for size in range(1, 11):
        batches = [pa.RecordBatch.from_arrays([pa.array(values[i:i + size])], names=["g"]) for i in range(0, 10, size)]
        parts = [t.column("g").to_pylist() for t in near_duplicates._whole(iter(batches), "g")]
        assert sum(parts, []) == values
        assert all(one[-1] != other[0] for one, other in zip(parts, parts[1:]))
