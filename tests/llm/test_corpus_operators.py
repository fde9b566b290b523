"""Corpus operators against brute force on small made-up documents."""

import os
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from canvass.llm import (grading, licences, mixing, near_duplicates, neighbours, outliers, packing,
                         sharding, token_counts)

WORD = re.compile("[^\x20\x09-\x0d]+")


def test_shards_are_even_and_mostly_stay(docs, none, rows):
    names = [f"s{i}" for i in range(7)]
    table, fewer = sharding.lookup_table(names, 1009), sharding.lookup_table(names[:-1], 1009)
    assert max(Counter(table).values()) - min(Counter(table).values()) <= 1
    assert sum(a != b for a, b in zip(table, fewer) if a != 6) < 0.25 * 1009
    placed = sharding.place_on_shards(docs, names, slots=1009).collect()
    assert len(placed) == len(rows) and all(names[table[r.slot]] == r.shard for r in placed)
    assert sharding.place_on_shards(none, names, slots=1009).count() == 0


def test_token_counts_equal_the_tokenizer(docs, none, rows, tokenizers):
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    expected = sorted((str(r[0]), len((r[1] or "").encode()), len(whole.encode(r[1] or "", add_special_tokens=False)))
                      for r in rows)
    got = token_counts.count_tokens(docs, path, huge=3000, overlap=60).collect()
    assert sorted((str(r.doc_id), r.n_bytes, r.n_tokens) for r in got) == expected
    assert token_counts.count_tokens(none, path).count() == 0


def test_chunks_without_a_common_boundary_are_widened(tokenizers):
    whole = Tokenizer.from_file(os.path.join(tokenizers, "word_bpe_49k.json"))
    for text in ("x" * 5000, "ab" * 900 + " c d e f g h " * 90 + "é" * 700):
        assert token_counts.count_huge(text, whole, 300, 20) == len(whole.encode(text, add_special_tokens=False))


def test_packing_keeps_every_token(docs, none, rows, tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    whole = Tokenizer.from_file(path)
    got = packing.pack_documents(docs, path, 256, with_ids=True).toPandas()
    ids = {r[0]: [*whole.encode(r[1] or "", add_special_tokens=False).ids, 0] for r in rows if r[0] not in (None, 3)}
    for doc, pieces in got.groupby("doc_id"):
        pieces = pieces.sort_values("piece")
        if doc in ids:
            assert [i for p in pieces.ids for i in p] == ids[doc]
            assert (pieces.length.iloc[1:] == 256).all()
    assert all(zlib.crc32(np.array(p, "<u4").tobytes()) == c for p, c in zip(got.ids, got.ids_crc32))
    got = got.sort_values(["sequence_id", "offset"])
    sums = got.groupby("sequence_id").length
    assert (got.offset == sums.cumsum() - got.length).all() and sums.sum().max() <= 256
    assert sums.ngroups <= -(-got.length.sum() // 256) + 2
    assert packing.pack_documents(none, path).count() == 0


def test_mix_meets_targets(spark, docs, none, rows):
    got = mixing.mix_sources(docs).toPandas()
    assert len(got) == len(rows) and (got.copies <= 2).all()
    words = sum(len(WORD.findall(r[1] or "")) for r in rows)
    targets = got.drop_duplicates(["source_size", "target"])
    assert targets.target.sum() == pytest.approx(1.5 * words)
    assert mixing.mixed_documents(docs).columns == docs.columns and mixing.mix_sources(none).count() == 0
    many = spark.range(4000).selectExpr("id doc_id", "repeat('w ', cast(1 + id % 50 as int)) text",
                                        "if(id % 3 = 0, 'b', 'a') source")
    for _, source in mixing.mix_sources(many).toPandas().groupby("target"):
        assert (source.copies * source["size"]).sum() == pytest.approx(source.target.iloc[0], abs=100)


def test_base_statistics(docs, none, rows):
    def count(text):
        words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        seen = Counter(runs)
        repeated = {j for i, run in enumerate(runs) if seen[run] > 1 for j in range(i, i + 8)}
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                len(lines) - len(set(lines)), len(repeated))
    got = outliers.judge(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == count(r.row.text or "")
        assert not (r.base_failed and r.kept)
    assert outliers.judge(none).count() == 0


def test_odd_statistics_are_rejected(spark):
    plain = [(i, " ".join(f"word{(i * 7 + j * j) % 97}" for j in range(60 + i % 40)), "en", "a") for i in range(200)]
    loud = [(1000 + i, " ".join(f"W{j * (i + 3)}Q***" for j in range(80)), "en", "a") for i in range(5)]
    got = outliers.judge(spark.createDataFrame(plain + loud, "doc_id long, text string, lang string, source string"))
    assert {r.row.doc_id for r in got.where("not kept").collect()} == {r[0] for r in loud}


def test_licence_lines_and_phrases(docs, none, rows, spark):
    assert licences.scan_licences(none).count() == 0
    assert {r.labels for r in licences.scan_licences(docs).collect()} == {"", "mit"}
    text = "Sold. MIT\nLicense, the apache-license\nLicensed under CC BY-NC 4.0."  # made up
    row = licences.scan_licences(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.n_words, row.n_base, row.first_word, row.last_word) == (13, 2, 1, 4)
    assert (row.base_labels, row.labels, row.score) == ("apache,mit", "apache,cc-by-nc,mit", 1.0)


def test_short_and_wrapped_notices(spark):
    texts = {  # made-up documents with usual notices
        "all-rights-reserved": "Copyright 2020 A. Body.\nAll rights reserved.",
        "": "All members reserved a table.\nTheir rights are reserved.",
        "bsd": "# Redistribution and use in source and binary forms, with or without\n# modification, are permitted",
        "lgpl,gpl": "Licensed under\nthe GNU Lesser\nGeneral Public\nLicense",
        "mit": "Permission is hereby\ngranted, free of\ncharge, to any\nperson obtaining a\ncopy of this software",
        "apache": "\n".join("Licensed under the Apache License Version 2.0".split()),
        "cc-by": "Licensed under CC BY 4.0.\nElle et sa soeur",
        "cc-by,cc-by-nc": "Text: licensed under CC BY 4.0.\nImages: licensed under CC BY-NC\n4.0.",
        "all-rights-reserved,apache": "All rights reserved. Licensed under the Apache License, Version 2.0."}
    docs = spark.createDataFrame(list(enumerate(texts.values())), "doc_id long, text string")
    got = {r.doc_id: r.labels for r in licences.scan_licences(docs).collect()}
    assert got == {i: ",".join(sorted(x.split(","))) for i, x in enumerate(texts)}


def test_near_copies_share_a_class(spark, docs, none):
    base = [f"w{i * i % 1013}" for i in range(300)]
    near = [" ".join([*base[:at], "changed", *base[at + 1:]]) for at in range(20, 280, 20)]
    half = " ".join(base[:150] + [f"v{i}" for i in range(150)])
    rows = [(i, t) for i, t in enumerate([*near, near[0], half])]
    got = near_duplicates.duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.id: r.class_id.id for r in got} == {i: 0 if i < len(rows) - 1 else i for i, _ in rows}
    left = near_duplicates.without_duplicates(docs)
    texts = [r.text for r in left.collect()]
    assert left.columns == docs.columns and len([t for t in texts if t and t.strip()]) == len({t for t in texts if t and t.strip()})
    assert near_duplicates.without_duplicates(none).count() == 0


def test_signatures_estimate_weighted_similarity():
    a = np.arange(400, dtype=np.uint64)
    cells = near_duplicates._mix(np.concatenate([a, a[100:], a[:100] + np.uint64(1000)]))
    one, other = near_duplicates.signatures(np.repeat([0, 1], 400), cells, 2)
    assert (one == other).mean() == pytest.approx(300 / 500, abs=0.08)


def test_grades_on_held_out_documents(spark, none):
    bad, dull = ["vile", "nasty"], ["###", "!!!"]  # made-up toxic and poor words
    def text(i):
        words = [f"w{(i * 31 + j * 17) % 211}" for j in range(30)]
        return " ".join(words[:10] + (bad if i % 5 == 0 else dull * 4 if i % 5 == 1 else []) + words[10:])
    docs = spark.createDataFrame([(i, text(i)) for i in range(600)] + [(None, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 != 1), int(i % 5 == 0)) for i in range(300)],
                                   "doc_id long, quality int, toxic int")
    got = grading.grade(docs, grading.train(docs, labels)).where("row.doc_id >= 300").collect()
    assert np.mean([r.kept == (r.row.doc_id % 5 > 1) for r in got]) > 0.97
    assert grading.grade(none, grading.train(none, labels)).count() == 0


def test_grades_know_unseen_compounds_and_repeated_words(spark):
    def text(i):
        words = [f"w{(i * 31 + j * 17) % 211}" for j in range(30)]
        if i % 4 == 0:  # made-up insults, a new compound in every text
            words[5:5] = [f"vilest{i}", f"vilest{i}x"]
        return " ".join(words if i % 4 != 1 else words[:3] + [f"again{i}"] * 20)
    docs = spark.createDataFrame([(i, text(i)) for i in range(600)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 != 1), int(i % 4 == 0)) for i in range(300)],
                                   "doc_id long, quality int, toxic int")
    got = grading.grade(docs, grading.train(docs, labels)).where("row.doc_id >= 300").collect()
    assert np.mean([r.kept == (r.row.doc_id % 4 > 1) for r in got]) > 0.97


def test_neighbours_reach_the_exact_ones(spark):
    values = np.random.default_rng(2).standard_normal((3500, 12)).astype("f4")
    values[40:70] = values[40]
    rows = [(i, v.tolist()) for i, v in enumerate(values)] + [(9000, None), (9001, [0.0] * 12), (9002, [float("nan")] * 12)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 60 or vec_id = 41"), 10).toPandas()
    wide, hits = values.astype(float), []
    for query, found in got.groupby("query_id"):
        near = wide @ wide[query]
        near[query] = -np.inf
        exact = np.lexsort((np.arange(3500), -near))[:10]
        hits.append(len(set(found.vec_id) & set(exact)) / 10)
        assert found["score"].to_numpy() == pytest.approx(near[found.vec_id])
    assert len(hits) == 36 and np.mean(hits) >= 0.9
    assert neighbours.nearest_neighbours(vectors.limit(0), vectors.limit(0)).count() == 0


def test_a_neighbour_search_writes_little(spark):
    def written():
        return sum(f.stat().st_size for f in Path(spark.sparkContext.getCheckpointDir().removeprefix("file:")).rglob("*")
                   if f.is_file())
    values = np.random.default_rng(3).standard_normal((4000, 16)).astype("f4")
    vectors = spark.createDataFrame(list(enumerate(values.tolist())), "vec_id long, embedding array<float>")
    before = written()
    assert neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0")).count() == 200 * 20
    assert written() - before <= 4 * values.nbytes


def test_neighbour_graphs_link_beyond_their_first_blocks(monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK", 250)
    values = np.random.default_rng(4).standard_normal((2000, 8)).astype("f4")
    values /= np.linalg.norm(values, axis=1, keepdims=True)
    near = values @ values.T
    np.fill_diagonal(near, -np.inf)
    exact = np.argsort(-near, axis=1)[:, :neighbours.DEGREE]
    assert np.mean([np.isin(a, b).mean() for a, b in zip(exact, neighbours.neighbour_graph(values))]) > 0.9
