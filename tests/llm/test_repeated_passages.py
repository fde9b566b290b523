"""Removal of repeated passages against a comparison of all windows."""

import random
import time

import pytest

from canvass.llm.repeated_passages import without_repeats

SCHEMA = "doc_id long, text string, id int, row string, copy int, n_words int"


def plain(docs, window):
    """Words that stay, by comparing every window with all smaller documents."""
    out = []
    for key, text, *_ in docs:
        words = (text or "").encode().split()
        earlier = {tuple(w[i:i + window]) for k, t, *_ in docs if key is not None and k is not None and k < key
                   for w in [(t or "").encode().split()] for i in range(len(w) - window + 1)}
        gone = {i + j for i in range(len(words) - window + 1) if tuple(words[i:i + window]) in earlier
                for j in range(window)}
        kept = [w for i, w in enumerate(words) if i not in gone]
        out.append((key, len(words), len(words) - len(kept), b" ".join(kept).decode()))
    return sorted(out, key=str)


@pytest.mark.parametrize("seed,vocabulary,window,anchor", [(1, 2, 5, 2), (2, 6, 7, 4), (3, 40, 12, 5), (4, 3, 3, 3)])
def test_removed_words_equal_plain_comparison(spark, seed, vocabulary, window, anchor):
    # Made-up texts; a small vocabulary makes many windows equal, also within a text.
    pick = random.Random(seed)
    words = [f"w{i}é" for i in range(vocabulary)]
    text = lambda n: pick.choice([" ", "\n", "\t \x0b"]).join(pick.choices(words, k=n))
    passage = text(3 * window)
    docs = [(i, text(pick.randint(0, 40)), 1, "x", 1, 1) for i in range(25)]
    docs += [(30 + i, f"{text(i)} {passage} {text(9)}", 1, "x", 1, 1) for i in range(12)]
    docs += [(50, None, 1, "x", 1, 1), (51, "", 1, "x", 1, 1), (52, "  \x1c", 1, "x", 1, 1),
             (29, passage * 20, 1, "x", 1, 1), (None, passage, 1, "x", 1, 1)]
    docs += [docs[30], (docs[30][0], passage, 1, "x", 1, 1)]  # a repeated row and a repeated key
    got = without_repeats(spark.createDataFrame(pick.sample(docs, len(docs)), SCHEMA), window=window, anchor=anchor)
    assert got.select("row.*").columns == ["doc_id", "id", "row", "copy", "n_words"]
    assert sorted(map(tuple, got.select("row.doc_id", "n_words", "n_removed", "kept").collect()),
                  key=str) == plain(docs, window)


def test_no_documents(spark):
    assert without_repeats(spark.createDataFrame([], SCHEMA)).collect() == []


def test_steps_leave_no_shuffle_files(spark):
    disk = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    files = lambda: {name for name in disk.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in name}
    passage = " ".join(f"w{i}" for i in range(80))  # made up
    docs = spark.createDataFrame([(i, f"v{i} {passage}", i, "x", 1, 1) for i in range(20)], SCHEMA)
    before = files()
    result = without_repeats(docs)
    until = time.time() + 20
    while files() - before and time.time() < until:
        time.sleep(0.2)  # they are removed in the background
    assert not files() - before
    assert result.where("n_removed > 0").count() == 19
