"""Licence notices against a comparison of all runs of words with all templates."""

import random

import pytest

from canvass.llm import licences

TEMPLATES = [("long", "a b c d e f g h i j k"), ("one", "a b c d"), ("two", "a b x c d"), ("row", "b y b"), ("row", "x y z")]


def plain(text, share, fit):
    """The best matching run from each word on, by looking at all of them."""
    words, found = text.lower().split(), set()
    for label, template in TEMPLATES:
        wanted = set(template.split())
        for start in range(len(words)):
            best = None
            for end in range(start + 1, len(words) + 1):
                run = words[start:end]
                held = len(wanted & set(run))
                fits = held / (len(wanted) + len(run) - held)
                if held >= share * len(wanted) and fits >= fit and run[0] in wanted and (
                        len(wanted) > licences.SHORT or words[start:start + 3] == template.split()):
                    best = max(best or (0,), (fits, held / len(wanted), len(run)))
            if best:
                found.add((start, best[2], label, round(best[0], 9), round(best[1], 9)))
    return found


@pytest.mark.parametrize("share,fit", [(0.9, 0.5), (0.7, 0.4)])
def test_matches_equal_plain_comparison(spark, share, fit):
    # Made-up texts of the templates' words, others, and line breaks.
    pick = random.Random(3)
    texts = ["".join(pick.choice("abcdefghijkxyzABqr") + pick.choice([" ", "\n", " \n\n"])
                     for _ in range(pick.randint(0, 90))) for _ in range(60)]
    texts += ["\n".join("a q b q c q d q e q f q g q h q i q j q k"), "x y z", "b y b", ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "key int, text string")
    got = {}
    for r in licences.matching_runs(docs, TEMPLATES, share, fit).collect():
        got.setdefault(r.key, set()).add((r.start, r.length, r.label, round(r.fit, 9), round(r.score, 9)))
    assert got == {i: found for i, text in enumerate(texts) if (found := plain(text, share, fit))}


def test_notices_over_many_and_long_lines(spark):
    # Made-up documents: a notice in a narrow column, each line followed by much white
    # space or led by a comment sign's name, amid long lines of other text.
    notice = "redistribution and use in source and binary forms with or without modification are permitted".split()
    other = "The members met in the hall and spoke about the use of it. " * 40
    texts = [f"{other}\n{between.join(notice)}\n{other}" for between in ("\n", " " * 60 + "|\n", "\n\n\n", "\nrem ")]
    docs = spark.createDataFrame([*enumerate(texts), (9, other)], "doc_id long, text string")
    assert {r.doc_id: r.labels for r in licences.scan_licences(docs).collect()} == {
        0: "bsd", 1: "bsd", 2: "bsd", 3: "bsd", 9: ""}
