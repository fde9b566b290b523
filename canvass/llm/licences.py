"""Finding licence notices in documents.

Two things are looked for. Plain phrases such as "mit license" are counted
wherever their words stand in a row. And every run of words is compared with
short templates of licence notices by an exact set-similarity join: a run matches
if it holds at least a given share of a template's words and is made up of them to
a given part. Where lines break, and how long they are, makes no difference. The
templates' words are ordered by how rare they are in all documents, so a match must
hold one of the first few; only the words around those are compared.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canvass.llm.common import let, total
from canvass.sources.crm import read_table

# Characters of words, and those between them, in lower-cased and in raw text.
GAP = "\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F"
RAW_GAP = "\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F"

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Label and words of common licence notices, one entry per sentence or line.
TEMPLATES = [
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("apache", "licensed under the apache license version 2 0"),
    ("gpl", "this work is licensed under the gnu general public license version 3"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("lgpl", "licensed under the gnu lesser general public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license"),
    ("cc-by", "licensed under cc by 4 0"),
    ("cc-by-sa", "licensed under cc by sa 4 0"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license"),
    ("all-rights-reserved", "all rights reserved no part may be reproduced without permission"),
    ("all-rights-reserved", "all rights reserved"),
]
#: The words of templates up to this long must stand in a row: common words
#: also meet by chance.
SHORT = 3


def _lower_words(text: Column) -> Column:
    """Lower-cased words of ``text``; may have an empty one at either end."""
    return F.split(F.lower(text), f"[{GAP}]+")


def _frequencies(docs: DataFrame, words: list[str]) -> dict[str, int]:
    """How often each of the templates' words occurs in all documents."""
    found = docs.select(F.explode(_lower_words(F.col("text"))).alias("word")).where(F.col("word").isin(words))
    return {r.word: r["count"] for r in found.groupBy("word").count().collect()}


def _families(sets: list[set[str]], share: float) -> list[int]:
    """A number for each template, equal for those of which one holds at least
    ``share`` of the other's words. One notice can match all of a family."""
    family = list(range(len(sets)))
    for i, one in enumerate(sets):
        for j, other in enumerate(sets[:i]):
            if len(one & other) >= share * min(len(one), len(other)):
                family = [family[j] if f == family[i] else f for f in family]
    return family


def matching_runs(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES,
                  share: float = 0.9, fit: float = 0.5) -> DataFrame:
    """``key, start, length, family, label, fit, score, size``: the runs of words in
    ``docs`` (columns ``key`` and ``text``) that match a template.

    ``score`` is the share of the template's ``size`` distinct words that a run
    holds, at least ``share``. Its ``fit`` is their number over that of the run's
    words and the template's missing ones, at least ``fit``; so no match has more
    than ``size / fit`` words. Of the matches that start at one word, the one that
    fits best is returned."""
    sets = [(label, set(text.split())) for label, text in templates]
    every = sorted(set.union(*[words for _, words in sets]))
    seen = _frequencies(docs, every)
    families = _families([words for _, words in sets], share)
    entries = []
    for number, (label, words) in enumerate(sets):
        needed = math.ceil(share * len(words) - 1e-9)
        rarest = sorted(words, key=lambda w: (seen.get(w, 0), w))[:len(words) - needed + 1]
        entries += [(word, number, families[number], label, len(words), needed, templates[number][1].split())
                    for word in rarest]
    index = docs.sparkSession.createDataFrame(
        entries, "word string, template int, family int, label string, size int, needed int, words array<string>")
    looked_up = sorted({entry[0] for entry in entries})
    a_word = f"(?i)(?<![^{RAW_GAP}])(?:{'|'.join(looked_up)})(?![^{RAW_GAP}])"
    longest = lambda size: F.floor(size / F.lit(fit) + 1e-9).cast("int")
    reach = longest(F.lit(max(len(words) for _, words in sets)))

    def surrounded(own: Column) -> Column:
        """The looked-up words with those within reach on both sides."""
        def one(word: Column, at: Column) -> Column:
            begin = F.greatest(at - reach + 1, F.lit(0))
            return F.when(word.isin(looked_up), F.struct(
                word.alias("word"), begin.alias("begin"), (at - begin).alias("before"),
                F.slice(own, begin + 1, at - begin + reach).alias("near")))
        return F.array_compact(F.transform(own, one))

    def best_run(at: Column) -> Column:
        """The best run that starts ``at`` a word of ``near``; NULL if none matches."""
        run = F.slice("near", at + 1, longest(F.col("size")))
        in_a_row = (F.col("size") > SHORT) | (F.slice(run, 1, F.size("words")) == F.col("words"))
        places = F.array_sort(F.filter(F.transform(F.array_distinct("words"), lambda w: F.array_position(run, w)),
                                       lambda place: place > 0))
        return F.when(F.array_contains("words", F.get("near", at)) & in_a_row, let(places, lambda ends: F.when(
            F.size(ends) >= F.col("needed"), F.array_max(F.transform(
                F.sequence("needed", F.size(ends)), lambda held: let(F.get(ends, held - 1), lambda length: F.struct(
                    (held / (F.col("size") + length - held)).alias("fit"), (held / F.col("size")).alias("score"),
                    length.alias("length"), (F.col("begin") + at).alias("start"))))))))

    words = F.filter(_lower_words(F.col("text")), lambda w: w != "")
    near = (docs.where(F.col("text").rlike(a_word)).select("key", F.explode(let(words, surrounded)).alias("found"))
            .select("key", "found.*").join(F.broadcast(index), "word")
            .where(F.size(F.array_intersect("near", "words")) >= F.col("needed")))
    runs = F.array_compact(F.transform(F.sequence(F.lit(0), F.col("before")), best_run))
    return (near.select("key", "template", "family", "label", "size", F.explode(runs).alias("run"))
            .select("key", "run.start", "run.length", "template", "family", "label", "run.fit", "run.score", "size")
            .where(F.col("fit") >= fit).distinct().drop("template"))


def notices(matches: DataFrame) -> DataFrame:
    """``key, label, score`` of the notices in ``matches``. Of matches of one family
    that share a word of the text, only the one that fits best is a notice."""
    rank = F.struct("fit", "size", "label")
    place = F.explode(F.sequence("start", F.col("start") + F.col("length") - 1))
    sharing = Window.partitionBy("key", "family", "place")
    return (matches.withColumn("place", place).withColumn("best", rank == F.max(rank).over(sharing))
            .groupBy("key", "family", "label", "start", "length", "score").agg(F.bool_and("best").alias("best"))
            .where("best").select("key", "label", "score"))


def _places(words: Column, phrase: str) -> Column:
    """Positions in ``words`` at which the words of ``phrase`` stand in a row."""
    parts = phrase.split(" ")
    count = F.greatest(F.size(words) - len(parts) + 1, F.lit(0))
    runs = F.arrays_zip(*[F.slice(words, i + 1, count).alias(f"w{i}") for i in range(len(parts))])
    hits = F.transform(runs, lambda run, at: F.when(
        F.concat_ws(" ", *[run[f"w{i}"] for i in range(len(parts))]) == phrase, at))
    return F.filter(hits, lambda at: at.isNotNull())


def scan_licences(docs: DataFrame, key: str = "doc_id", text: str = "text",
                  phrases: dict[str, str] = PHRASES, share: float = 0.9) -> DataFrame:
    """One row per row of ``docs``: ``key, n_words, n_base, first_word,
    last_word, base_labels, labels, score``.

    ``score`` is the best template match, 0 if there is none. A NULL text has
    no words. Rows with equal keys share their template labels.
    """
    docs = docs.select(docs[key].alias("key"), F.coalesce(docs[text], F.lit("")).alias("text"))
    found = notices(matching_runs(docs, share=share)).groupBy(F.col("key").alias("found")).agg(
        F.collect_set("label").alias("own"), F.max("score").alias("score"))
    n_words = F.size(F.filter(F.split("text", f"[{RAW_GAP}]+"), lambda w: w != ""))
    likely = "(?i)" + "|".join(f"[{RAW_GAP}]+".join(p.split(" ")) for p in phrases)
    none = F.array().cast("array<int>")
    # Only texts that seem to hold a phrase are cut into words for positions.
    words = F.when(F.col("text").rlike(likely), F.filter(_lower_words(F.col("text")), lambda w: w != ""))
    rows = docs.select("key", n_words.alias("n_words"), words.alias("words")).select(
        "key", "n_words", *[F.coalesce(_places(F.col("words"), p), none).alias(f"at_{i}")
                            for i, p in enumerate(phrases)])
    at = F.concat(*[F.col(f"at_{i}") for i in range(len(phrases))])
    base = F.array_compact(F.array(*[F.when(F.size(f"at_{i}") > 0, F.lit(label))
                                     for i, label in enumerate(phrases.values())]))
    joined = lambda labels: F.concat_ws(",", F.array_sort(F.array_distinct(labels)))
    return rows.join(found, rows["key"].eqNullSafe(found["found"]), "left").select(
        F.col("key").alias(key), F.col("n_words").cast("long").alias("n_words"),
        total([F.size(f"at_{i}") for i in range(len(phrases))]).cast("long").alias("n_base"),
        F.array_min(at).cast("long").alias("first_word"), F.array_max(at).cast("long").alias("last_word"),
        joined(base).alias("base_labels"),
        joined(F.concat(base, F.coalesce("own", F.array().cast("array<string>")))).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))


def run_licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return scan_licences(read_table(spark, data_dir, "documents"))
