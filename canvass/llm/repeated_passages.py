"""Removing passages that an earlier document already holds.

A passage is ``WINDOW`` consecutive words. Passages are compared by hashes, which
are grouped like any other key, so a passage that very many documents share costs
no more than others, and no document is compared with another.

Most passages occur once, and they are ruled out first. The smallest hash among a
passage's shorter runs of words is its anchor. Neighbouring passages mostly share
theirs, so there is one anchor for some twenty words. An anchor that one document
holds rules its passages out. Where all documents with an anchor have the same
passages around it, as copies do, the earliest keeps them. Only the others, at the
edges of what is shared, are compared passage by passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from canvass.llm.common import saved
from canvass.llm.segments import in_slices
from canvass.sources.crm import read_table

WINDOW = 50
ANCHOR = 12  # words of the runs that anchors are chosen from


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts in a row, and the words of each text."""
    split = [text.split() for text in pc.fill_null(texts.cast(pa.binary()), b"").to_pylist()]
    counts = np.fromiter(map(len, split), np.int64, len(split))
    return np.fromiter((xxh3_64_intdigest(w) for words in split for w in words), np.uint64, counts.sum()), counts


def over_runs(values: np.ndarray, size: int, combine) -> np.ndarray:
    """``combine`` over every run of ``size`` values, from runs of 1, 2, 4, ..."""
    result, at, length = None, 0, 1
    runs = max(len(values) - size + 1, 0)
    while runs:
        if size & length:
            part = values[at:at + runs]
            result, at = part if result is None else combine(result, part), at + length
        if 2 * length > size:
            return result
        values, length = combine(values[:-length], values[length:]), 2 * length
    return values[:0]


def chained(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of two runs of words, one after the other."""
    mixed = (left * np.uint64(0x9E3779B97F4A7C15) + right) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def anchored_runs(texts: pa.Array, window: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Stretches of neighbouring windows with one anchor: text number, first
    window's start, number of windows, the anchor and a hash of all windows."""
    words, counts = hashed_words(texts)
    least = over_runs(over_runs(words, anchor, chained), window - anchor + 1, np.minimum)
    ends = np.cumsum(counts)
    text = np.repeat(np.arange(len(counts)), counts)[:len(least)]
    starts = np.flatnonzero(np.arange(len(least)) + window <= ends[text]) if len(least) else np.zeros(0, np.int64)
    text, least, whole = text[starts], least[starts], over_runs(words, window, chained)[starts]
    first = np.flatnonzero(np.diff(least, prepend=~least[:1]).astype(bool) | np.diff(text, prepend=-1).astype(bool))
    return (text[first], (starts - (ends - counts)[text])[first], np.diff(first, append=len(least)), least[first],
            np.add.reduceat(whole, first) if len(first) else whole)


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW,
                    anchor: int = ANCHOR) -> DataFrame:
    """``row`` (the other columns), ``n_words``, ``n_removed`` and ``kept`` (the
    words that stay, joined by one space) of every document.

    Words are runs of characters other than ASCII white space. A word goes if it
    lies in a window of ``window`` words that also occurs in a document with a
    smaller key. All windows are judged on the input. NULL texts have no words.
    Documents with a NULL key stay whole and count for no other; rows that share a
    key are not compared with each other.
    """
    spark = docs.sparkSession
    rows = docs.select(docs[key].alias("id"), F.hash(docs[text]).alias("copy"), docs[text].alias("text"),
                       F.struct(*[docs[c] for c in docs.columns if c != text]).alias("row"))
    id_type = rows.schema["id"].dataType.simpleString()

    def finding(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, 2):
            number, at, n, anchors, whole = anchored_runs(batch.column(2), window, anchor)
            yield pa.record_batch([batch.column(0).take(pa.array(number)), batch.column(1).take(pa.array(number)),
                                   at.astype(np.int32), n.astype(np.int32), anchors.view(np.int64), whole.view(np.int64)],
                                  ["id", "copy", "at", "n", "anchor", "whole"])

    runs = rows.where("id IS NOT NULL").select("id", "copy", "text").mapInArrow(
        finding, f"id {id_type}, copy int, at int, n int, anchor long, whole long")
    shared = runs.groupBy("anchor").agg(
        F.min("id").alias("low"), F.max("id").alias("high"),
        (F.min("whole") != F.max("whole")).alias("differ")).where("low < high").drop("high")
    known = saved(runs.drop("whole").join(shared, "anchor").where("differ OR low < id").drop("low"), tidy=True)
    open_runs = known.where("differ").groupBy("id", "copy").agg(
        F.collect_set(F.struct("at", "n", "anchor")).alias("runs"))

    def hashing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, 2):
            words, counts = hashed_words(batch.column(2))
            hashes = over_runs(words, window, chained).view(np.int64)
            runs = batch.column(3)
            number = np.repeat(np.arange(batch.num_rows), pc.list_value_length(runs).to_numpy(zero_copy_only=False))
            at, n, anchors = [column.to_numpy() for column in runs.flatten().flatten()]
            begin = at + (np.cumsum(counts) - counts)[number]
            ends = np.cumsum(n)
            picked = hashes[np.arange(n.sum()) + np.repeat(begin - (ends - n), n)]
            yield pa.record_batch([
                batch.column(0).take(pa.array(number)), batch.column(1).take(pa.array(number)), at,
                anchors.astype(np.int32),
                pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(picked))],
                ["id", "copy", "at", "check", "hashes"])

    # Windows are equal if their hashes and half of their anchors are: 96 bits.
    hashed = saved(rows.join(open_runs, ["id", "copy"]).select("id", "copy", "text", "runs").mapInArrow(
        hashing, f"id {id_type}, copy int, at int, check int, hashes array<long>"), tidy=True)
    # Saved, so that adaptive execution can split a passage that very many documents
    # share when it is joined.
    first = saved(hashed.select("id", "check", F.explode("hashes").alias("hash")).groupBy("hash", "check").agg(
        F.min("id").alias("first"), F.max("id").alias("last")).where("first < last").drop("last"), tidy=True)
    windows = hashed.select("id", "copy", "at", "check", F.posexplode("hashes").alias("next", "hash")).select(
        "hash", "check", "id", "copy", (F.col("at") + F.col("next")).alias("at"))
    later = windows.join(first, ["hash", "check"]).where("first < id").select("id", "copy", "at", F.lit(1).alias("n"))
    removed = later.unionByName(known.where("NOT differ").select("id", "copy", "at", "n")).groupBy("id", "copy").agg(
        F.collect_set(F.struct("at", "n")).alias("removed"))

    def cutting(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, 1):
            found = []
            for words, runs in zip(pc.fill_null(batch.column(1).cast(pa.binary()), b""), batch.column(2)):
                words = words.as_py().split()
                kept = words
                if runs.is_valid:
                    edges = np.zeros(len(words) + 1, np.int64)
                    at, n = [column.to_numpy() for column in runs.values.flatten()]
                    np.add.at(edges, at, 1)
                    np.add.at(edges, at + n + window - 1, -1)
                    kept = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
                found.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
            yield pa.record_batch([batch.column(0), *[pa.array(c) for c in zip(*found)]],
                                  ["row", "n_words", "n_removed", "kept"])

    row_type = rows.schema["row"].dataType.simpleString()
    return rows.join(removed, ["id", "copy"], "left").select("row", "text", "removed").mapInArrow(
        cutting, f"row {row_type}, n_words long, n_removed long, kept string")


def run_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words each document has and loses, with a digest of the rest."""
    return without_repeats(read_table(spark, data_dir, "documents")).select(
        "row.doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
