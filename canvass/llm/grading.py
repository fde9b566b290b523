"""Quality grades of documents by ordinal regression on hashed text.

Labelled documents have one of three grades: 0 toxic, 1 poor, 2 good. One
weight per hashed token gives a document's score, and ordered thresholds cut
the score into grades (a cumulative-link model). The model is fitted on a
bounded sample of the labelled documents; scoring reads every whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.llm.common import let
from canvass.sources.crm import read_table

FEATURES = 1 << 18
BEGINNINGS = (3, 5, 7)  # letters of a word's beginnings
SAMPLE = 8000  # labelled documents that the model is fitted on, at most


def _beginnings(words: Column, letters: int) -> Column:
    longer = F.filter(words, lambda w: F.length(w) > letters)
    return F.transform(longer, lambda w: F.concat(F.left(w, F.lit(letters)), F.lit("*")))


def tokens_of(text: Column) -> Column:
    """Hashes of a text's lower-cased words and the marks between them, of the
    beginnings of its different words, and of each word that repeats the one before.

    Beginnings link the forms and compounds of a word. A text may abuse
    people with compounds that no labelled text holds.
    """
    text = F.coalesce(text, F.lit(""))
    marks = F.split(text, "[\\p{L}\\p{N}\\s]+")

    def features(words: Column) -> Column:
        different = F.array_distinct(words)
        begun = [_beginnings(different, letters) for letters in BEGINNINGS]
        again = F.transform(F.filter(words, lambda w, i: w == F.get(words, i - 1)), lambda _: F.lit("same again"))
        return F.transform(F.concat(words, marks, *begun, again),
                           lambda t: F.pmod(F.xxhash64(t), F.lit(FEATURES)).cast("int"))

    return let(F.split(F.lower(text), "[^\\p{L}\\p{N}]+"), features)


def _features(lists: pa.ListArray, at_once: int = 250) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, feature and value: damped counts, scaled to unit length. Only
    ``at_once`` documents are counted at a time, to save memory."""
    parts = []
    for begin in range(0, max(len(lists), 1), at_once):
        some = lists.slice(begin, at_once)
        counts = np.diff(some.offsets.to_numpy())
        cells, times = np.unique(np.repeat(np.arange(len(counts)), counts) * FEATURES
                                 + some.flatten().to_numpy(), return_counts=True)
        doc, value = cells // FEATURES, 1 + np.log(times)
        length = np.sqrt(np.bincount(doc, value ** 2, len(counts)))
        parts.append(((begin + doc).astype(np.int32), (cells % FEATURES).astype(np.int32), value / length[doc]))
    doc, feature, value = zip(*parts)
    return np.concatenate(doc), np.concatenate(feature), np.concatenate(value)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class GradeModel:
    weights: np.ndarray
    thresholds: np.ndarray  # rising; one less than there are grades

    def tails(self, lists: pa.ListArray) -> np.ndarray:
        """For each document, the chances of a grade above 0, above 1, ..."""
        doc, feature, value = _features(lists)
        score = np.bincount(doc, self.weights[feature] * value, len(lists))
        return _sigmoid(score[:, None] - self.thresholds)


def fit_grades(lists: pa.ListArray, grades: np.ndarray, levels: int = 3, steps: int = 150,
               rate: float = 0.3, decay: float = 1e-4) -> GradeModel:
    """Maximum likelihood by Adam over all rows; rare grades weigh more."""
    doc, feature, value = _features(lists)
    used = np.flatnonzero(np.bincount(feature, minlength=FEATURES))
    place = np.zeros(FEATURES, np.int32)
    place[used] = np.arange(len(used))
    feature = place[feature]
    counts = np.maximum(np.bincount(grades, minlength=levels), 1)
    importance = (1 / np.sqrt(counts))[grades]
    importance /= importance.sum()
    # Thresholds are a first one and the logarithms of the gaps after it.
    state = np.concatenate([np.zeros(len(used)), [-1.0], np.zeros(levels - 2)])
    first, second = np.zeros(len(state)), np.zeros(len(state))
    for step in range(1, steps + 1):
        weights, cut = state[:len(used)], state[len(used):]
        thresholds = np.cumsum(np.concatenate([cut[:1], np.exp(cut[1:])]))
        score = np.bincount(doc, weights[feature] * value, len(grades))
        # P(grade = g) is the difference of neighbouring tails; its derivative
        # with respect to each tail's argument gives all gradients.
        tail = np.hstack([np.ones((len(grades), 1)), _sigmoid(score[:, None] - thresholds),
                          np.zeros((len(grades), 1))])
        row = np.arange(len(grades))
        chance = np.maximum(tail[row, grades] - tail[row, grades + 1], 1e-12)
        slope = tail * (1 - tail)
        by_tail = np.zeros_like(tail)
        by_tail[row, grades] -= slope[row, grades] / chance
        by_tail[row, grades + 1] += slope[row, grades + 1] / chance
        by_tail = by_tail[:, 1:-1] * importance[:, None]
        by_score = by_tail.sum(axis=1)
        by_threshold = -by_tail.sum(axis=0)
        by_cut = np.cumsum(by_threshold[::-1])[::-1]
        by_cut[1:] *= np.exp(cut[1:])
        slopes = np.concatenate([np.bincount(feature, by_score[doc] * value, len(used)) + decay * weights, by_cut])
        first = 0.9 * first + 0.1 * slopes
        second = 0.99 * second + 0.01 * slopes ** 2
        state = state - rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    weights = np.zeros(FEATURES, np.float32)
    weights[used] = state[:len(used)]
    cut = state[len(used):]
    return GradeModel(weights, np.cumsum(np.concatenate([cut[:1], np.exp(cut[1:])])))


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int = SAMPLE) -> DataFrame:
    """``tokens, grade`` of at most ``most`` labelled documents, picked by a
    hash of their id. Labels without an id or a value are left out."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).otherwise(2)
    chosen = (labels.where("doc_id is not null and quality is not null and toxic is not null")
              .select("doc_id", grade.alias("grade")).dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id")).limit(most))
    return docs.join(F.broadcast(chosen), "doc_id").select(tokens_of(F.col("text")).alias("tokens"), "grade")


def train(docs: DataFrame, labels: DataFrame, most: int = SAMPLE) -> GradeModel:
    """A model from ``labels`` (``doc_id, quality, toxic``). Without a labelled
    document it gives every text the same even chances."""
    sample = labelled_sample(docs.select("doc_id", "text"), labels, most).toArrow()
    if not sample.num_rows:
        return GradeModel(np.zeros(FEATURES, np.float32), np.array([-1.0, 0.0]))
    model = fit_grades(sample.column("tokens").combine_chunks(), sample.column("grade").to_numpy())
    del sample
    pa.default_memory_pool().release_unused()
    return model


def grade(docs: DataFrame, model: GradeModel, keep: list[str] | None = None) -> DataFrame:
    """``row, expected_grade, p_good, kept`` for every row of ``docs``.

    ``row`` holds the columns named in ``keep`` (all, if not given). Documents
    that are more likely good than not are kept. A NULL text is graded like an
    empty one.
    """
    keep = keep or docs.columns
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 1000) for b in batches for i in range(0, b.num_rows, 1000)):
            tails = shared.value.tails(batch.column("tokens"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(tails.sum(axis=1)), pa.array(tails[:, -1])],
                names=["row", "expected_grade", "p_good"])

    rows = docs.select(F.struct(*[docs[c] for c in keep]).alias("row"), tokens_of(docs["text"]).alias("tokens"))
    schema = f"row {rows.schema['row'].dataType.simpleString()}, expected_grade double, p_good double"
    return rows.mapInArrow(score, schema).withColumn("kept", F.col("p_good") >= 0.5)


def run_quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade and chance of being good for every document."""
    docs = read_table(spark, data_dir, "documents")
    graded = grade(docs, train(docs, read_table(spark, data_dir, "labels")), keep=["doc_id"])
    return graded.select("row.doc_id", "expected_grade", "p_good", "kept")
