"""Near-duplicate documents by weighted MinHash with darts.

A document is the multiset of its runs of five words. Every run throws darts,
the same ones in any document: a sequence of random times, each with one of
``COORDINATES`` targets. The more often a run occurs, the more darts it has.
The earliest dart on each target makes the signature, and two documents agree
on a target with the probability of their weighted Jaccard similarity. Only
darts up to the time that fills all targets are thrown, so a long document
costs little more than a short one.

Documents with equal signatures count as one node. Nodes meet in bands of a
few targets and are compared there by their whole signatures. Where these leave
it open whether a pair reaches 0.8, its runs of words are compared. Links of 0.8
or more join nodes into classes.

A group of copies can leave nearly all its pairs open. So a bucket hands on the
nodes of its open pairs as one set, and all pairs of a set are compared at once,
by a product of matrices that say which node has which run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from canvass.llm.common import saved, words_of
from canvass.operators.components import linked_components
from canvass.sources.crm import read_table

SHINGLE = 5
COORDINATES = 512
BANDS, BAND_ROWS = 24, 6
SIMILAR = 0.8
#: Estimates from signatures that settle a pair: over four standard errors from
#: the limit. Pairs between them are compared exactly.
UNLIKE, ALIKE = 0.72, 0.88
#: Nodes of one bucket that make a part. The parts of a larger bucket are
#: compared two by two, so that every pair of its nodes meets.
BUCKET = 2000
#: Numbers in one piece of the matrix that compares a set of nodes.
CELLS = 4_000_000
_FILL = COORDINATES * (np.log(COORDINATES) + 3)  # darts that usually fill all targets


def _mix(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """64-bit values scrambled to look random."""
    z = values + np.uint64((0x9E3779B97F4A7C15 * (salt + 1)) & 0xFFFFFFFFFFFFFFFF)
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(31))


def shingles(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(document, cell)`` for texts of ``counts`` word hashes each. A cell is
    one occurrence of a run of words: equal runs are told apart by number. A
    text of under five words is a single run."""
    doc = np.repeat(np.arange(len(counts)), counts)
    left = np.repeat(np.cumsum(counts), counts) - np.arange(len(words))  # words from here on
    run = np.zeros(len(words), np.uint64)
    for i in range(SHINGLE):
        ahead = np.zeros(len(words), np.uint64)
        ahead[:len(words) - i] = words[i:]
        run = np.where(left > i, _mix(run ^ ahead, i), run)
    starts = (left >= SHINGLE) | ((left == counts[doc]) if len(doc) else False)
    doc, run = doc[starts], run[starts]
    order = np.lexsort((run, doc))
    doc, run = doc[order], run[order]
    new = np.ones(len(run), bool)
    new[1:] = (run[1:] != run[:-1]) | (doc[1:] != doc[:-1])
    at = np.arange(len(run))
    number = at - np.maximum.accumulate(np.where(new, at, 0))
    return doc, _mix(run + number.astype(np.uint64), SHINGLE)


def signatures(doc: np.ndarray, cell: np.ndarray, documents: int, darts: float = _FILL) -> np.ndarray:
    """The earliest dart on each target, for every document that has cells."""
    until = darts / np.maximum(np.bincount(doc, minlength=documents), 1)
    best = np.full(documents * COORDINATES, np.inf)
    thrown, time, own, of, turn = [], np.zeros(len(cell)), cell, doc, 0
    while len(own):
        own = _mix(own, 11)
        time = time - np.log(((own >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0 ** 53)
        near = time < until[of]
        own, time, of, turn = own[near], time[near], of[near], turn + 1
        target = of * COORDINATES + (_mix(own, 12) % np.uint64(COORDINATES)).astype(np.int64)
        np.minimum.at(best, target, time)
        thrown.append((target, time, own))
    result = np.zeros(documents * COORDINATES, np.uint64)
    for target, time, own in thrown:
        first = best[target] == time
        result[target[first]] = own[first]
    result = result.reshape(documents, COORDINATES)
    short = np.isinf(best).reshape(documents, COORDINATES).any(axis=1)
    short &= np.bincount(doc, minlength=documents) > 0
    if short.any():  # a target was missed: the same darts, for twice as long
        again = short[doc]
        place = np.cumsum(short) - 1
        result[short] = signatures(place[doc[again]], cell[again], int(short.sum()), 2 * darts)
    return result


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for start in range(0, whole.num_rows, 200):
            batch = whole.slice(start, 200)
            lists = batch.column(1)
            counts = np.diff(lists.offsets.to_numpy())
            words = lists.flatten().to_numpy().view(np.uint64)
            found = signatures(*shingles(words, counts), len(counts))
            bands = found[:, :BANDS * BAND_ROWS].reshape(-1, BANDS, BAND_ROWS)
            keys = np.zeros(bands.shape[:2], np.uint64) + np.arange(BANDS, dtype=np.uint64)
            for i in range(BAND_ROWS):
                keys = _mix(keys ^ bands[:, :, i], i)
            some = counts > 0
            yield pa.RecordBatch.from_arrays([
                batch.column(0).filter(pa.array(some)), batch.column(2).filter(pa.array(some)),
                pa.array([row.tobytes() for row in found[some].astype(np.uint8)], pa.binary()),
                pa.array(list(keys[some].view(np.int64)), pa.list_(pa.int64()))],
                names=["id", "text_hash", "signature", "bands"])


def _link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links ``a, b`` between similar nodes of each bucket, and sets of ``nodes``
    still to compare. Nodes that are joined already are not compared again."""
    for part in _whole(batches, "bucket"):
        signature = np.frombuffer(b"".join(part.column("signature").to_pylist()), np.uint8)
        yield _similar(part.column("bucket").to_numpy(), part.column("node").to_numpy(),
                       signature.reshape(-1, COORDINATES))


def _whole(batches: Iterator[pa.RecordBatch], group: str) -> Iterator[pa.Table]:
    """The rows of ``batches``, sorted by ``group``, with no group cut in two."""
    rest: list[pa.RecordBatch] = []
    for batch, last in _with_last(batches):
        values = batch.column(group).to_numpy()
        stop = len(values) if last else int(np.searchsorted(values, values[-1]))
        if rest and not stop and values[0] != rest[0].column(group)[0].as_py():
            yield pa.Table.from_batches(rest).combine_chunks()
            rest = []
        if stop:
            yield pa.Table.from_batches([*rest, batch.slice(0, stop)]).combine_chunks()
            rest = []
        if stop < len(values):
            rest.append(batch.slice(stop))


def _with_last(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, bool]]:
    held = None
    for batch in batches:
        if batch.num_rows:
            if held is not None:
                yield held, False
            held = batch
    if held is not None:
        yield held, True


def _similar(bucket: np.ndarray, node: np.ndarray, signature: np.ndarray) -> pa.RecordBatch:
    group = np.arange(len(node))  # the first row of each row's group so far
    links: list[tuple[int, int]] = []
    unsure = [np.zeros((0, 2), np.int64)]
    left = np.arange(len(node))
    for ahead in range(1, len(node)):
        left = left[left + ahead < len(node)]
        left = left[bucket[left] == bucket[left + ahead]]
        if not len(left):
            break
        apart = left[group[left] != group[left + ahead]]
        for some in np.array_split(apart, len(apart) // 20_000 + 1):
            same = (signature[some] == signature[some + ahead]).mean(axis=1)
            # One byte of a dart agrees by chance once in 256 times.
            same = (same - 1 / 256) / (1 - 1 / 256)
            near = some[(same >= UNLIKE) & (same < ALIKE)]
            unsure.append(np.column_stack([near, near + ahead]))
            for i in some[same >= ALIKE]:
                links.append((node[i], node[i + ahead]))
                one, other = sorted((_root(group, i), _root(group, i + ahead)))
                group[other] = one
        while (group != group[group]).any():
            group = group[group]
    open_ = np.concatenate(unsure)
    places = np.unique(open_[group[open_[:, 0]] != group[open_[:, 1]]])
    edges = np.flatnonzero(np.diff(bucket[places])) + 1
    sets = [np.sort(node[own]).tolist() for own in np.split(places, edges) if len(own)]
    return pa.RecordBatch.from_arrays([
        pa.array([int(a) for a, _ in links] + [None] * len(sets), pa.int64()),
        pa.array([int(b) for _, b in links] + [None] * len(sets), pa.int64()),
        pa.array([None] * len(links) + sets, pa.list_(pa.int64()))], names=["a", "b", "nodes"])


def _root(group: np.ndarray, i: int) -> int:
    while group[i] != i:
        i = group[i]
    return i


def _links(signed: DataFrame) -> DataFrame:
    """Links ``a, b`` between nodes that are surely similar, enough to join them,
    and sets of ``nodes`` with pairs near the limit."""
    entries = signed.select("node", F.explode("bands").alias("bucket")).distinct()
    shared = entries.groupBy("bucket").agg(F.count("*").alias("nodes")).where("nodes > 1").select(
        "bucket", F.ceil(F.col("nodes") / BUCKET).alias("parts"))
    own = F.pmod(F.xxhash64("node", "bucket"), F.col("parts"))
    # With one part there is one block; else one for every two parts.
    others = F.when(F.col("parts") == 1, F.array(F.lit(0).cast("long"))).otherwise(
        F.array_remove(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), F.col("own")))
    met = (entries.join(shared, "bucket").withColumn("own", own)
           .select("node", "bucket", "own", F.explode(others).alias("other"))
           .select("node", F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("bucket")))
    signatures_ = signed.select("node", "signature").dropDuplicates(["node"])
    ready = met.join(signatures_, "node").repartition("bucket").sortWithinPartitions("bucket", "node")
    return ready.mapInArrow(_link, "a long, b long, nodes array<long>")


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links ``a, b`` that join the similar nodes of each set; rows come sorted
    by set, with the hashes of a text's words."""
    for part in _whole(batches, "set"):
        of, node, lists = part.column("set").to_numpy(), part.column("node").to_numpy(), part.column("words")
        edges = [0, *(np.flatnonzero(np.diff(of)) + 1), len(of)]
        links = [np.zeros((0, 2), np.int64)]
        for start, stop in zip(edges, edges[1:]):
            words = pa.concat_arrays(lists.slice(start, stop - start).chunks)
            first = _first_similar(*shingles(words.flatten().to_numpy().view(np.uint64),
                                             np.diff(words.offsets.to_numpy())), stop - start)
            joined = np.flatnonzero(first != np.arange(stop - start))
            links.append(np.column_stack([node[start + joined], node[start + first[joined]]]))
        found = np.concatenate(links)
        yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], names=["a", "b"])


def _first_similar(doc: np.ndarray, cell: np.ndarray, documents: int) -> np.ndarray:
    """For each document, the first one that steps of similarity lead to."""
    size = np.bincount(doc, minlength=documents)
    _, column, times = np.unique(cell, return_inverse=True, return_counts=True)
    common = np.zeros((documents, documents), np.float32)
    shared = times[column] > 1  # the others add nothing to what two have in common
    doc, column = doc[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    doc, column = doc[order], column[order]
    width = max(CELLS // documents, 1)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        some = slice(*np.searchsorted(column, [start, start + width]))
        has = np.zeros((documents, min(width, int(column[-1]) + 1 - start)), np.float32)
        has[doc[some], column[some] - start] = 1
        common += has @ has.T
    similar = common >= SIMILAR * (size[:, None] + size[None, :] - common)
    np.fill_diagonal(similar, True)
    first = np.arange(documents)
    while True:
        nearer = np.where(similar, first[None, :], documents).min(axis=1)
        if (nearer == first).all():
            return first
        first = nearer


def _verified(links: DataFrame, signed: DataFrame, texts: DataFrame) -> DataFrame:
    """``a, b`` of the ``links`` and of the similar nodes in their sets, by their
    ``texts`` (``text_hash, words``)."""
    sets = links.where("nodes is not null").select("nodes").distinct()
    members = saved(sets.select(F.xxhash64("nodes").alias("set"), F.explode("nodes").alias("node")))
    one_text = signed.join(members.select("node").distinct(), "node").groupBy("node").agg(
        F.min("text_hash").alias("text_hash"))
    words = saved(texts.join(one_text, "text_hash").dropDuplicates(["node"]).select("node", "words"))
    ready = members.join(words, "node").select("set", "node", "words").repartition("set").sortWithinPartitions("set", "node")
    return links.where("a is not null").select("a", "b").unionAll(ready.mapInArrow(_compare, "a long, b long"))


def duplicate_classes(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``id, text_hash, class_id`` for every row of ``docs`` with a word in its text.

    ``id`` is the row's key. Rows of a class are linked by steps of similarity
    0.8 or more, comparing lower-cased words. ``class_id`` is the smallest
    ``struct(id, text_hash)`` of the class.
    """
    words = F.transform(words_of(F.lower(docs[text])), lambda w: F.xxhash64(w))
    texts = docs.select(docs[key].alias("id"), words.alias("words"), F.xxhash64(docs[text]).alias("text_hash"))
    signed = saved(
        texts.mapInArrow(_sign, "id long, text_hash long, signature binary, bands array<long>")
        .withColumn("node", F.xxhash64("signature", "bands")))
    found = linked_components(_verified(saved(_links(signed)), signed, texts.select("text_hash", "words")))
    rows = signed.select("id", "text_hash", "node").join(found, "node", "left").select(
        "id", "text_hash", F.coalesce("component", "node").alias("class"))
    firsts = rows.groupBy("class").agg(F.min(F.struct("id", "text_hash")).alias("class_id"))
    return rows.join(firsts, "class").drop("class")


def without_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each class, the one with the smallest key.

    Texts without words, as with NULL, are no one's duplicates and all stay.
    """
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs[key].alias("own_id"),
                       F.xxhash64(docs[text]).alias("own_hash"), (F.size(words_of(docs[text])) > 0).alias("worded"))
    first = duplicate_classes(docs, key, text).select("class_id.*").distinct()
    kept = rows.where("worded").join(
        first, F.col("own_id").eqNullSafe(F.col("id")) & (F.col("own_hash") == F.col("text_hash")), "left_semi")
    # Rows that are equal in key and text remain; one of them stays.
    alike = Window.partitionBy("own_id", "own_hash").orderBy("own_hash")
    kept = kept.withColumn("nth", F.row_number().over(alike)).where("nth = 1").select("row.*")
    return kept.unionByName(rows.where(~F.col("worded")).select("row.*"))


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near copies that each document belongs to, named by its
    smallest doc_id. Documents without words are classes of their own."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = duplicate_classes(docs).select(F.col("id").alias("doc_id"), F.col("class_id.id").alias("class_id"))
    empty = docs.where(F.size(words_of(F.col("text"))) == 0)
    return found.unionAll(empty.select("doc_id", F.col("doc_id").alias("class_id")))
