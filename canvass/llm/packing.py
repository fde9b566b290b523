"""Packing documents into training sequences of a fixed length.

Documents become token pieces, and pieces are packed best-fit in rounds. In
a round, every task packs a bounded share of the bins on its own. Bins that
are nearly full are done; the others go to the next round as single items,
in fewer and newly mixed shares, until one share or no gain is left.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canvass.llm.common import saved
from canvass.llm.segments import SegmentEncoder, in_slices, tokenizer_file
from canvass.sources.crm import read_table

END_OF_TEXT = 0
PIECES = ("doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>")
PLACED = "item long, length long, bin long, offset long, fill long"


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, with_ids: bool = False) -> DataFrame:
    """Token pieces of whole documents, each at most ``capacity`` long.

    A document's ids end in ``END_OF_TEXT``; a NULL text has only that. Longer
    documents are cut from the end, so that their first piece may be shorter.
    ``ids`` is filled ``with_ids`` only.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = SegmentEncoder(tokenizer)
        for batch in in_slices(batches, 1):
            ids, ends = encoder.encode(batch.column(1))
            rows, begin = [], 0
            for doc, end in zip(batch.column(0).to_pylist(), ends):
                own = np.append(ids[begin:end], END_OF_TEXT).astype("<u4")
                begin = end
                stop = len(own) % capacity or capacity
                for piece, at in enumerate(range(stop - capacity, len(own), capacity)):
                    part = own[max(at, 0):at + capacity]
                    rows.append((doc, piece, max(at, 0), len(part), zlib.crc32(part.tobytes()),
                                 part.astype(np.int32) if with_ids else None))
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows), _TYPES)], names=_NAMES)

    return docs.select("doc_id", "text").mapInArrow(cut, PIECES)


_NAMES = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
_TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]


def best_fit(fills: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For items of the given lengths, largest first: the index of the item
    that opened each one's bin, and its offset there."""
    opener, offset = np.zeros(len(fills), np.int64), np.zeros(len(fills), np.int64)
    room: list[list[int]] = [[] for _ in range(capacity + 1)]  # bins by the space they have left
    some = 0  # bit r is set if a bin has r left
    for i in np.argsort(-fills, kind="stable").tolist():
        length = int(fills[i])
        fitting = some >> length
        if fitting:
            left = length + (fitting & -fitting).bit_length() - 1
            home = room[left].pop()
            if not room[left]:
                some ^= 1 << left
        else:
            left, home = capacity, i
        opener[i], offset[i] = home, capacity - left
        room[left - length].append(home)
        some |= 1 << (left - length)
    return opener, offset


def pack(items: DataFrame, capacity: int, per_task: int = 200_000, spare: int = 8) -> DataFrame:
    """``item, length, bin, offset`` for rows of ``item`` (unique) and ``length``.

    A task packs about ``per_task`` rows. A bin with at most ``spare`` left is
    done. Lengths must be from 1 to ``capacity``.
    """

    def repack(share: pd.DataFrame) -> pd.DataFrame:
        bins = share.drop_duplicates("bin")[["bin", "fill"]].sort_values("bin")
        opener, offset = best_fit(bins["fill"].to_numpy(), capacity)
        old = np.searchsorted(bins["bin"].to_numpy(), share["bin"].to_numpy())
        fill = np.bincount(opener, bins["fill"], len(bins)).astype(np.int64)
        return pd.DataFrame({
            "item": share["item"], "length": share["length"],
            "bin": bins["bin"].to_numpy()[opener[old]],
            "offset": share["offset"] + offset[old], "fill": fill[opener[old]]})

    full = F.col("fill") >= capacity - spare
    rows = items.select("item", "length", F.col("item").alias("bin"), F.lit(0).cast("long").alias("offset"),
                        F.col("length").alias("fill"))
    done, rows = [rows.where(full)], rows.where(~full)
    count, bins, round_ = rows.count(), None, 0
    while count:
        shares = -(-count // per_task)
        share = F.pmod(F.xxhash64("bin", F.lit(round_)), F.lit(shares))
        packed = saved(rows.withColumn("share", share).groupBy("share").applyInPandas(repack, PLACED))
        rows = packed.where(~full)
        count, last, bins, round_ = rows.count(), bins, rows.where("offset = 0").count(), round_ + 1
        if shares == 1 or (last and bins > 0.98 * last):
            done.append(packed)
            break
        done.append(packed.where(full))
    return reduce(DataFrame.unionAll, done).drop("fill")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048,
                   with_ids: bool = False) -> DataFrame:
    """The pieces of all documents with their ``sequence_id`` and ``offset``."""
    pieces = saved(token_pieces(docs, tokenizer, capacity, with_ids)
                   .withColumn("item", F.monotonically_increasing_id()))
    placed = pack(pieces.select("item", "length"), capacity)
    return pieces.join(placed.select("item", F.col("bin").alias("sequence_id"), "offset"),
                       "item").drop("item", *[] if with_ids else ["ids"])


def run_packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document stands in sequences of 2048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
