"""Token counts of whole documents.

Ordinary texts are encoded word by word (see ``segments``). A huge text is
encoded in overlapping chunks, so that memory stays bounded: two neighbours
are joined at a token boundary after white space around which both chunks
have the same tokens. If an overlap holds no such boundary, it is widened.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from canvass.llm.segments import SegmentEncoder, in_slices, tokenizer_file
from canvass.sources.crm import read_table

AGREEING = 3  # tokens that both chunks must share on either side of a boundary


def _encode(tokenizer: Tokenizer, text: str, start: int, stop: int) -> list[tuple[int, int]]:
    """``(position in the text, id)`` of the tokens of ``text[start:stop]``."""
    encoding = tokenizer.encode(text[start:stop], add_special_tokens=False)
    return [(start + at, token) for (at, _), token in zip(encoding.offsets, encoding.ids)]


def _boundary(text: str, left: list[tuple[int, int]], right: list[tuple[int, int]]) -> int | None:
    """Where to pass from ``left`` to ``right``: the middle one of the stable
    common boundaries, or None."""
    where = {token: i for i, token in enumerate(left)}
    stable = []
    for j in range(AGREEING, len(right) - AGREEING + 1):
        at = right[j][0] if j < len(right) else -1
        i = where.get(right[j]) if j < len(right) else None
        if i is not None and at and text[at - 1].isspace() and (
                left[i - AGREEING:i + AGREEING] == right[j - AGREEING:j + AGREEING]):
            stable.append(at)
    return stable[len(stable) // 2] if stable else None


def count_huge(text: str, tokenizer: Tokenizer, chunk: int, overlap: int) -> int:
    """Number of tokens of ``text``, encoding about ``chunk`` characters at a time."""
    start, stop, begin, count = 0, chunk, 0, 0
    left = _encode(tokenizer, text, start, stop)
    while stop < len(text):
        width, cut = overlap, None
        while cut is None and width < stop - start:
            right_start, right_stop = stop - width, stop - width + max(chunk, 2 * width)
            right = _encode(tokenizer, text, right_start, right_stop)
            cut = _boundary(text, [t for t in left if t[0] >= right_start],
                            [t for t in right if t[0] < stop])
            width *= 2
        if cut is None or cut < begin:  # no boundary in the whole chunk: go on with a longer one
            stop += chunk
            left = _encode(tokenizer, text, start, stop)
            continue
        count += sum(begin <= at < cut for at, _ in left)
        start, stop, begin, left = right_start, right_stop, cut, right
    return count + sum(at >= begin for at, _ in left)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 2048, huge: int = 50_000,
                 overlap: int = 500) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs``.

    Counts leave out tokens that mark beginning or end. A NULL text is empty
    and has none. Texts of over ``huge`` bytes are encoded in chunks of as many
    characters.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = SegmentEncoder(tokenizer)
        for batch in in_slices(batches, 1):
            texts = pc.fill_null(batch.column(1), "")
            sizes = pc.binary_length(texts).to_numpy()
            long = sizes > huge
            _, ends = encoder.encode(pc.if_else(pa.array(long), "", texts))
            counts = np.diff(ends, prepend=0)
            for i in np.flatnonzero(long):
                counts[i] = count_huge(texts[i].as_py(), encoder.tokenizer, huge, overlap)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(counts, pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"])

    counted = docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def run_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether it is over 2048."""
    return count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
