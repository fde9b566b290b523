"""Token ids of whole text columns, encoding each distinct word once.

Tokenizers that split text at white space before merging give a word the
same ids wherever it stands. A column is therefore cut in front of every run
of white space, each distinct segment is encoded once, and the ids are put
back in text order with array operations. Segments stay in a lookup of
bounded size, which a task keeps from one batch to the next. Nothing is kept
when a task ends, so that idle workers leave their memory to others.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

# White space outside ASCII joins with ASCII white space next to it, so texts
# that hold any are encoded whole.
WIDE_SPACE = ("[\\x1c-\\x1f\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}"
              "\\x{202f}\\x{205f}\\x{3000}]")
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


# How byte-level BPE cuts a text before merging, and texts on which every
# implementation of these character classes agrees.
BYTE_LEVEL = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_LATIN = re.compile("[\\x00-\u024f]*").fullmatch


def tokenizer_file(name: str) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def in_slices(batches: Iterator[pa.RecordBatch], column: int,
              max_bytes: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts take about ``max_bytes`` at most,
    or a single row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy()
        share = np.cumsum(sizes, dtype=np.int64) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(share)) + 1).tolist(), batch.num_rows]
        yield from (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)
    pa.default_memory_pool().release_unused()


def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer at ``path`` without truncation or padding, on one thread."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _plain_byte_level(parts: dict) -> tiktoken.Encoding | None:
    """The same vocabulary and merges in a faster library, which gives equal
    ids, if the tokenizer is byte-level BPE without further steps."""
    cutter = parts["pre_tokenizer"] or {}
    if parts["normalizer"] or cutter.get("type") != "ByteLevel" or cutter.get("add_prefix_space"):
        return None
    # Printable bytes stand for themselves in the file, the rest for 256 up.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    ranks = {bytes(byte[c] for c in token): i for token, i in parts["model"]["vocab"].items()}
    return tiktoken.Encoding("vocabulary", pat_str=BYTE_LEVEL, mergeable_ranks=ranks, special_tokens={})


class SegmentEncoder:
    """Encodes batches of texts with one tokenizer. At most ``max_known``
    segments of up to ``max_bytes`` characters are remembered."""

    def __init__(self, path: str, max_known: int = 300_000, max_bytes: int = 48):
        with open(path, encoding="utf-8") as file:
            parts = json.load(file)
        self.path = path
        self.fast = _plain_byte_level(parts)
        self.special = [token["content"] for token in parts["added_tokens"]]
        self.max_known = max_known
        self.max_bytes = max_bytes
        self._forget()

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The tokenizer itself, loaded for the first text that needs it."""
        return load_tokenizer(self.path)

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.lengths = np.zeros(0, dtype=np.int64)
        self.flat = np.zeros(0, dtype=np.uint32)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        if self.fast is None:
            return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        quick = self.fast.encode_ordinary
        return [quick(t) if _LATIN(t) and not any(s in t for s in self.special)
                else self.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]

    def _look_up(self, segments: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of every segment: where they start, how many, and all ids."""
        if len(self.known) > self.max_known:
            self._forget()
        get = self.known.get
        slots = np.fromiter((get(s, -1) for s in segments), dtype=np.int64, count=len(segments))
        missing = np.flatnonzero(slots < 0)
        new = [segments[i] for i in missing]
        ids = self._encode(new)
        first = len(self.lengths)
        lengths = np.concatenate([self.lengths, np.fromiter(map(len, ids), np.int64, len(ids))])
        flat = np.concatenate([self.flat, np.fromiter((i for x in ids for i in x), np.uint32)])
        slots[missing] = np.arange(first, first + len(new))
        starts = np.cumsum(lengths) - lengths
        if all(len(s) <= self.max_bytes for s in new):
            self.known.update(zip(new, range(first, first + len(new))))
            self.lengths, self.flat = lengths, flat
        return starts[slots], lengths[slots], flat

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, ends)``: the ids of all texts in a row, and for each text
        the position after its last id. A null text has no ids."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        wide = pc.match_substring_regex(texts, WIDE_SPACE).to_numpy(zero_copy_only=False)
        offsets, data, segment_of = self._cut(texts, wide)
        segments = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)).dictionary_encode()
        starts, lengths, flat = self._look_up(segments.dictionary.to_pylist())
        codes = segments.indices.to_numpy()
        counts = lengths[codes]
        ends = np.cumsum(counts)
        ids = flat[np.arange(ends[-1] if len(ends) else 0)
                   + np.repeat(starts[codes] - (ends - counts), counts)]
        text_ends = np.concatenate([[0], ends])[segment_of]
        return ids, text_ends

    @staticmethod
    def _cut(texts: pa.Array, whole: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Byte offsets of the segments, the bytes, and for each text the
        number of segments up to its end."""
        edges = np.frombuffer(texts.buffers()[1], dtype=np.int64)[
            texts.offset:texts.offset + len(texts) + 1]
        base = edges[0] if len(edges) else 0
        data = (np.frombuffer(texts.buffers()[2], dtype=np.uint8)[base:edges[-1]]
                if len(texts) and edges[-1] > base else np.zeros(0, dtype=np.uint8))
        edges = edges - base
        space = _IS_SPACE[data]
        cut = np.zeros(len(data) + 1, dtype=bool)
        cut[1:-1] = space[1:] & ~space[:-1]
        for i in np.flatnonzero(whole):
            cut[edges[i]:edges[i + 1]] = False
        cut[edges] = True
        offsets = np.flatnonzero(cut)
        return offsets, data, np.searchsorted(offsets, edges[1:])
