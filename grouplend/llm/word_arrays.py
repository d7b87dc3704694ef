"""Words of many texts as NumPy arrays.

A batch of texts is laid out as one byte array; word bounds, word hashes and
hashes of word windows then come from a few array passes, with no Python work
for each word.  Words are maximal runs of bytes other than ASCII white space
(space and the characters 9 to 13).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BATCH_BYTES = 4 << 20

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, size=256, dtype=np.uint64)
_powers: dict[str, np.ndarray] = {}


def _power_table(name: str, base: np.uint64, size: int) -> np.ndarray:
    """base**0 .. base**(size - 1) modulo 2**64, kept for the next batch."""
    known = _powers.get(name)
    if known is None or len(known) < size:
        steps = np.full(max(size, BATCH_BYTES // 4), base, dtype=np.uint64)
        steps[0] = 1
        known = _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return known[:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of values[start:end]; equal spans hash alike wherever they stand."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _power_table("powers", _BASE, len(values)), out=sums[1:])
    inverse = _power_table("inverses", _INVERSE, len(values) + 1)
    length = (ends - starts).astype(np.uint64)
    return mix((sums[ends] - sums[starts]) * inverse[starts] + length * np.uint64(0xD6E8FEB86659FD93))


@dataclass
class Words:
    """Words of a batch: data[starts[i]:ends[i]] belongs to text number doc[i]."""

    data: np.ndarray
    text_starts: np.ndarray  # where each text begins in data; one white-space byte follows each text
    starts: np.ndarray
    ends: np.ndarray
    doc: np.ndarray
    first: np.ndarray  # number of words before each text, with the total at the end

    @property
    def per_doc(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        return span_hashes(_BYTE_CODES[self.data], self.starts, self.ends)


def find_words(texts: list[bytes], lower: bool = False) -> Words:
    """The words of UTF-8 texts; ``lower`` folds A-Z only."""
    joined = b"\n".join([*texts, b""])
    data = np.frombuffer(joined.lower() if lower else joined, dtype=np.uint8)
    lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts)) + 1
    text_ends = np.cumsum(lengths)
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~IS_SPACE[data]
    edges = np.diff(inside)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    first = np.concatenate([[0], np.searchsorted(starts, text_ends)]).astype(np.int64)
    doc = np.repeat(np.arange(len(texts)), np.diff(first))
    return Words(data, text_ends - lengths, starts, ends, doc, first)


def windows(words: Words, size: int, whole_if_short: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """First and end word of every window of ``size`` words within one text.

    With ``whole_if_short``, a text of fewer words gives one window of all it has.
    """
    starts = np.arange(len(words.doc), dtype=np.int64)
    ends = starts + size
    keep = ends <= words.first[1:][words.doc]
    starts, ends = starts[keep], ends[keep]
    if whole_if_short:
        short = np.flatnonzero((words.per_doc > 0) & (words.per_doc < size))
        starts = np.concatenate([starts, words.first[short]])
        ends = np.concatenate([ends, words.first[short + 1]])
        order = np.argsort(starts, kind="stable")
        starts, ends = starts[order], ends[order]
    return starts, ends


def text_batches(batches: Iterator[pa.RecordBatch], column: str = "text",
                 limit: int = BATCH_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut record batches so that each holds about ``limit`` bytes of text; nulls read as empty."""
    for batch in batches:
        texts = [x or b"" for x in batch.column(column).cast(pa.large_binary()).to_pylist()]
        begin = size = 0
        for i, text in enumerate(texts):
            if size and size + len(text) > limit:
                yield batch.slice(begin, i - begin), texts[begin:i]
                begin, size = i, 0
            size += len(text)
        if begin < len(texts):
            yield batch.slice(begin), texts[begin:]


def hash_strings(values: pa.LargeBinaryArray) -> np.ndarray:
    """A 64-bit hash of each binary value, the same as for a word of these bytes."""
    if not len(values):
        return np.zeros(0, dtype=np.uint64)
    bounds = np.frombuffer(values.buffers()[1], dtype=np.int64)[values.offset : values.offset + len(values) + 1]
    data = np.frombuffer(values.buffers()[2] or b"", dtype=np.uint8)[bounds[0] : bounds[-1]]
    return span_hashes(_BYTE_CODES[data], bounds[:-1] - bounds[0], bounds[1:] - bounds[0])


def byte_span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the bytes data[start:end], the same as for a word of these bytes."""
    return span_hashes(_BYTE_CODES[data], starts, ends)
