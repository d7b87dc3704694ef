"""Fill-in-the-middle rearrangement of training texts, and its inverse.

A text is cut at two places into prefix, middle and suffix, which are written
in another order behind markers, so that a model learns to fill a gap:
``psm`` is ``<P>`` prefix ``<S>`` suffix ``<M>`` middle, ``spm`` is ``<S>`` suffix
``<P>`` prefix ``<M>`` middle, and ``plain`` texts stay as they are.  Cuts fall
between words (each with the white space before it).  Which texts are cut,
where and how derives from a seed and the doc_id, so every run agrees.

Nothing is shuffled.  A batch of texts is one byte array; a difference array
over the segment starts, summed up, gives every byte the distance to its new
place, and one scatter writes all outputs.  The inverse finds the markers and
gathers the bytes back by the same kind of sums.

Null texts count as empty, and empty texts stay plain, as do texts that hold a
marker themselves.  Rows without a doc_id are all treated as one id; repeated rows give
repeated results.  Other columns of the input aren't carried along.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grouplend.llm.word_arrays import find_words, text_batches

PLAIN, PSM, SPM = "plain", "psm", "spm"
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
# The segments of a text, as numbers, in the order in which each form writes them; segment 3 ends the text.
_ORDER = {PSM: (0, 2, 1, 3), SPM: (2, 0, 1, 3), PLAIN: (0, 1, 2, 3)}
_MARKERS = {PSM: (PREFIX, SUFFIX, MIDDLE), SPM: (SUFFIX, PREFIX, MIDDLE), PLAIN: (b"", b"", b"")}
_MARKED = len(PREFIX + SUFFIX + MIDDLE)  # bytes that a rearranged text gains
_OUTPUT = "doc_id long, n_units long, form string, prefix_chars long, middle_chars long, output string"


@dataclass(frozen=True)
class Choice:
    """``percent`` of the texts are rearranged, ``spm_percent`` of those as ``spm``."""

    seed: int = 42
    percent: int = 50
    spm_percent: int = 80


def _draws(choice: Choice) -> list[Column]:
    """Four whole numbers below 2**32 for each doc_id."""
    digest = F.sha2(F.concat(F.lit(f"{choice.seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"draw{i}") for i in range(4)]


def _distances(starts: np.ndarray, distance: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` bytes, the distance of its segment; ``starts`` are in order and may repeat."""
    steps = np.zeros(size + 1, dtype=np.int32 if size < 1 << 30 else np.int64)
    np.add.at(steps, starts, np.diff(distance, prepend=0))
    return np.cumsum(steps[:-1], out=steps[:-1])


def _places(lengths: np.ndarray, forms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each segment (a row for each text) begins in the output, and where each text's three markers do."""
    segments, markers = np.zeros(lengths.shape, dtype=np.int64), np.zeros((len(lengths), 3), dtype=np.int64)
    marked = np.where(forms == PLAIN, 0, _MARKED)
    at = np.cumsum(lengths.sum(axis=1) + marked) - lengths.sum(axis=1) - marked
    for form, order in _ORDER.items():
        own = np.flatnonzero(forms == form)
        place = at[own]
        for i, segment in enumerate(order):
            if i < 3:
                markers[own, i] = place
                place = place + len(_MARKERS[form][i])
            segments[own, segment] = place
            place = place + lengths[own, segment]
    return segments, markers


def _texts(data: np.ndarray, ends: np.ndarray, kind: pa.DataType) -> pa.Array:
    """Texts that lie end to end, each followed by one byte that isn't part of it."""
    data = np.delete(data, ends - 1)
    bounds = np.concatenate([[0], ends - np.arange(1, len(ends) + 1)]).astype(np.int64)
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(bounds), pa.py_buffer(data)]).cast(kind)


def _rearranged(texts: list[bytes], draws: np.ndarray, choice: Choice) -> list[pa.Array]:
    words = find_words(texts)
    begin = words.text_starts
    end = begin + np.fromiter(map(len, texts), np.int64, len(texts))
    count = words.per_doc
    ends = np.append(words.ends, 0)
    last = np.where(count > 0, ends[words.first[1:] - 1], begin)
    units = count + (last < end)
    after = lambda n: np.where(n == 0, begin, np.where(n > count, end, ends[words.first[:-1] + n - 1]))
    cuts = np.sort(draws[:2] % (units + 1), axis=0)
    holds_marker = np.array([any(m in t for m in _MARKERS[PSM]) for t in texts])
    plain = (begin == end) | holds_marker | (draws[2] % 100 >= choice.percent)
    forms = np.where(plain, PLAIN, np.where(draws[3] % 100 < choice.spm_percent, SPM, PSM))

    starts = np.stack([begin, after(cuts[0]), after(cuts[1]), end], axis=1)
    lengths = np.diff(starts, axis=1, append=end[:, None] + 1)
    segments, markers = _places(lengths, forms)
    size = len(words.data)
    out = np.empty(size + _MARKED * int((~plain).sum()), dtype=np.uint8)
    out[_distances(starts.ravel(), (segments - starts).ravel(), size) + np.arange(size)] = words.data
    for form in (PSM, SPM):
        for i, marker in enumerate(_MARKERS[form]):
            out[markers[forms == form, i, None] + np.arange(len(marker))] = np.frombuffer(marker, np.uint8)

    characters = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
    n_chars = np.diff(characters[starts], axis=1)
    output = _texts(out, np.cumsum(lengths.sum(axis=1) + np.where(plain, 0, _MARKED)), pa.string())
    return [pa.array(units), pa.array(forms.tolist(), pa.string()), *(pa.array(n_chars[:, i], mask=plain) for i in (0, 1)), output]


def _find(data: np.ndarray, marker: bytes) -> np.ndarray:
    found = data[: max(len(data) - len(marker) + 1, 0)] == marker[0]
    for i, byte in enumerate(marker[1:], 1):
        found &= data[i : i + len(found)] == byte
    return np.flatnonzero(found)


def _restored(outputs: list[bytes], forms: np.ndarray) -> pa.Array:
    data = np.frombuffer(b"\n".join([*outputs, b""]), dtype=np.uint8)
    size = np.fromiter(map(len, outputs), np.int64, len(outputs)) + 1
    begin = np.cumsum(size) - size
    lengths = np.stack([size - 1, 0 * size, 0 * size, 0 * size + 1], axis=1)  # as for plain texts
    found = {}
    for marker in _MARKERS[PSM]:
        at = _find(data, marker)
        found[marker] = at[forms[np.searchsorted(begin, at, side="right") - 1] != PLAIN]
    changed = np.flatnonzero(forms != PLAIN)
    for form in (PSM, SPM):
        own, of_form = changed[forms[changed] == form], forms[changed] == form
        places = [found[m][of_form] for m in _MARKERS[form]] + [begin[own] + size[own] - 1]
        for i, segment in enumerate(_ORDER[form][:3]):
            lengths[own, segment] = places[i + 1] - places[i] - len(_MARKERS[form][i])
    source, _ = _places(lengths, forms)
    total = lengths.sum(axis=1)
    target = np.cumsum(lengths.ravel()).reshape(lengths.shape) - lengths
    n = int(total.sum())
    return _texts(data[_distances(target.ravel(), (source - target).ravel(), n) + np.arange(n)], np.cumsum(total), pa.string())


def rearrange(docs: DataFrame, choice: Choice = Choice()) -> DataFrame:
    """For each row doc_id, its number of units, form, length of prefix and middle (null if plain), and ``output``."""

    def run(batches):
        for batch, texts in text_batches(batches):
            draws = np.stack([batch.column(f"draw{i}").to_numpy() for i in range(4)])
            yield pa.record_batch([batch.column("doc_id"), *_rearranged(texts, draws, choice)], [c.split()[0] for c in _OUTPUT.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), "text", *_draws(choice)).mapInArrow(run, _OUTPUT)


def restore(rearranged: DataFrame) -> DataFrame:
    """The rows of ``rearrange`` with ``restored``: the first text, rebuilt from ``output`` and ``form`` alone."""

    def run(batches):
        for batch, outputs in text_batches(batches, "output"):
            restored = _restored(outputs, np.array(batch.column("form").to_pylist(), dtype=object))
            yield pa.record_batch([*batch.columns, restored], [*batch.schema.names, "restored"])

    return rearranged.mapInArrow(run, _OUTPUT + ", restored string")


def rearrangement_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rearrange and restore every document; report its form, its cuts, and digests of both texts."""
    both = restore(rearrange(spark.read.parquet(f"{source_dir}/documents.parquet")))
    return both.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"), F.sha2("restored", 256).alias("restored_sha256"))
