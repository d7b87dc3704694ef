"""Removal of repeated passages with difference-cover anchors.

A passage repeats when ``WINDOW`` consecutive words also stand earlier, in a
smaller doc_id or earlier in the same text.  To find out without comparing all
windows, only short windows at certain places are looked up first: those whose
word number modulo ``PERIOD`` is in ``COVER``.  Every difference modulo the
period occurs between two members of the cover, so two equal long windows,
wherever they start, hold an equal anchor at the same distance from their start.

First each chunk of texts asks which of its anchors other chunks hold too; then
it extends those anchors to all long windows around them and asks which of
these stand earlier elsewhere.  Both times a hash goes once from each chunk to
the task that owns it, so a passage in a third of all texts burdens no task.

Anchors are compared by 48 bits, which can only add windows to check; windows
by 64 bits.  Null ids come first, and among rows with the same id the order is
fixed but arbitrary.  Null texts count as empty; every input row gives one row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grouplend.llm.blobs import from_planes, in_planes, packed, unpacked
from grouplend.llm.storage import run_folder, stored
from grouplend.llm.word_arrays import Words, find_words, span_hashes, text_batches, windows

WINDOW = 20
PERIOD, COVER = 13, (0, 1, 3, 9)
ANCHOR = WINDOW - PERIOD + 1
SHARD_BYTES = 16 << 20
TEXT = -1
_ROWS = "chunk string, shard int, payload binary"
_SHIFT = np.uint64(16)


def _table(rows: list[tuple[str, int, bytes]]) -> pa.Table:
    chunk, shard, payload = zip(*rows) if rows else ((), (), ())
    return pa.table({"chunk": pa.array(chunk, pa.string()), "shard": pa.array(shard, pa.int32()), "payload": pa.array(payload, pa.binary())})


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, texts in text_batches(batches):
        order = np.argsort(batch.column("doc_id").fill_null(-(1 << 63)).to_numpy(), kind="stable")
        yield pa.record_batch([pa.array([packed(
            doc_id=batch.column("doc_id").take(pa.array(order)), text=pa.array([texts[i] for i in order], pa.large_binary()))], pa.binary())], ["payload"])


def _read(payload: bytes) -> tuple[pa.Array, Words, np.ndarray]:
    """Ids, words and word hashes of a chunk."""
    columns = unpacked(payload)
    words = find_words(columns["text"].to_pylist())
    return columns["doc_id"], words, words.hashes()


def _anchors(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and 48-bit hash of each anchor."""
    starts, ends = windows(words, ANCHOR)
    chosen = np.isin((starts - words.first[words.doc[starts]]) % PERIOD, COVER)
    starts, ends = starts[chosen], ends[chosen]
    return starts, span_hashes(hashes, starts, ends) >> _SHIFT


def _ask_anchors(batches: Iterator[pa.RecordBatch], shards: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk, payload in zip(batch.column("chunk").to_pylist(), batch.column("payload").to_pylist()):
            _, words, hashes = _read(payload)
            found = np.unique(_anchors(words, hashes)[1])
            shard = found % np.uint64(shards)
            yield from _table([(chunk, int(s), packed(hashes=in_planes(np.diff(found[shard == s], prepend=np.uint64(0)))))
                               for s in np.unique(shard)]).to_batches()


def _shared_anchors(table: pa.Table) -> pa.Table:
    """For each chunk, which of its anchors another chunk holds too."""
    lists = [np.cumsum(from_planes(unpacked(x)["hashes"], np.uint64)) for x in table["payload"].to_pylist()]
    found, count = np.unique(np.concatenate(lists), return_counts=True)
    shared = found[count > 1]
    return _table([(c, s, packed(hashes=in_planes(np.diff(np.intersect1d(x, shared, assume_unique=True), prepend=np.uint64(0)))))
                   for c, s, x in zip(table["chunk"].to_pylist(), table["shard"].to_pylist(), lists)])


def _answers(table: pa.Table) -> tuple[bytes, np.ndarray]:
    """A chunk's texts and all hashes that its shards sent back."""
    parts = list(zip(table["shard"].to_pylist(), table["payload"].to_pylist()))
    lists = [np.cumsum(from_planes(unpacked(x)["hashes"], np.uint64)) for s, x in parts if s != TEXT]
    return next(x for s, x in parts if s == TEXT), np.concatenate([np.zeros(0, dtype=np.uint64), *lists])


def _ask_windows(table: pa.Table, shards: int) -> pa.Table:
    """Extend shared anchors to the windows that hold them, and send each with the first document it stands in."""
    payload, shared = _answers(table)
    doc_id, words, hashes = _read(payload)
    starts, anchors = _anchors(words, hashes)
    near = np.zeros(len(words.doc) + 1, dtype=np.int32)
    hit = starts[np.isin(anchors, shared)]
    np.add.at(near, np.maximum(hit - (PERIOD - 1), 0), 1)
    np.add.at(near, hit + 1, -1)
    begin, end = windows(words, WINDOW)
    chosen = np.cumsum(near)[begin] > 0
    begin, end = begin[chosen], end[chosen]
    found, first = np.unique(span_hashes(hashes, begin, end), return_index=True)
    doc = doc_id.fill_null(-(1 << 63)).to_numpy()[words.doc[begin[first]]]
    shard = found % np.uint64(shards)
    chunk = table["chunk"][0].as_py()
    return _table([(chunk, int(s), packed(hashes=in_planes(np.diff(found[shard == s], prepend=np.uint64(0))), doc=in_planes(doc[shard == s])))
                   for s in np.unique(shard)])


def _later_windows(table: pa.Table) -> pa.Table:
    """For each chunk, the windows that stand earlier in another chunk."""
    lists = [unpacked(x) for x in table["payload"].to_pylist()]
    hashes = [np.cumsum(from_planes(x["hashes"], np.uint64)) for x in lists]
    chunks = np.array(table["chunk"].to_pylist())
    chunk = np.repeat(np.argsort(np.argsort(chunks)), [len(x) for x in hashes])
    every, doc = np.concatenate(hashes), np.concatenate([from_planes(x["doc"], np.int64) for x in lists])
    order = np.lexsort((chunk, doc, every))
    later = np.zeros(len(every), dtype=bool)
    later[order[1:]] = every[order[1:]] == every[order[:-1]]
    cut = np.cumsum([len(x) for x in hashes])[:-1]
    return _table([(c, s, packed(hashes=in_planes(np.diff(x[keep], prepend=np.uint64(0)))))
                   for c, s, x, keep in zip(chunks.tolist(), table["shard"].to_pylist(), hashes, np.split(later, cut)) if keep.any()])


def _remove(table: pa.Table) -> pa.Table:
    payload, elsewhere = _answers(table)
    doc_id, words, hashes = _read(payload)
    begin, end = windows(words, WINDOW)
    found = span_hashes(hashes, begin, end)
    repeated = np.isin(found, elsewhere)
    later = np.ones(len(found), dtype=bool)
    later[np.unique(found, return_index=True)[1]] = False
    change = np.zeros(len(words.doc) + 1, dtype=np.int32)
    np.add.at(change, begin[repeated | later], 1)
    np.add.at(change, end[repeated | later], -1)
    kept = np.cumsum(change)[:-1] == 0
    raw = words.data.tobytes()
    texts = []
    for first, last in zip(words.first[:-1], words.first[1:]):
        own = kept[first:last]
        if own.all() and last > first:
            texts.append(b" ".join(raw[words.starts[first] : words.ends[last - 1]].split()))
        else:
            at = np.flatnonzero(own) + first
            texts.append(b" ".join(raw[a:b] for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist())))
    removed = words.per_doc - np.bincount(words.doc[kept], minlength=len(texts))
    return pa.table({"doc_id": doc_id, "n_words": words.per_doc, "n_removed": removed, "text": pa.array(texts, pa.binary()).cast(pa.string())})


def remove_repeats(docs: DataFrame, folder: str) -> DataFrame:
    """doc_id, n_words, n_removed and ``text``: the words that stay, joined by one blank."""
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    chunks = stored(docs.mapInArrow(_chunks, "payload binary").select(F.expr("uuid()").alias("chunk"), "payload"), f"{folder}/chunks")
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    shards = size // SHARD_BYTES + 8
    texts = chunks.select("chunk", F.lit(TEXT).alias("shard"), "payload")
    asked = chunks.mapInArrow(lambda it: _ask_anchors(it, shards), _ROWS)
    shared = asked.groupBy("shard").applyInArrow(_shared_anchors, _ROWS)
    asked = texts.unionByName(shared).groupBy("chunk").applyInArrow(lambda t: _ask_windows(t, shards), _ROWS)
    later = asked.groupBy("shard").applyInArrow(_later_windows, _ROWS)
    return texts.unionByName(later).groupBy("chunk").applyInArrow(
        _remove, "doc_id long, n_words long, n_removed long, text string")


def repeat_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document repeat earlier passages, and a digest of what stays."""
    kept = remove_repeats(spark.read.parquet(f"{source_dir}/documents.parquet"), run_folder(spark, "passages"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
