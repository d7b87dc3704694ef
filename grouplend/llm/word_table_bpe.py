"""Byte-level BPE by a shuffle of distinct words.

Texts are split into words (with the blank before them) in chunks of a few
megabytes.  A chunk keeps the order of its words as codes and sends each
distinct word once to the task that owns the word's hash.  That task encodes
every distinct word of the corpus once and sends the ids back, where they are
put in place of the codes.  Decoding looks every id up in the table of token bytes.

A frequent word arrives once from each chunk, so no task gets more than its
share.  Chunk ids derive from the rows and their places in the input, so equal
chunks stay apart and a recomputed task sends the same ids, provided that the
input gives its rows in the same order again, as files do.  Null texts count as empty; every input row gives one output row.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grouplend.llm.blobs import from_planes, in_planes, packed, unpacked
from grouplend.llm.encoding import encode_text, rank_vocabulary, split_pieces, spread
from grouplend.llm.word_arrays import hash_strings, mix, text_batches

SHARD_BYTES = 16 << 20  # of text for each task that encodes words
TEXT = -1  # shard number of a chunk's own row
_ROWS = "chunk long, shard int, payload binary"


def _table(rows: list[tuple[int, int, bytes]]) -> pa.Table:
    chunk, shard, payload = zip(*rows) if rows else ((), (), ())
    return pa.table({"chunk": pa.array(chunk, pa.int64()), "shard": pa.array(shard, pa.int32()), "payload": pa.array(payload, pa.binary())})


def _split(batches: Iterator[pa.RecordBatch], shards: int, words_only: bool) -> Iterator[pa.RecordBatch]:
    """Each chunk's distinct words by shard, or else its row of codes."""
    for batch, texts in text_batches(batches):
        coded, before = split_pieces(b"".join(texts), np.cumsum([0, *map(len, texts)]))
        code, words = coded.indices.to_numpy(), coded.dictionary
        order = np.argsort(-np.bincount(code, minlength=len(words)), kind="stable")  # small codes for frequent words
        rank = np.empty(len(order), dtype=np.uint32)
        rank[order] = np.arange(len(order))
        words = words.take(pa.array(order))
        hashes = hash_strings(words)
        shard = (hashes % np.uint64(shards)).astype(np.uint16)
        doc_id = batch.column("doc_id")
        seed = np.concatenate([batch.column("place").to_numpy(), before, hashes.view(np.int64)[:1000]]).view(np.uint64)
        chunk = int(mix(np.cumsum(mix(seed))[-1:]).view(np.int64)[0])
        if words_only:
            rows = [(chunk, int(s), packed(words=words.filter(pa.array(shard == s)))) for s in np.unique(shard)]
        else:
            rows = [(chunk, TEXT, packed(codes=in_planes(rank[code]), shard=shard, before=before, doc_id=doc_id))]
        yield from _table(rows).to_batches()


def _encode(table: pa.Table, ranks: str) -> pa.Table:
    """For each chunk, the ids of its words in one shard."""
    lists = [unpacked(x)["words"] for x in table["payload"].to_pylist()]
    coded = pa.concat_arrays(lists).dictionary_encode()
    vocabulary = rank_vocabulary(ranks)
    ids = [encode_text(vocabulary, w.decode("utf-8", "replace")) for w in coded.dictionary.to_pylist()]
    first = np.cumsum([0, *map(len, ids)])
    flat = np.fromiter((i for x in ids for i in x), dtype=np.uint32, count=first[-1])
    code, at, rows = coded.indices.to_numpy(), 0, []
    for chunk, words in zip(table["chunk"].to_pylist(), lists):
        own, starts = spread(flat, first, code[at : at + len(words)])
        at += len(words)
        rows.append((chunk, table["shard"][0].as_py(), packed(ids=in_planes(own), count=np.diff(starts).astype(np.uint32))))
    return _table(rows)


def _reassemble(table: pa.Table) -> pa.Table:
    """Put the ids of a chunk's words in their places."""
    parts = dict(zip(table["shard"].to_pylist(), table["payload"].to_pylist()))
    text = unpacked(parts.pop(TEXT))
    shard = text["shard"].to_numpy()
    lists = [unpacked(parts[s]) for s in sorted(parts)]
    if sum(len(x["count"]) for x in lists) != len(shard):
        raise RuntimeError("the words of a chunk came back incomplete")
    ids = np.concatenate([np.zeros(0, np.uint32), *(from_planes(x["ids"], np.uint32) for x in lists)])
    count = np.concatenate([np.zeros(0, np.int64), *(x["count"].to_numpy() for x in lists)]).astype(np.int64)
    first = np.concatenate([[0], np.cumsum(count)])
    place = np.empty(len(shard), dtype=np.int64)  # of each code among the words in order of shard
    place[np.argsort(shard, kind="stable")] = np.arange(len(shard))
    out, starts = spread(ids, first, place[from_planes(text["codes"], np.uint32)])
    bounds = starts[text["before"].to_numpy()] * 4
    values = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(out)])
    return pa.table({"doc_id": text["doc_id"], "ids": values.cast(pa.binary())})


def encode(docs: DataFrame, ranks: str) -> DataFrame:
    """doc_id and ``ids``: the token ids as little-endian unsigned 32-bit integers."""
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.monotonically_increasing_id().alias("place"))
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    shards = min(size // SHARD_BYTES + 8, 60_000)
    # Splitting the texts twice costs less than moving their codes twice.
    words = docs.mapInArrow(lambda it: _split(it, shards, True), _ROWS)
    codes = docs.mapInArrow(lambda it: _split(it, shards, False), _ROWS)
    encoded = words.groupBy("shard").applyInArrow(lambda t: _encode(t, ranks), _ROWS)
    return codes.unionByName(encoded).groupBy("chunk").applyInArrow(_reassemble, "doc_id long, ids binary")


def decode(encoded: DataFrame, ranks: str) -> DataFrame:
    """The rows of ``encode`` with ``decoded``: the bytes that the ids stand for."""

    def run(batches):
        vocabulary = rank_vocabulary(ranks)
        tokens = [vocabulary.decode_single_token_bytes(i) for i in range(vocabulary.n_vocab)]
        flat, first = np.frombuffer(b"".join(tokens), dtype=np.uint8), np.cumsum([0, *map(len, tokens)])
        for batch in (b.slice(i, 500) for b in batches for i in range(0, b.num_rows, 500)):
            decoded = [spread(flat, first, np.frombuffer(x, dtype="<u4"))[0].tobytes() for x in batch.column("ids").to_pylist()]
            yield pa.record_batch([*batch.columns, pa.array(decoded, pa.binary())], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, decoded binary")


def encoding_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode and decode every document; report its number of tokens and digests of ids and decoded bytes."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    both = decode(encode(spark.read.parquet(f"{source_dir}/documents.parquet"), ranks), ranks)
    return both.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
