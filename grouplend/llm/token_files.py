"""Token ids as Arrow files of equal-length sequences.

Documents are encoded, closed with an end token and laid end to end by doc_id.
Each file takes a range of ids: a stream of record batches whose columns are
fixed-size lists, ``ids`` and ``mask`` (false after the file's last token), so
sequence i of a batch is a plain slice of one memory-mapped buffer.  Beside it
lies a small index file with each document's place.

File ranges come from quantiles of doc_id, so one file's rows fit in a task.  A
retried task writes under new names, and only the finished attempt is listed.
Null texts count as empty; every row gets its place, null ids first and
repeated ids next to each other.
"""

from __future__ import annotations

import os
import uuid
import zlib

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grouplend.llm.encoding import ENCODE_BYTES, vocabulary_size, word_end_encoder
from grouplend.llm.storage import run_folder, stored
from grouplend.llm.word_arrays import text_batches

FILE_BYTES = 24 << 20  # of text
SEQUENCE_LENGTH = 2048
BATCH_SEQUENCES = 256
_FILES = "file long, path string, n_tokens long, n_docs long"


def id_type(tokenizer: str, end: int) -> np.dtype:
    """The smallest unsigned type, of 16 bits or 32, that holds every id of a vocabulary and the end token."""
    return np.dtype(np.uint16 if max(vocabulary_size(tokenizer) - 1, end) < 1 << 16 else np.uint32)


def sequence_type(length: int = SEQUENCE_LENGTH, kind: np.dtype = np.dtype(np.uint16)) -> pa.Schema:
    return pa.schema([("ids", pa.list_(pa.from_numpy_dtype(kind), length)), ("mask", pa.list_(pa.bool_(), length))])


def _opened(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(path if path.split("/")[0].endswith(":") else f"file://{path}")


def _write(folder: str, table: pa.Table, length: int, kind: np.dtype) -> pa.Table:
    """One file of sequences and its index, from rows (file, doc_id, ids)."""
    table = table.sort_by([("doc_id", "ascending"), ("ids", "ascending")])
    order = np.argsort(table["doc_id"].is_valid().to_numpy(), kind="stable")
    table = table.take(order)
    ids = np.frombuffer(b"".join(table["ids"].to_pylist()), dtype=kind)
    count = np.array([len(x) // kind.itemsize for x in table["ids"].to_pylist()])
    padded = np.zeros(-(-len(ids) // length) * length, dtype=kind)
    padded[: len(ids)] = ids
    mask = np.arange(len(padded)) < len(ids)
    name = uuid.uuid4().hex
    filesystem, root = _opened(folder)
    filesystem.create_dir(root, recursive=True)
    schema = sequence_type(length, kind)
    with filesystem.open_output_stream(f"{root}/{name}.arrow") as out, pa.ipc.new_stream(out, schema) as writer:
        for a in range(0, len(padded), step := BATCH_SEQUENCES * length):
            writer.write_batch(pa.record_batch([
                pa.FixedSizeListArray.from_arrays(pa.array(x[a : a + step]), length) for x in (padded, mask)], schema=schema))
    index = pa.table({"doc_id": table["doc_id"], "start": np.cumsum(count) - count, "n_tokens": count})
    with filesystem.open_output_stream(f"{root}/{name}.index.arrow") as out, pa.ipc.new_stream(out, index.schema) as writer:
        writer.write_table(index)
    return pa.table({"file": table["file"][:1], "path": [f"{folder}/{name}"], "n_tokens": [len(ids)], "n_docs": [len(count)]})


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end: int = 1, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Write all documents; returns the written files (file, path, n_tokens, n_docs) in order of their ids."""
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    kind = id_type(tokenizer, end)
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    n_files = size // FILE_BYTES + 1
    bounds = np.unique(docs.approxQuantile("doc_id", [i / n_files for i in range(1, n_files)], 0.1 / n_files)) if n_files > 1 else np.zeros(0)

    def encode(batches):
        own = word_end_encoder(tokenizer)
        for batch, texts in text_batches(batches, limit=ENCODE_BYTES):
            ids, count = own(texts)
            parts = np.split(ids.astype(kind), np.cumsum(count)[:-1])
            doc_id = batch.column("doc_id").fill_null(-(1 << 63)).to_numpy()
            last = np.array([end], dtype=kind).tobytes()
            yield pa.record_batch([pa.array(np.searchsorted(bounds, doc_id, side="right")), batch.column("doc_id"),
                                   pa.array([x.tobytes() + last for x in parts], pa.binary())], ["file", "doc_id", "ids"])

    rows = docs.mapInArrow(encode, "file long, doc_id long, ids binary")
    return stored(rows.groupBy("file").applyInArrow(lambda table: _write(f"{folder}/files", table, length, kind), _FILES), f"{folder}/list")


def read_sequences(path: str) -> tuple[list[pa.RecordBatch], pa.Table]:
    """The batches of one file and its index; local files are mapped, not copied."""
    filesystem, root = _opened(path)
    opened = (lambda p: pa.memory_map(p)) if filesystem.type_name == "local" else filesystem.open_input_file
    return list(pa.ipc.open_stream(opened(f"{root}.arrow"))), pa.ipc.open_stream(opened(f"{root}.index.arrow")).read_all()


def read_documents(files: DataFrame) -> DataFrame:
    """Each document's place over all files, its number of tokens and the checksum of its ids, read from the files."""

    def read(batches):
        for batch in batches:
            for path, before in zip(batch.column("path").to_pylist(), batch.column("before").to_pylist()):
                sequences, index = read_sequences(path)
                ids = np.concatenate([b.column("ids").flatten().to_numpy() for b in sequences])
                start, count = index["start"].to_numpy(), index["n_tokens"].to_numpy()
                sums = [zlib.crc32(ids[a : a + n].astype("<u4")) for a, n in zip(start, count)]
                yield from pa.table({"doc_id": index["doc_id"], "start": start + before, "n_tokens": count,
                                     "ids_crc32": pa.array(sums, pa.int64())}).to_batches()

    # One row for each file, so a single ordered window is small.
    earlier = F.coalesce(F.sum("n_tokens").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = files.withColumn("before", earlier).select("file", "path", "before")
    return placed.repartition("file").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents as token files and report each document's place as read back."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return read_documents(write_token_files(docs, tokenizer, run_folder(spark, "token-files")))
