"""Best-fit packing of documents into training sequences.

Every document is encoded and closed with an end token.  Documents longer than
a sequence are cut into full sequences, with the shorter piece first; no other
document is cut.  Pieces then go into sequences by vector best fit: from long
to short, each piece enters the open sequence that it fills best, by the
weighted norm of what would be left of three capacities (tokens, documents and
attention cost, the sum of squared lengths); none of them may be exceeded.

Only lengths are packed, a few bytes for each piece.  Pieces are dealt at
random into groups of about ``GROUP_PIECES``, packed side by side; a group
leaves about one sequence partly filled, so grouping costs next to nothing.

A null or empty text is a document of one end token.  Every input row is packed.
"""

from __future__ import annotations

import math
import os
import zlib
from array import array
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grouplend.llm.encoding import encode_text, rank_vocabulary
from grouplend.llm.storage import run_folder, stored
from grouplend.llm.word_arrays import text_batches

GROUP_PIECES = 20_000
END = 0
_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


@dataclass(frozen=True)
class Capacity:
    """What a sequence can hold; ``weights`` say how much each remainder counts (tokens, documents, attention cost)."""

    tokens: int = 2048
    documents: int = 2048
    attention: int = 2048 * 2048
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)


def token_pieces(docs: DataFrame, ranks: str, capacity: Capacity = Capacity()) -> DataFrame:
    """Pieces of every document: place and length in its ids, and their checksum."""
    most = min(capacity.tokens, math.isqrt(capacity.attention))

    def cut(batches):
        vocabulary = rank_vocabulary(ranks)
        for batch, texts in text_batches(batches):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts):
                ids = encode_text(vocabulary, text.decode("utf-8", "replace"))
                n = len(ids)
                own = np.array(array("I", [*ids, END]), dtype="<u4")
                bounds = [0, *range((n + 1) % most or most, n + 2, most)]
                rows += [(doc_id, k, a, b - a, zlib.crc32(own[a:b])) for k, (a, b) in enumerate(zip(bounds, bounds[1:]))]
            names = [f.split()[0] for f in _PIECES.split(", ")]
            yield pa.record_batch([pa.array(c, pa.int32() if name == "piece" else pa.int64()) for name, c in zip(names, zip(*rows))], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, _PIECES)


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, for lengths sorted from long to short."""
    limits = np.array([capacity.tokens, capacity.documents, capacity.attention], dtype=np.float64)
    weights = np.array(capacity.weights) / limits**2
    left = np.empty((3, len(lengths)))  # of the open sequences
    number = np.empty(len(lengths), dtype=np.int64)
    sequence, offset = np.empty(len(lengths), dtype=np.int64), np.empty(len(lengths), dtype=np.int64)
    opened = used = 0
    shortest = lengths[-1] if len(lengths) else 0
    for i, n in enumerate(lengths):
        need = np.array([n, 1, n * n], dtype=np.float64)
        after = left[:, :used] - need[:, None]
        norm = np.where((after >= 0).all(axis=0), weights @ (after * after), np.inf)
        best = int(norm.argmin()) if used else -1
        if best < 0 or norm[best] == np.inf:
            best, used = used, used + 1
            left[:, best], number[best] = limits, opened
            opened += 1
        sequence[i], offset[i] = number[best], capacity.tokens - left[0, best]
        left[:, best] -= need
        if left[0, best] < shortest or left[1, best] < 1 or left[2, best] < shortest * shortest:  # full: the last open one takes its place
            used -= 1
            left[:, best], number[best] = left[:, used], number[used]
    return sequence, offset


def pack(pieces: DataFrame, n_pieces: int, capacity: Capacity = Capacity()) -> DataFrame:
    """``pieces`` (any columns, with doc_id, piece and length) with ``sequence_id`` and ``offset``."""
    groups = max(1, round(n_pieces / GROUP_PIECES))

    def fill(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True], ignore_index=True)
        sequence, offset = best_fit(part["length"].to_numpy(), capacity)
        return part.assign(sequence_id=sequence + part["group"] * 2**32, offset=offset).drop(columns="group")

    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    schema = ", ".join(f"`{n}` {t}" for n, t in pieces.dtypes) + ", sequence_id long, offset long"
    return dealt.groupBy("group").applyInPandas(fill, schema)


def pack_documents(docs: DataFrame, ranks: str, folder: str, capacity: Capacity = Capacity()) -> DataFrame:
    """Encode, cut and pack all documents."""
    pieces = stored(token_pieces(docs, ranks, capacity), f"{folder}/pieces")
    return pack(pieces, pieces.count(), capacity)


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), run_folder(spark, "packing"))
