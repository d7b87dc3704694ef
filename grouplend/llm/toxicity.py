"""Toxicity score from character n-grams weighted by naive Bayes.

A text's features are the n-grams of its lower-cased characters, hashed into
buckets.  Over labelled texts, each bucket's log-count ratio says how much more
often toxic texts hold it than others.  Buckets with a clear ratio become the
features of a logistic regression, each scaled by its ratio.

At most ``max_documents`` labelled texts are used for training, chosen by a
hash of their ids; this bounds what is broadcast and fitted.  Scoring is one
pass over all texts without a shuffle.  Null texts count as empty.  Where
labels of one class or of both are missing, every text scores the share of
toxic labels (0 without labels).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grouplend.llm.storage import run_folder, stored
from grouplend.llm.word_arrays import mix, text_batches

SLICES = 32
BLOCK_CHARACTERS = 1 << 18  # of text whose n-grams are in memory at once, however long a text is
BATCH_BYTES = 1 << 20
HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)  # odd, near 2**64 divided by the golden ratio


@dataclass(frozen=True)
class Settings:
    """``min_ratio``: least absolute log-count ratio of a feature; ``min_texts``: texts that must hold it.

    ``toxic_weight``: how much more a toxic text counts in the fit, as they are rare.
    """

    sizes: tuple[int, ...] = (6,)
    buckets: int = 1 << 20
    max_documents: int = 20_000
    min_texts: int = 5
    min_ratio: float = 1.0
    penalty: float = 0.001
    toxic_weight: float = 12.0


@dataclass(frozen=True)
class Model:
    """``weights`` holds a value for each bucket, 0 for those that are no features."""

    settings: Settings
    intercept: float
    weights: np.ndarray


def held_buckets(texts: list[bytes], settings: Settings, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (text number, bucket), each once, for the buckets where ``wanted`` is true."""
    # Blanks on both sides let n-grams show where a text's first and last words end.
    lowered = [t.decode("utf-8", "replace").lower() for t in texts]
    data = np.frombuffer("  ".join(["", *lowered, ""]).encode("utf-32-le"), dtype=np.uint32)
    room = np.array([len(t) + 2 for t in lowered])
    room[0] += 1
    room[-1] += 1
    text_at = np.repeat(np.arange(len(texts)), room)
    pairs = []
    for begin, size in product(range(0, len(data), BLOCK_CHARACTERS), settings.sizes):
        part = data[begin : begin + BLOCK_CHARACTERS + size - 1].astype(np.uint64)
        code = np.full(max(0, len(part) - size + 1), size, dtype=np.uint64)
        for i in range(size):
            code = code * HASH_FACTOR + part[i : i + len(code)]
        bucket = (mix(code) % np.uint64(settings.buckets)).astype(np.int64)
        at = np.flatnonzero(wanted[bucket])
        pairs.append(text_at[begin + at] * settings.buckets + bucket[at])
    held = np.sort(np.concatenate(pairs))
    held = held[np.diff(held, prepend=-1) > 0]
    return held // settings.buckets, held % settings.buckets


def _count_texts(batches: Iterator[pa.RecordBatch], settings: Settings) -> Iterator[pa.RecordBatch]:
    """For each class, how many texts hold each bucket, cut into slices of buckets."""
    counts = np.zeros((2, settings.buckets), dtype=np.int64)
    everything = np.ones(settings.buckets, dtype=bool)
    for batch, texts in text_batches(batches, limit=BATCH_BYTES):
        doc, bucket = held_buckets(texts, settings, everything)
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False)[doc]
        for label in (0, 1):
            counts[label] += np.bincount(bucket[toxic == label], minlength=settings.buckets)
    parts = np.split(counts, [i * settings.buckets // SLICES for i in range(1, SLICES)], axis=1)
    yield pa.record_batch([pa.array(range(SLICES), pa.int32()), pa.array([x.tobytes() for x in parts], pa.binary())],
                          ["slice", "counts"])


def fit(docs: DataFrame, labels: DataFrame, folder: str, settings: Settings = Settings()) -> Model:
    """Train on documents (doc_id, text) whose ``labels`` row (doc_id, toxic) is 0 or 1."""
    known = labels.filter("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(settings.max_documents)
    texts = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic"), f"{folder}/texts")
    n_toxic, n = texts.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    weights = np.zeros(settings.buckets)
    if n_toxic in (0, n):
        share = n_toxic / n if n else 0.0
        return Model(settings, 40.0 * (2 * share - 1), weights)

    def ratios(part: pd.DataFrame) -> pd.DataFrame:
        clean, toxic = sum(np.frombuffer(x, dtype=np.int64).reshape(2, -1) for x in part["counts"])
        ratio = np.log((toxic + 1) / (n_toxic + 2)) - np.log((clean + 1) / (n - n_toxic + 2))
        keep = np.flatnonzero((clean + toxic >= settings.min_texts) & (np.abs(ratio) >= settings.min_ratio))
        before = int(part["slice"].iloc[0]) * settings.buckets // SLICES
        return pd.DataFrame({"bucket": before + keep, "ratio": ratio[keep]})

    counts = texts.mapInArrow(lambda it: _count_texts(it, settings), "slice int, counts binary")
    features = counts.groupBy("slice").applyInPandas(ratios, "bucket long, ratio double").toPandas().sort_values("bucket")
    bucket, ratio = features["bucket"].to_numpy(), features["ratio"].to_numpy()
    if not len(bucket):
        return Model(settings, float(np.log(n_toxic / (n - n_toxic))), weights)
    wanted = np.zeros(settings.buckets, dtype=bool)
    wanted[bucket] = True

    def held(batches):
        for batch, raw in text_batches(batches, limit=BATCH_BYTES):
            doc, found = held_buckets(raw, settings, wanted)
            cuts = np.searchsorted(doc, np.arange(1, len(raw)))
            rows = [x.tolist() for x in np.split(np.searchsorted(bucket, found), cuts)]
            yield pa.record_batch([batch.column("toxic").cast(pa.float64()), pa.array(rows, pa.list_(pa.int32()))], ["label", "held"])

    vector = F.udf(lambda held: Vectors.sparse(len(ratio), held, [float(ratio[i]) for i in held]), VectorUDT())
    rows = texts.mapInArrow(held, "label double, held array<int>").select(
        "label", vector("held").alias("features"), F.when(F.col("label") == 1, settings.toxic_weight).otherwise(1.0).alias("weight"))
    rows = stored(rows, f"{folder}/features")
    fitted = LogisticRegression(regParam=settings.penalty, standardization=False, maxIter=100, weightCol="weight").fit(rows)
    weights[bucket] = fitted.coefficients.toArray() * ratio
    return Model(settings, float(fitted.intercept), weights)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id and ``score`` from 0 to 1 for every row."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        m = shared.value
        for batch, texts in text_batches(batches, limit=BATCH_BYTES):
            doc, bucket = held_buckets(texts, m.settings, m.weights != 0)
            total = m.intercept + np.bincount(doc, weights=m.weights[bucket], minlength=len(texts))
            yield pa.record_batch([batch.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(total, -40, 40))))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def toxicity_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids (by checksum) is held out from training."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    labels = spark.read.parquet(f"{source_dir}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit(docs, labels.filter(~held_out), run_folder(spark, "toxicity"))
    return score(docs, model).select("doc_id", held_out.alias("held_out"), "score",
                                     (F.col("score") >= 0.5).cast("int").alias("predicted"))
