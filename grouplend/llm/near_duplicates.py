"""Groups of near-duplicate texts by MinHash and sequential Bayesian verification.

Two texts are linked when their sets of five-word shingles have a similarity
(intersection over union) of at least ``similarity_percent``.  Steps:

1. One pass gives each text a digest of its shingle set and the hashes of
   ``bands`` bands of ``rows`` MinHash values.  Texts with equal sets form one
   class, so copies are handled once, however many there are.
2. Classes that share a band hash are candidates.  Buckets with the same
   members count once; large buckets are cut into blocks, and each pair of
   blocks is one unit of work, so no task holds a whole bucket.
3. Within a unit, signatures are compared a few values at a time.  A pair is
   given up as soon as the posterior probability that it is similar enough falls
   below ``miss_probability``; the others are checked on their full sets.  Pairs
   already connected are skipped, so links come out as a forest, not as all pairs.
4. Links are merged into components.

A pair at the limit shares no band with a probability of 4e-7, less above it.
Shingles are held as 64-bit hashes.  Texts with fewer than five words count as
one shingle; texts without words have none and are linked with nothing.  Rows
with a null doc_id take no part in links.  Rows with the same doc_id are one
document whose texts may all be linked.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grouplend.llm.storage import run_folder, stored
from grouplend.llm.word_arrays import find_words, mix, span_hashes, text_batches, windows


@dataclass(frozen=True)
class Settings:
    shingle_words: int = 5
    similarity_percent: int = 85
    rows: int = 5
    bands: int = 26
    miss_probability: float = 1e-6
    block: int = 512


def _shingles(texts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of all texts, and where each text's begin (and the last ends)."""
    words = find_words(texts, lower=True)
    starts, ends = windows(words, size, whole_if_short=True)
    return span_hashes(words.hashes(), starts, ends), np.searchsorted(words.doc[starts], np.arange(len(texts) + 1))


def signatures(shingles: np.ndarray, first: np.ndarray, settings: Settings) -> np.ndarray:
    """MinHash values of the texts that have shingles."""
    factors = np.random.default_rng(7).integers(0, 1 << 31, size=settings.rows * settings.bands, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    begins = first[:-1][np.diff(first) > 0]
    out = np.empty((len(begins), len(factors)), dtype=np.uint32)
    if len(begins):
        low, product = shingles.astype(np.uint32), np.empty(len(shingles), dtype=np.uint32)
        for i, factor in enumerate(factors):
            out[:, i] = np.minimum.reduceat(np.multiply(low, factor, out=product), begins)
    return out


def sketch(docs: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """doc_id, n_shingles (distinct), a digest of the set in two parts, and its band hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_batches(batches):
            shingles, first = _shingles(texts, settings.shingle_words)
            size, digest = np.zeros(len(texts), dtype=np.int64), np.zeros((2, len(texts)), dtype=np.uint64)
            for i, (a, b) in enumerate(zip(first[:-1], first[1:])):
                own = np.unique(shingles[a:b])
                size[i] = len(own)
                digest[:, i] = own.sum(dtype=np.uint64), mix(own).sum(dtype=np.uint64)
            values = signatures(shingles, first, settings)
            begins = np.arange(0, values.size, settings.rows)
            hashes = span_hashes(values.ravel().astype(np.uint64), begins, begins + settings.rows).reshape(-1, settings.bands)
            hashes = mix(hashes + np.arange(settings.bands, dtype=np.uint64))
            ends = np.cumsum([0, *(settings.bands * (size > 0))]).astype(np.int32)
            yield pa.record_batch([batch.column("doc_id"), pa.array(size), *map(pa.array, digest.view(np.int64)),
                                   pa.ListArray.from_arrays(pa.array(ends), pa.array(hashes.ravel().view(np.int64)))],
                                  ["doc_id", "n_shingles", "set_a", "set_b", "bands"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>")


def least_matches(compared: int, similarity: float, miss_probability: float) -> int:
    """Fewest equal values among ``compared`` at which a pair stays in play.

    With a uniform prior, the posterior probability of a similarity of at least
    t after m matches among n is that of at most m successes in n + 1 trials.
    """
    total = 0.0
    for m in range(compared + 1):
        total += comb(compared + 1, m) * similarity**m * (1 - similarity) ** (compared + 1 - m)
        if total >= miss_probability:
            return m
    return compared


def _links(members: list[tuple], settings: Settings, steps: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """A forest of confirmed links within one unit; members are (side, id, sorted shingles, signature)."""
    side = np.array([m[0] for m in members])
    ids, sets = [m[1] for m in members], [np.frombuffer(m[2], dtype=np.uint64) for m in members]
    values = np.stack([np.frombuffer(m[3], dtype=np.uint32) for m in members])
    size, group = np.array([len(s) for s in sets]), np.arange(len(members))
    across = side.min() != side.max()
    for i in range(len(members) - 1):
        near = 100 * np.minimum(size, size[i]) >= settings.similarity_percent * np.maximum(size, size[i])
        near[: i + 1] = False
        others = np.flatnonzero(near & (group != group[i]) & ((side != side[i]) | (not across)))
        matches, done = np.zeros(len(others), dtype=np.int64), 0
        for compared, least in steps:
            matches += (values[others, done:compared] == values[i, done:compared]).sum(axis=1)
            keep, done = matches >= least, compared
            others, matches = others[keep], matches[keep]
        for j in others[np.argsort(-matches, kind="stable")].tolist():
            if group[i] == group[j]:
                continue
            at = np.minimum(np.searchsorted(sets[i], sets[j]), size[i] - 1)
            shared = int((sets[i][at] == sets[j]).sum())
            if 100 * shared >= settings.similarity_percent * (size[i] + size[j] - shared):
                group[group == group[j]] = group[i]
                yield ids[i], ids[j]


def find_links(docs: DataFrame, classes: DataFrame, folder: str, settings: Settings) -> DataFrame:
    """Confirmed links (a, b) between classes (``id``: one of its documents, and ``bands``)."""
    members = classes.select("id", F.explode("bands").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.count("*").alias("n"), F.bit_xor(F.xxhash64("id")).alias("x"), F.bit_xor(F.xxhash64("id", F.lit(1))).alias("y"))
    buckets = buckets.filter("n > 1").groupBy("n", "x", "y").agg(F.min("bucket").alias("bucket"))
    blocks = F.ceil(F.col("n") / settings.block).cast("int")
    units = stored(
        members.join(buckets.select("bucket", "n"), "bucket")
        .withColumn("side", F.pmod(F.xxhash64("id", F.lit(2)), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select("id", "bucket", "side", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high")),
        f"{folder}/units")

    def full_sets(batches):
        for batch, texts in text_batches(batches):
            shingles, first = _shingles(texts, settings.shingle_words)
            values = iter(signatures(shingles, first, settings))
            rows = [(np.unique(shingles[a:b]).tobytes(), next(values).tobytes() if b > a else b"") for a, b in zip(first[:-1], first[1:])]
            shingle_sets, signature = zip(*rows)
            yield pa.record_batch([batch.column("id"), pa.array(shingle_sets, pa.binary()), pa.array(signature, pa.binary())],
                                  ["id", "shingles", "signature"])

    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(
        units.select("id").distinct().hint("merge"), "id")  # one plan at every size
    sets = texts.mapInArrow(full_sets, "id long, shingles binary, signature binary")
    total = settings.rows * settings.bands
    steps = [(n, least_matches(n, settings.similarity_percent / 100, settings.miss_probability))
             for n in [*range(settings.bands, total, settings.bands), total]]

    def verify(batches):
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for _, unit in groupby(rows, key=lambda r: r[:3]):
            found = list(_links([r[3:] for r in unit], settings, steps))
            if found:
                yield pa.record_batch([pa.array(x, pa.int64()) for x in zip(*found)], ["a", "b"])

    key = ["bucket", "low", "high"]
    work = units.join(sets, "id").select(*key, "side", "id", "shingles", "signature")
    return work.repartition(*key).sortWithinPartitions(*key).mapInArrow(verify, "a long, b long")


def components(links: DataFrame, folder: str) -> DataFrame:
    """id and component (its smallest id) of every linked id.

    Alternates two steps until nothing changes: each id ties its larger
    neighbours, then its smaller ones, to the smallest one that it knows.
    """

    def state(df):
        return df.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()

    edges = stored(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), f"{folder}/links-0")
    step, before = 0, state(edges)
    while before[0]:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select("b", "m").union(least.select("a", "m")).toDF("a", "b").filter("a <> b").distinct()
        step += 1
        edges = stored(small, f"{folder}/links-{step}")
        after = state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))


def near_duplicates(docs: DataFrame, folder: str, settings: Settings = Settings()) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id reachable over links) of every row."""
    sketches = stored(sketch(docs, settings), f"{folder}/sketches")
    key = ["set_a", "set_b", "n_shingles"]
    classes = stored(sketches.filter("n_shingles > 0 and doc_id is not null").groupBy(*key).agg(
        F.min("doc_id").alias("id"), F.first("bands").alias("bands")), f"{folder}/classes")
    links = find_links(docs, classes, folder, settings)
    merged = components(links, folder)
    found = classes.select(*key, "id").join(merged, "id", "left").select(*key, F.coalesce("component", "id").alias("component"))
    return sketches.drop("bands").join(found, key, "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))


def near_duplicate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The near-duplicate group of each document and whether it is the one to keep."""
    groups = near_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"), run_folder(spark, "near-duplicates"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))
