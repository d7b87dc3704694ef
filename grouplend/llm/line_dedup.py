"""Removal of lines that many documents share, reversible and incremental.

The index is exact: ``postings`` says which documents hold which long line (by
a 128-bit digest of the trimmed, lower-cased line), and ``references`` counts
them.  Lines with enough references lose all their places except in the
document with the largest id.  Adding or deleting documents changes the
postings, and the counts follow, so a line comes back once too few others
hold it.

In front of the exact tables stand cuckoo filters of the frequent lines, one for
each shard of hashes.  They follow additions and deletions too, and sort out
nearly all lines before the join with the exact table.  Small filters are
broadcast.  Larger ones go to the postings of their own shard, which are dealt
by document into parts of bounded size, so that a very common line spreads over
many tasks.  The result is the same.

Null texts count as one empty line.  Rows with a null doc_id keep their lines
and don't count as holders; rows with the same doc_id count as one document and lose the same lines.
"""

from __future__ import annotations

import uuid

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grouplend.llm.cuckoo import CuckooFilter
from grouplend.llm.storage import run_folder, stored

MIN_LENGTH = 40  # of a trimmed line, in characters
MIN_DOCUMENTS = 5
SHARDS = 64  # at least; more where there are many frequent lines
SHARD_LINES = 500_000  # frequent lines for each filter
MOST_BROADCAST = 32 << 20  # bytes of all filters together
PART_ROWS = 2_000_000  # postings that are tested in one task when filters are not broadcast
_FILTERS = "shard int, filter binary"
_POSTINGS = "doc_id long, key binary"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _lines(text: str | Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _key(line: Column) -> Column:
    """Digest of a long line, null for a short one."""
    trimmed = F.btrim(line, F.lit(" \t\n\x0b\f\r"))
    return F.when(F.char_length(trimmed) >= MIN_LENGTH, F.unhex(F.md5(F.translate(trimmed, _UPPER, _LOWER))))


def postings(docs: DataFrame) -> DataFrame:
    """doc_id and key of every long line, once for each document."""
    keys = F.array_distinct(F.filter(F.transform(_lines(F.col("text")), _key), lambda k: k.isNotNull()))
    return docs.filter("doc_id is not null").select(F.col("doc_id").cast("long"), F.explode(keys).alias("key"))


def add_documents(index: DataFrame, docs: DataFrame) -> DataFrame:
    """Postings after new documents came in; ids that the index knows already are replaced."""
    return delete_documents(index, docs).unionByName(postings(docs))


def delete_documents(index: DataFrame, docs: DataFrame) -> DataFrame:
    """Postings without the documents named by ``docs.doc_id``."""
    return index.join(docs.select(F.col("doc_id").cast("long")).distinct(), "doc_id", "left_anti")


def references(index: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Frequent lines: key, number of documents that hold it, and the one that keeps it."""
    counted = index.groupBy("key").agg(F.count_distinct("doc_id").alias("n_docs"), F.max("doc_id").alias("last_doc"))
    return counted.filter(F.col("n_docs") >= min_documents)


def _hash(key: str = "key") -> Column:
    return F.xxhash64(key)


def _shard(shards: int) -> Column:
    return F.pmod(_hash(), F.lit(shards)).cast("int")


def build_filters(frequent: DataFrame, shards: int = SHARDS) -> DataFrame:
    """One filter of the frequent lines for each shard."""
    return update_filters(frequent.sparkSession.createDataFrame([], _FILTERS), frequent, frequent.limit(0), frequent, shards)


def update_filters(filters: DataFrame, added: DataFrame, dropped: DataFrame, frequent: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Filters after some lines became frequent and others ceased to be; ``frequent`` is the state after both.

    ``shards`` is the number that the filters were built with.

    Only shards with changes are touched; one that overflows is built anew from ``frequent``.
    """
    shard = _shard(shards).alias("shard")
    changes = added.select(shard, _hash().alias("hash"), F.lit(1).alias("change")).unionByName(
        dropped.select(shard, _hash().alias("hash"), F.lit(-1).alias("change"))).unionByName(
        frequent.select(shard, _hash().alias("hash"), F.lit(0).alias("change")))

    def change(old: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        number = int((old if len(old) else rows)["shard"].iloc[0])
        hashes = {c: rows.loc[rows["change"] == c, "hash"].to_numpy() for c in (1, -1, 0)}
        now = CuckooFilter(table=old["filter"].iloc[0]) if len(old) else CuckooFilter(len(hashes[1]))
        now.discard(hashes[-1])
        size = len(hashes[0])
        fits = now.add(hashes[1])
        while not fits:
            size = 2 * size + 16
            now = CuckooFilter(size)
            fits = now.add(hashes[0])
        return pd.DataFrame({"shard": [number], "filter": [bytes(now)]})

    return filters.groupBy("shard").cogroup(changes.groupBy("shard")).applyInPandas(change, _FILTERS)


def _maybe_frequent(index: DataFrame, filters: DataFrame, shards: int, most_broadcast: int, part_rows: int) -> DataFrame:
    """Postings that the filters can't rule out."""
    hashed = index.select("doc_id", "key", _hash().alias("hash"), _shard(shards).alias("shard"))
    size = filters.agg(F.coalesce(F.sum(F.octet_length("filter")), F.lit(0))).first()[0]
    if size > most_broadcast:
        return _tested_by_shard(hashed, filters, part_rows)
    shared = index.sparkSession.sparkContext.broadcast({r["shard"]: bytes(r["filter"]) for r in filters.collect()})

    def test(batches):
        tables = {s: CuckooFilter(table=f) for s, f in shared.value.items()}
        for batch in batches:
            hashes, shard = batch.column("hash").to_numpy(), batch.column("shard").to_numpy()
            keep = np.zeros(len(hashes), dtype=bool)
            for s in np.unique(shard):
                if s in tables:
                    own = np.flatnonzero(shard == s)
                    keep[own] = tables[s].holds(hashes[own])
            yield batch.select(["doc_id", "key"]).filter(pa.array(keep))

    return hashed.mapInArrow(test, _POSTINGS)


def _tested_by_shard(hashed: DataFrame, filters: DataFrame, part_rows: int) -> DataFrame:
    """Postings that pass the filter of their shard, with each shard in parts of about ``part_rows``."""
    parts = hashed.groupBy("shard").agg(F.ceil(F.count("*") / part_rows).alias("parts"))
    copies = filters.join(parts, "shard").select("shard", F.explode(F.expr("sequence(0L, parts - 1)")).alias("part"), "filter")
    dealt = hashed.join(F.broadcast(parts), "shard").withColumn("part", F.pmod(F.xxhash64("doc_id"), "parts")).drop("parts")

    def test(rows: pa.Table, own: pa.Table) -> pa.Table:
        found = rows.select(["doc_id", "key"])
        if not len(own) or not len(rows):
            return found.slice(0, 0)
        return found.filter(pa.array(CuckooFilter(table=own["filter"][0].as_py()).holds(rows["hash"].to_numpy())))

    return dealt.groupBy("shard", "part").cogroup(copies.groupBy("shard", "part")).applyInArrow(test, _POSTINGS)


def drop_lines(docs: DataFrame, index: DataFrame, frequent: DataFrame, filters: DataFrame, shards: int = SHARDS,
               most_broadcast: int = MOST_BROADCAST, part_rows: int = PART_ROWS) -> DataFrame:
    """The documents, all columns unchanged but ``text``, with ``n_lines`` (before) and ``n_dropped``, which replace columns of these names."""
    own_name = uuid.uuid4().hex  # helper columns that no column of the documents can clash with
    lost_from, keys, lines, kept = (f"{name}_{own_name}" for name in ("lost_from", "keys", "lines", "kept"))
    lost = _maybe_frequent(index, filters, shards, most_broadcast, part_rows).join(frequent, "key").filter("doc_id <> last_doc")
    lost = lost.groupBy(F.col("doc_id").alias(lost_from)).agg(F.collect_set("key").alias(keys))
    held = lambda line: F.coalesce(F.array_contains(F.col(keys), _key(line)), F.lit(False))
    joined = docs.join(lost, F.col("doc_id").cast("long") == F.col(lost_from), "left").withColumn(lines, _lines(F.col("text")))
    joined = joined.withColumn(kept, F.when(F.col(keys).isNull(), F.col(lines)).otherwise(F.filter(lines, lambda x: ~held(x))))
    text = F.when(F.col(keys).isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    own = [F.col(f"`{c}`") if c != "text" else text.alias("text") for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return joined.select(*own, F.size(lines).cast("long").alias("n_lines"), (F.size(lines) - F.size(kept)).cast("long").alias("n_dropped"))


def dedup_lines(docs: DataFrame, folder: str) -> DataFrame:
    """Index all documents at once and drop their shared lines."""
    index = stored(postings(docs), f"{folder}/postings")
    frequent = stored(references(index), f"{folder}/references")
    shards = max(SHARDS, frequent.count() // SHARD_LINES)
    return drop_lines(docs, index, frequent, stored(build_filters(frequent, shards), f"{folder}/filters"), shards)


def line_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many lines each document has and loses, and a digest of what stays."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return dedup_lines(docs, run_folder(spark, "lines")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
