"""Seeded, partition-independent sampling and the exact stratified split.

Which rows are chosen depends only on (seed, installment_id): each row gets
a 60-bit hash of the two, and a class keeps its rows with the smallest
hashes.  Ranking by hash within a class would put each class in one task,
so the rank is computed in two steps instead:

1. rows are bucketed by the top bits of their hash, enough buckets that
   each holds about 100,000 rows, so one class is spread over many tasks;
2. per-bucket counts -- a tiny table -- give each bucket's offset through a
   prefix sum, and a row's global rank is its bucket offset plus its rank
   inside the bucket (a window partitioned by class and bucket).

The same hash is available in DuckDB (``md5``), so splits can be reproduced
outside Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HASH_BITS = 60
BUCKET_BITS = 10
ROWS_PER_BUCKET = 100_000


def bucket_bits_for(largest_class: int) -> int:
    """Enough hash buckets that a bucket holds about ``ROWS_PER_BUCKET`` rows (16 to 2^20)."""
    import math

    return min(20, max(4, math.ceil(math.log2(max(1, largest_class) / ROWS_PER_BUCKET))))


def seeded_hash(key: F.Column, seed: int) -> F.Column:
    """A 60-bit non-negative hash of (seed, key): the first 15 hex digits of md5."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), key.cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def hash_rank(df: DataFrame, key: str, label: str, seed: int, bucket_bits: int = BUCKET_BITS) -> DataFrame:
    """Adds ``_h`` and ``_rank`` (1-based rank of ``_h`` within each label class)."""
    hashed = df.withColumn("_h", seeded_hash(F.col(key), seed)).withColumn(
        "_bucket", F.shiftright(F.col("_h"), HASH_BITS - bucket_bits)
    )
    counts = hashed.groupBy(label, "_bucket").agg(F.count(F.lit(1)).alias("_bucket_rows"))
    offsets = counts.withColumn(
        "_offset",
        F.sum("_bucket_rows").over(
            Window.partitionBy(label).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
        ),
    ).select(label, "_bucket", F.coalesce(F.col("_offset"), F.lit(0)).alias("_offset"))
    inner = Window.partitionBy(label, "_bucket").orderBy("_h", key)
    return (
        hashed.join(F.broadcast(offsets), [label, "_bucket"])
        .withColumn("_rank", F.col("_offset") + F.row_number().over(inner))
        .drop("_bucket", "_offset")
    )


def class_counts(df: DataFrame, label: str) -> dict:
    """Rows per class -- a handful of numbers brought to the driver."""
    return {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def sample_by_class(df: DataFrame, label: str = "fpd", key: str = "installment_id", sizes: dict | None = None,
                    seed: int = 42) -> DataFrame:
    """Seeded per-class sample without replacement.

    ``sizes`` maps class to rows to keep; by default every class keeps as many
    rows as the smallest class has (a balanced sample); with one class absent, none.
    """
    counts = class_counts(df, label)
    if sizes is None:
        smallest = min(counts.values()) if len(counts) > 1 else 0
        sizes = {c: smallest for c in counts}
    quota = F.create_map(*[x for c, n in sizes.items() for x in (F.lit(c), F.lit(int(n)))])
    ranked = hash_rank(df, key, label, seed, bucket_bits_for(max(counts.values(), default=0)))
    return ranked.filter(F.col("_rank") <= F.coalesce(F.element_at(quota, F.col(label)), F.lit(0))).select(*df.columns)


def split_sizes(counts: dict, test_size: float) -> dict:
    """Test rows per class: ceil(test_size * n) in total, shared in proportion to
    class sizes with remainders to the largest fractional parts."""
    import math

    n = sum(counts.values())
    total = math.ceil(round(test_size * n, 9))
    exact = {c: test_size * m for c, m in counts.items()}
    base = {c: math.floor(round(v, 9)) for c, v in exact.items()}
    left = total - sum(base.values())
    order = sorted(counts, key=lambda c: (-(exact[c] - base[c]), str(c)))
    for c in order[:max(left, 0)]:
        base[c] += 1
    return base


def stratified_split(df: DataFrame, label: str = "fpd", key: str = "installment_id", test_size: float = 0.2,
                     seed: int = 42) -> DataFrame:
    """``df`` with a ``split`` column, 'test' for an exact stratified share, else 'train'."""
    counts = class_counts(df, label)
    sizes = split_sizes(counts, test_size)
    quota = F.create_map(*[x for c, n in sizes.items() for x in (F.lit(c), F.lit(int(n)))])
    ranked = hash_rank(df, key, label, seed, bucket_bits_for(max(counts.values(), default=0)))
    return ranked.select(
        *df.columns,
        F.when(F.col("_rank") <= F.coalesce(F.element_at(quota, F.col(label)), F.lit(0)), F.lit("test"))
        .otherwise(F.lit("train")).alias("split"),
    )
