"""Exact stratified split and class sampling; choices depend only on seed and key."""

from pyspark.sql import functions as F

from grouplend.operators.sampling import sample_by_class, split_sizes, stratified_split


def frame(spark, negatives, positives):
    return spark.range(negatives + positives).select(
        (F.col("id") * 7 + 3).alias("installment_id"),
        F.when(F.col("id") < positives, 1).otherwise(0).alias("fpd"),
    )


def test_split_sizes_golden():
    assert split_sizes({0: 3200, 1: 800}, 0.2) == {0: 640, 1: 160}
    sizes = split_sizes({0: 7, 1: 3}, 0.25)  # ceil(2.5) = 3; fractions 0.75 and 0.75, tie to lower label
    assert sum(sizes.values()) == 3


def test_stratified_split_exact_counts(spark):
    out = stratified_split(frame(spark, 3200, 800))
    counts = {(r["split"], r["fpd"]): r["count"] for r in out.groupBy("split", "fpd").count().collect()}
    assert counts == {("train", 0): 2560, ("train", 1): 640, ("test", 0): 640, ("test", 1): 160}


def test_split_is_partition_independent(spark):
    df = frame(spark, 900, 100)
    a = {r["installment_id"] for r in stratified_split(df).filter("split = 'test'").collect()}
    b = {r["installment_id"] for r in stratified_split(df.repartition(13)).filter("split = 'test'").collect()}
    c = {r["installment_id"] for r in stratified_split(df, seed=7).filter("split = 'test'").collect()}
    assert a == b and a != c and len(a) == 200


def test_sample_by_class_balances(spark):
    out = sample_by_class(frame(spark, 500, 60))
    counts = {r["fpd"]: r["count"] for r in out.groupBy("fpd").count().collect()}
    assert counts == {0: 60, 1: 60}
    assert out.select("installment_id").distinct().count() == 120
