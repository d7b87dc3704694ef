"""Risk in the network of guarantees: tightly linked groups, and default risk passed on.

Both searches repeat one join over the guarantee edges until the values of the members
settle.  Values are written to the shared folder after every few steps, so plans stay short
and a lost executor costs one round.  A member who guarantees very many loans
is folded before the shuffle, as only sums and counts leave a task.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grouplend.operators.rings import guarantee_edges, strongly_connected_components
from grouplend.plans.workspace import job_path
from grouplend.sources.tables import write_table

CORE_STEPS, RISK_STEPS = 3, 8  # between two writes
MOST_ERROR = 1e-6  # of a risk score


def _stored(df: DataFrame) -> DataFrame:
    path = write_table(df, job_path(df.sparkSession, "guarantees", uuid.uuid4().hex))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def core_numbers(links: DataFrame) -> DataFrame:
    """member_id and core_number: the largest k for which the member has k links among members with k such links.

    ``links`` (a, b) holds every link in both directions.  A member's number starts as its count
    of links.  It falls to the largest h of which it has h neighbours at h or above, until no number falls.
    """
    cores, before = _stored(links.groupBy(F.col("a").alias("member_id")).agg(F.count("*").cast("int").alias("core_number"))), None
    downwards = Window.partitionBy("a").orderBy(F.desc("core_number"))  # one row for each different number
    while (now := cores.agg(F.sum("core_number")).first()[0]) != before:
        for _ in range(CORE_STEPS):
            near = links.join(cores.withColumnRenamed("member_id", "b"), "b").groupBy("a", "core_number").agg(F.count("*").alias("n"))
            reached = near.select("a", F.least("core_number", F.sum("n").over(downwards)).alias("h"))
            cores = reached.groupBy(F.col("a").alias("member_id")).agg(F.max("h").cast("int").alias("core_number"))
        cores, before = _stored(cores), now
    return cores


def guarantee_cores(guarantors: DataFrame, loans: DataFrame, min_links: int = 4) -> DataFrame:
    """Members who each share guarantees with at least ``min_links`` others of the same set, and their clusters in it."""
    edges = guarantee_edges(guarantors, loans)
    links = _stored(edges.select(F.col("src").alias("a"), F.col("dst").alias("b")).union(edges.select("dst", "src")).distinct())
    core = _stored(core_numbers(links).filter(F.col("core_number") >= min_links))
    inside = _stored(links.join(core.select(F.col("member_id").alias("a")), "a", "left_semi").join(core.select(F.col("member_id").alias("b")), "b", "left_semi"))
    counts = inside.groupBy(F.col("a").alias("member_id")).agg(F.count("*").alias("links"))
    clusters = _stored(strongly_connected_components(inside.select(F.col("a").alias("src"), F.col("b").alias("dst"))))
    sizes = clusters.groupBy("component").agg(F.count("*").alias("cluster_size"))
    return core.join(counts, "member_id").join(clusters.join(sizes, "component"), "member_id").select(
        "member_id", "core_number", "links", F.col("component").alias("cluster_id"), "cluster_size")


def guarantee_risk_spread(guarantors: DataFrame, loans: DataFrame, labelled_loans: DataFrame, pass_on: float = 0.85) -> DataFrame:
    """Default risk of each member in the network: their own, and a share of that of everyone they stand behind.

    ``labelled_loans`` has member_id and fpd.  A borrower's risk is split equally among their guarantors, so
    one step passes on at most ``pass_on`` of the last step's sum.  What all further steps could
    still add is therefore known; the search ends once that is below ``MOST_ERROR``.
    """
    edges = guarantee_edges(guarantors, loans)
    shares = edges.groupBy("dst").agg((F.lit(pass_on) / F.count("*")).alias("share"))
    members = edges.select(F.col("src").alias("member_id")).union(edges.select("dst")).distinct()
    # Members have a link without a share to themselves, which carries over the score so far.
    links = _stored(edges.join(shares, "dst").select("dst", "src", "share").union(members.select("member_id", "member_id", F.lit(None))))
    own = labelled_loans.filter("member_id is not null").groupBy("member_id").agg(F.avg("fpd").alias("own_risk"))
    own = _stored(members.join(own, "member_id", "left").select("member_id", F.coalesce("own_risk", F.lit(0.0)).alias("own_risk")))

    scores = own.select("member_id", F.col("own_risk").alias("risk_score"), F.col("own_risk").alias("new"))
    passed = F.col("share") * F.col("new")
    while (scores.agg(F.sum("new")).first()[0] or 0.0) * pass_on / (1 - pass_on) > MOST_ERROR:
        for _ in range(RISK_STEPS):
            scores = links.join(scores.withColumnRenamed("member_id", "dst"), "dst").groupBy(F.col("src").alias("member_id")).agg(
                F.sum(F.coalesce(passed, "risk_score")).alias("risk_score"), F.sum(F.coalesce(passed, F.lit(0.0))).alias("new"))
        scores = _stored(scores)
    return own.join(scores, "member_id").select("member_id", "own_risk", "risk_score")
