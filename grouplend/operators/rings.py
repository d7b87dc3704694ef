"""Circular guarantee rings: strongly connected components of the guarantee graph.

A directed edge runs from a guarantor to the borrower of each guaranteed
loan.  Members that can all reach each other form a ring.  Every member learns
two labels from its neighbours, until nothing changes: the smallest id that can
reach it, and the smallest id that it can reach.  Where both agree, the member
and that id reach each other, so they share a ring, which has that id as its
smallest.  Members of one ring always have equal labels; so the search goes on
among the other members, over the edges between equal labels.  Each time, at least
the ring of the smallest id left is found, and usually nearly all.

Labels are written to the shared folder after every few steps, so plans stay
short and a lost executor costs one round.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grouplend.plans.workspace import job_path
from grouplend.sources.tables import write_table

STEPS_PER_ROUND = 5


def guarantee_edges(guarantors: DataFrame, loans: DataFrame) -> DataFrame:
    """Distinct guarantor -> borrower edges of existing loans, self-guarantees removed."""
    borrowers = loans.select(F.col("id").alias("loan_account_id"), F.col("member_id").alias("dst"))
    return (
        guarantors.select("loan_account_id", F.col("guarantor_member_id").alias("src"))
        .join(borrowers, "loan_account_id", "inner")
        .filter(F.col("src") != F.col("dst"))
        .select("src", "dst")
        .distinct()
    )


def _stored(df: DataFrame) -> DataFrame:
    path = write_table(df, job_path(df.sparkSession, "rings", uuid.uuid4().hex))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _pass_on(links: DataFrame, labels: DataFrame) -> DataFrame:
    """Every member takes the smallest labels among its neighbours' and its own, to which it has links too."""
    own = F.col("member_id") == F.col("neighbour")
    return links.join(labels, "member_id").select(
        F.col("neighbour").alias("member_id"),
        F.when(F.col("forward"), F.col("reached_by")).alias("reached_by"),
        F.when(~F.col("forward"), F.col("reaches")).alias("reaches"),
        F.when(own, F.col("before")).alias("before"),
    ).groupBy("member_id").agg(*[F.min(c).alias(c) for c in ("reached_by", "reaches", "before")])


def _settled_labels(edges: DataFrame) -> DataFrame:
    """Per member of ``edges``, the smallest id that reaches it and the smallest that it reaches."""
    members = edges.select("src").union(edges.select("dst")).distinct()
    links = edges.select(F.col("src").alias("member_id"), F.col("dst").alias("neighbour"), F.lit(True).alias("forward")).union(
        edges.select("dst", "src", F.lit(False)))
    for forward in (True, False):
        links = links.union(members.select("src", "src", F.lit(forward)))
    links = _stored(links)
    labels = members.select(F.col("src").alias("member_id"), F.col("src").alias("reached_by"), F.col("src").alias("reaches"))
    changed = True
    while changed:
        labels = labels.withColumn("before", F.struct("reached_by", "reaches"))
        for _ in range(STEPS_PER_ROUND):
            labels = _pass_on(links, labels)
        labels = _stored(labels.select("member_id", "reached_by", "reaches",
                                       (F.struct("reached_by", "reaches") != F.col("before")).alias("moved")))
        changed = not labels.filter("moved").isEmpty()
        labels = labels.drop("moved")
    return labels


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """``(member_id, component)`` for all members on a cycle and some others, which stand alone;
    component = smallest member id."""
    spark = edges.sparkSession
    result = spark.createDataFrame([], "member_id bigint, component bigint")
    edges = _stored(edges)
    while not edges.isEmpty():
        labels = _settled_labels(edges)
        found = F.col("reached_by") == F.col("reaches")
        result = result.unionByName(labels.filter(found).select("member_id", F.col("reaches").alias("component")))
        left = labels.filter(~found)
        side = lambda end: left.select(F.col("member_id").alias(end), "reached_by", "reaches")
        edges = _stored(edges.join(side("src"), "src").join(side("dst"), ["dst", "reached_by", "reaches"]).select("src", "dst"))
    return result


def circular_guarantee_rings(guarantors: DataFrame, loans: DataFrame) -> DataFrame:
    """Members in a guarantee ring of two or more, with the ring's smallest id and size."""
    components = strongly_connected_components(guarantee_edges(guarantors, loans))
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("ring_size"))
    return (
        components.join(sizes, "component")
        .filter(F.col("ring_size") >= 2)
        .select("member_id", F.col("component").alias("ring_id"), "ring_size")
    )


# ---- equivalent SQL (DuckDB): mutual reachability by a recursive closure

CIRCULAR_GUARANTEE_RINGS_SQL = """WITH RECURSIVE edges AS (
  SELECT DISTINCT g.guarantor_member_id AS src, a.member_id AS dst
  FROM loan_guarantors g JOIN loan_accounts a ON a.id = g.loan_account_id
  WHERE g.guarantor_member_id <> a.member_id
),
reach(src, dst) AS (
  SELECT src, dst FROM edges
  UNION
  SELECT r.src, e.dst FROM reach r JOIN edges e ON e.src = r.dst
),
mutual AS (
  SELECT r.src AS member_id, r.dst AS other FROM reach r JOIN reach b ON b.src = r.dst AND b.dst = r.src
),
rings AS (
  SELECT member_id, least(member_id, min(other)) AS ring_id, count(DISTINCT other) AS others
  FROM mutual GROUP BY member_id
)
SELECT member_id, ring_id, CAST(others + CASE WHEN EXISTS (
         SELECT 1 FROM mutual m WHERE m.member_id = rings.member_id AND m.other = rings.member_id) THEN 0 ELSE 1 END
       AS BIGINT) AS ring_size
FROM rings"""
