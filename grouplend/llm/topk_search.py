"""Exact top-k vector search by histogram selection.

Vectors become integers, packed into blocks.  Every query block meets every
block of vectors, so all scores are computed, but never kept: each pass counts
them in a histogram for each query, the histograms are added up over all
blocks, and the bin that holds the k-th best score becomes the range of the
next pass.  When that range is one score wide, a last pass keeps the better
scores and as many ties (smallest id first) as are needed.

A block only sends the bins down to its own k-th best score, which the global
k-th best can never be below; so a pass moves at most k counts for each query
and block.  Vectors that are null, hold null or non-finite components, or have
no id take no part; vectors of different lengths are never compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grouplend.llm.storage import run_folder, stored

BLOCK_ROWS = 4096
QUERY_ROWS = 512
BINS = 1024
EXACT = float(1 << 53)
MOST = 1 << 61
BELOW = -(1 << 62)  # less than any score


def _pack(frames: Iterator[pd.DataFrame], rows: int) -> Iterator[pd.DataFrame]:
    """Blocks of at most ``rows`` vectors of one length: their ids, values and largest squared norm."""
    waiting: dict[int, list] = {}

    def block(size: int, part: list) -> pd.DataFrame:
        part.sort(key=lambda x: x[0])
        ids, values = np.array([x for x, _ in part], dtype=np.int64), np.array([v for _, v in part], dtype=np.float64)
        bound = float((values**2).sum(axis=1).max())
        small = np.int16 if np.abs(values).max(initial=0) < 32768 else np.float64
        return pd.DataFrame({"size": [size], "ids": [ids.tobytes()], "data": [values.astype(small).tobytes()],
                             "small": [small is np.int16], "bound": [bound]})

    for frame in frames:
        for vec_id, vector in zip(frame["vec_id"], frame["vector"]):
            part = waiting.setdefault(len(vector), [])
            part.append((vec_id, vector))
            if len(part) == rows:
                yield block(len(vector), waiting.pop(len(vector)))
    for size, part in waiting.items():
        yield block(size, part)


_BLOCK = "size int, ids binary, data binary, small boolean, bound double"
_RANGES = "part string, width long, low binary, need binary"


def _matrix(size: int, rows: int, data: bytes, small: bool) -> np.ndarray:
    return np.frombuffer(data, dtype=np.int16 if small else np.float64).astype(np.float64).reshape(rows, size)


def _scores(row) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, vector ids and all inner products; a query's own rows score ``BELOW``."""
    query_ids, ids = np.frombuffer(row.query_ids, dtype=np.int64), np.frombuffer(row.ids, dtype=np.int64)
    a, b = _matrix(row.size, len(query_ids), row.query_data, row.query_small), _matrix(row.size, len(ids), row.data, row.small)
    if row.query_bound * row.bound < EXACT**2:  # then no partial sum leaves the range of exact doubles
        scores = (a @ b.T).astype(np.int64)
    else:
        whole = [np.array([[int(x) for x in r] for r in m], dtype=object) for m in (a, b)]
        scores = np.clip(whole[0] @ whole[1].T, -MOST, MOST).astype(np.int64)
    scores[query_ids[:, None] == ids[None, :]] = BELOW
    return query_ids, ids, scores


def top_k(vectors: DataFrame, queries: DataFrame, k: int, folder: str) -> DataFrame:
    """For each query its ``k`` best vectors by inner product: query_id, rank, vec_id, score.

    Both inputs hold ``vec_id`` and ``vector`` (array of whole numbers).  Rows
    with the query's own id are left out; a repeated query id is asked once.
    Ties go to the smaller vec_id.  Scores beyond 2**61 count as 2**61.
    """
    clean = lambda df: df.filter("vec_id is not null and vector is not null and forall(vector, x -> x is not null "
                                 "and not isnan(x) and abs(x) < double('Infinity'))").select("vec_id", "vector")
    blocks = stored(clean(vectors).mapInPandas(lambda it: _pack(it, BLOCK_ROWS), _BLOCK), f"{folder}/blocks")
    once = clean(queries).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    asked = stored(
        once.mapInPandas(lambda it: _pack(it, QUERY_ROWS), _BLOCK).select(
            F.expr("uuid()").alias("part"), "size", *[F.col(c).alias(f"query_{c}") for c in ("ids", "data", "small", "bound")]),
        f"{folder}/queries")
    longest = blocks.groupBy("size").agg(F.max("bound").alias("longest"))
    ranges = asked.join(longest, "size").mapInPandas(lambda it: _first_ranges(it, k), _RANGES)
    ranges, step = stored(ranges, f"{folder}/ranges-0"), 0
    pairs = asked.join(blocks, "size")
    while ranges.filter("width > 0").head(1):
        counts = pairs.join(ranges.filter("width > 0"), "part").mapInPandas(
            lambda it: _histogram(it, k), "part string, query int, bin int, n long")
        totals = counts.groupBy("part", "query", "bin").agg(F.sum("n").alias("n"))
        step += 1
        ranges = stored(ranges.groupBy("part").cogroup(totals.groupBy("part")).applyInPandas(_narrowed, _RANGES),
                        f"{folder}/ranges-{step}")
    best = pairs.join(ranges, "part").mapInPandas(_select, "query_id long, vec_id long, score long")
    order = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", order).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _first_ranges(frames: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    """No score exceeds the product of the norms, so the first bins cover that range."""
    for frame in frames:
        rows = []
        for r in frame.itertuples():
            n, reach, width = len(r.query_ids) // 8, min(int((r.query_bound * r.longest) ** 0.5) + 2, MOST), 1
            while width * BINS < 2 * reach + 1:
                width *= BINS
            rows.append((r.part, width, np.full(n, -reach).tobytes(), np.full(n, k).tobytes()))
        yield pd.DataFrame(rows, columns=["part", "width", "low", "need"])


def _histogram(frames: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    """How many scores of each query fall into each bin of its range, as far down as a block's k best reach."""
    for frame in frames:
        for r in frame.itertuples():
            _, _, scores = _scores(r)
            low = np.frombuffer(r.low, dtype=np.int64)
            bins = np.clip((scores - low[:, None]) // r.width, -1, BINS)
            if (rest := bins.shape[1] - k) > 0:
                bins[bins < np.partition(bins, rest, axis=1)[:, rest, None]] = -1
            query, column = np.nonzero((bins >= 0) & (bins < BINS))
            code, n = np.unique(query * BINS + bins[query, column], return_counts=True)
            yield pd.DataFrame({"part": r.part, "query": code // BINS, "bin": code % BINS, "n": n})


def _narrowed(ranges: pd.DataFrame, totals: pd.DataFrame) -> pd.DataFrame:
    """Each query's range becomes the bin that holds its k-th best score; ``need`` is how many that bin must give."""
    part, width = ranges["part"].iloc[0], int(ranges["width"].iloc[0])
    if width == 0:
        return ranges
    low, need = (np.frombuffer(ranges[c].iloc[0], dtype=np.int64).copy() for c in ("low", "need"))
    counts = np.zeros((len(low), BINS), dtype=np.int64)
    counts[totals["query"], totals["bin"]] = totals["n"]
    down = np.cumsum(counts[:, ::-1], axis=1)
    enough = down[:, -1] >= need
    place = (down >= need[:, None]).argmax(axis=1)
    above = np.where(place > 0, down[np.arange(len(low)), place - 1], 0)
    low = np.where(enough, low + (BINS - 1 - place) * width, BELOW)  # too few vectors: all of them are wanted
    need = np.where(enough, need - above, need)
    return pd.DataFrame({"part": [part], "width": [width // BINS], "low": [low.tobytes()], "need": [need.tobytes()]})


def _select(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for r in frame.itertuples():
            query_ids, ids, scores = _scores(r)
            low, need = (np.frombuffer(x, dtype=np.int64)[:, None] for x in (r.low, r.need))
            ties = (scores == low) & (scores > BELOW)
            query, column = np.nonzero((scores > low) | (ties & (np.cumsum(ties, axis=1) <= need)))
            yield pd.DataFrame({"query_id": query_ids[query], "vec_id": ids[column], "score": scores[query, column]})


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five best matches of every 50th vector among all others, on components scaled to 1/256 steps."""
    vectors = spark.read.parquet(f"{source_dir}/embeddings.parquet").select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double")).alias("vector"),
        F.expr("exists(embedding, x -> isnan(x) or abs(x) = double('Infinity'))").alias("broken"))
    vectors = vectors.filter("not coalesce(broken, false)")
    return top_k(vectors, vectors.filter("vec_id % 50 = 0"), 5, run_folder(spark, "top-k"))
