"""Exact best matches by inner product with Fagin's threshold algorithm.

Every dimension has its own list of the vectors, sorted by that component. A query reads
its lists from their better end, all to the same depth, and scores each vector it meets. No
vector further down can score more than the components at that depth allow, so the search
ends once this bound is below the k-th best score. Vectors and queries are dealt into blocks;
each pair of blocks is one group of rows, and its k best are merged with those of the others.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from engagekit.operators.ordering import materialize

BEST = 5
SCALE = 256
EVERY = 50
# Vectors and queries that one group of rows holds on average.
VECTORS, QUERIES = 8192, 1024
# Depth to which all lists are read first, and the factor by which it grows.
DEPTH, DEEPER = 32, 4
# Components up to this size keep every inner product of up to 2,048 dimensions in 64 bits.
LARGEST = 2**26


def best_matches(vectors: np.ndarray, ids: np.ndarray, lists: np.ndarray, query: np.ndarray, own: int,
                 k: int) -> tuple[np.ndarray, np.ndarray]:
    """(ids, scores) of the ``k`` rows of ``vectors`` with the highest inner products, without
    the id ``own``; ties go to the smaller id. ``lists`` holds the rows by rising component."""
    rows = len(vectors)
    rising, falling = np.flatnonzero(query < 0), np.flatnonzero(query > 0)
    scores, seen = np.empty(rows, vectors.dtype), np.zeros(rows, bool)
    read, depth = 0, DEPTH
    while True:
        depth = min(depth, rows)
        met = np.zeros(rows, bool)
        met[lists[read:depth, rising]] = True
        met[lists[rows - depth:rows - read, falling]] = True
        if depth == rows:
            met[:] = True  # a query of zeros has no lists
        new = np.flatnonzero(met & ~seen)
        scores[new] = vectors[new] @ query
        seen[new] = True
        found = np.flatnonzero(seen & (ids != own))
        kth = np.partition(scores[found], len(found) - k)[len(found) - k] if len(found) >= k else None
        bound = (vectors[lists[depth - 1, rising], rising] @ query[rising]
                 + vectors[lists[rows - depth, falling], falling] @ query[falling])
        if seen.all() or kth is not None and bound < kth:
            break
        read, depth = depth, depth * DEEPER
    if kth is not None:
        found = found[scores[found] >= kth]
    found = found[np.lexsort((ids[found], -scores[found]))][:k]
    return ids[found], scores[found]


def matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Whole-number vectors as rows of ``width`` components; missing ones are 0."""
    parts = column.combine_chunks()
    sizes = parts.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(parts), width), "int64")
    out[np.arange(width) < sizes[:, None]] = parts.flatten().to_numpy()
    return out


def search_block(rows: pa.Table, k: int) -> pa.Table:
    """The ``k`` best vectors of one block for each query of one block."""
    asked = rows.column("asked").to_numpy()
    width = max(1, pc.max(pc.list_value_length(rows.column("vector"))).as_py())
    values, ids = matrix(rows.column("vector"), width), rows.column("vec_id").to_numpy()
    # Doubles hold every whole number below 2**53 and multiply faster.
    if float(np.abs(values).max()) ** 2 * width < 2**53:
        values = values.astype("float64")
    vectors, own = values[~asked], ids[~asked]
    found = []
    if len(vectors):
        lists = np.argsort(vectors, axis=0, kind="stable")
        found = [(q, *best_matches(vectors, own, lists, values[at], q, k)) for at, q in
                 zip(np.flatnonzero(asked).tolist(), ids[asked].tolist())]
    empty = np.empty(0, "int64")
    return pa.table({"query_id": np.concatenate([empty, *[np.full(len(i), q) for q, i, _ in found]]),
                     "vec_id": np.concatenate([empty, *[i for _, i, _ in found]]),
                     "score": np.concatenate([empty, *[s.astype("int64") for _, _, s in found]])})


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """(vec_id, vector): each component times ``scale``, rounded down. See ``top_matches``."""
    parts = F.transform(F.col("embedding").cast("array<double>"), lambda x: x * scale)
    sound = F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST))
    return vectors.where(F.col("vec_id").isNotNull() & sound).groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.max(F.transform(parts, lambda x: F.floor(x).cast("int"))).alias("vector"))


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = BEST) -> DataFrame:
    """For each of ``queries`` its ``k`` best ``vectors`` by inner product: query_id, rank (from 1),
    vec_id and score.

    Both tables hold (vec_id, vector) with whole components, as ``whole_vectors`` gives them:
    rows without an id, without a vector, or with a null, non-finite or huge component (2**26
    after scaling) take no part, and rows that repeat an id count once, with the largest of
    their vectors. A query doesn't find its own id. Equal scores go by the smaller vec_id.
    Shorter vectors count as filled up with zeros. A query without other vectors has no rows.
    """
    blocks, lots = (max(1, math.ceil(t.count() / size)) for t, size in ((vectors, VECTORS), (queries, QUERIES)))

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    held = vectors.select("vec_id", "vector", F.lit(False).alias("asked"),
                          F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), every(lots).alias("lot"))
    asked = queries.select("vec_id", "vector", F.lit(True).alias("asked"), every(blocks).alias("block"),
                           F.pmod(F.xxhash64("vec_id"), F.lit(lots)).cast("int").alias("lot"))
    found = held.union(asked).groupBy("block", "lot").applyInArrow(
        lambda rows: search_block(rows, k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def embedding_matches(spark: SparkSession, base: str) -> DataFrame:
    """The five best matches among all vectors for every vector whose id is divisible by 50."""
    vectors = materialize(whole_vectors(spark.read.parquet(f"{base}/embeddings.parquet")))
    return top_matches(vectors, vectors.where(F.col("vec_id") % EVERY == 0))
