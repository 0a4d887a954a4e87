"""Near-duplicate vectors by binary codes of random rotations.

A vector is rotated at random and only the signs are kept, with one correction factor: the
product of the vector and its code. Code times rotated query, divided by that factor, is an
unbiased estimate of the cosine with a known error, so only pairs whose upper bound reaches
the threshold are computed exactly. Slices of the code are hash tables in which similar
vectors meet.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.llm.components import components
from engagekit.operators.ordering import materialize

COSINE = 0.9
# Chance that a pair right at the threshold meets in no table.
MISSED = 0.01
# Mean rows of a table's bucket, and rows of a bucket that are compared at once.
BUCKET, BLOCK = 256, 2048
# Standard errors between an estimate and its upper bound.
DOUBT = 4.0
SEED = 11


def table_shape(rows: int, cosine: float) -> tuple[int, int]:
    """(tables, bits of each): buckets keep their size as ``rows`` grows, and tables are added
    so that similar vectors still meet."""
    bits = max(1, math.ceil(math.log2(max(rows, 2) / BUCKET)))
    together = (1 - math.acos(cosine) / math.pi) ** bits
    return math.ceil(math.log(MISSED) / math.log1p(-together)), bits


def rotations(dim: int, bits: int) -> np.ndarray:
    """Random rotations on top of each other, at least ``bits`` rows in all."""
    rng = np.random.default_rng(SEED)
    return np.vstack([np.linalg.qr(rng.standard_normal((dim, dim)))[0] for _ in range(-(-bits // dim))])


def similar_rows(a: dict, b: dict, table: int, cosine: float, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Which rows of ``a`` and ``b`` are similar, and which of these pairs met in no earlier table."""
    width, dim = a["signs"].shape[1], a["unit"].shape[1]
    estimate = (a["signs"] @ b["turned"].T) / a["factor"][:, None]
    # The errors of width / dim rotations are independent, so their mean is smaller but never zero.
    error = (DOUBT * np.sqrt(np.maximum(0, width / a["factor"] ** 2 - dim / width) / (dim - 1)) if dim > 1
             else np.full(len(estimate), 2.0))
    close = estimate >= cosine - error[:, None]
    if same:
        np.fill_diagonal(close, False)
    rows, columns = np.flatnonzero(close.any(1)), np.flatnonzero(close.any(0))
    exact = a["unit"][rows] @ b["unit"][columns].T
    linked = np.zeros_like(close)
    linked[np.ix_(rows, columns)] = close[np.ix_(rows, columns)] & (exact >= cosine)
    if same:
        linked |= linked.T
    new = linked.copy()
    if linked.any():
        for t in range(table):
            new &= a["buckets"][:, t][:, None] != b["buckets"][:, t]
    return linked, new


def vector_links(vectors: DataFrame, cosine: float, dim: int) -> DataFrame:
    """(node, links, root) parts over distinct ``vectors`` (node, copies, embedding): numbers of
    linked vectors to add up, and a linked node in the same component."""
    tables, bits = table_shape(vectors.count(), cosine)
    turn = rotations(dim, tables * bits).astype("float32")
    powers = (1 << np.arange(bits, dtype="int64"))

    def describe(raw: np.ndarray) -> dict:
        # Scaling by the largest part first keeps very large and very small vectors finite.
        unit = raw.astype("float64")
        unit /= np.abs(unit).max(1, keepdims=True)
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        turned = unit.astype("float32") @ turn.T
        signs = np.where(turned >= 0, np.float32(1), np.float32(-1))
        cells = (signs[:, :tables * bits] > 0).reshape(len(raw), tables, bits) @ powers
        return {"unit": unit, "turned": turned, "signs": signs, "buckets": cells}

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            raw = np.array(batch.column("embedding").to_pylist(), "float64")
            for low in range(0, len(raw), 1024):
                part = raw[low:low + 1024]
                found, n = describe(part), len(part)
                factor = (found["signs"] * found["turned"]).sum(1)
                codes = [c.tobytes() for c in np.packbits(found["signs"] > 0, axis=1)]
                node, copies = (batch.column(c).to_numpy()[low:low + 1024] for c in ("node", "copies"))
                for t in range(tables):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(n, t)), pa.array(found["buckets"][:, t]), pa.array(node), pa.array(copies),
                         pa.array(codes), pa.array(factor.astype("float64")), pa.array([r.tobytes() for r in part])],
                        ["table", "bucket", "node", "copies", "code", "factor", "raw"])

    def compare(rows: pa.Table) -> pa.Table:
        table = rows.column("table")[0].as_py()
        mine, other = (rows.column(c).to_numpy() for c in ("block", "other"))
        low, high = np.minimum(mine, other).min(), np.maximum(mine, other).max()
        sides = []
        for block in dict.fromkeys((low, high)):
            own = rows.filter(pa.array(mine == block))
            if not own.num_rows:
                return pa.table({c: pa.array([], pa.int64()) for c in ("node", "links", "root")})
            side = describe(np.frombuffer(b"".join(own.column("raw").to_pylist())).reshape(own.num_rows, dim))
            bits_ = np.unpackbits(np.frombuffer(b"".join(own.column("code").to_pylist()), "uint8").reshape(own.num_rows, -1), axis=1)
            side |= {"signs": bits_[:, :len(turn)].astype("float32") * 2 - 1, "factor": own.column("factor").to_numpy().astype("float32"),
                     "node": own.column("node").to_numpy(), "copies": own.column("copies").to_numpy()}
            sides.append(side)
        a, b = sides[0], sides[-1]
        linked, new = similar_rows(a, b, table, cosine, low == high)
        found = [(a, new @ b["copies"], linked.any(1))] + ([(b, a["copies"] @ new, linked.any(0))] if low != high else [])
        # The smallest node reachable inside this block pair stands for the component.
        at, to = a["node"].copy(), b["node"].copy()
        rows_, columns = np.nonzero(linked)
        while rows_.size:
            was = at.copy(), to.copy()
            np.minimum.at(at, rows_, to[columns])
            np.minimum.at(to, columns, at[rows_])
            if low == high:
                at = to = np.minimum(at, to)
            if (at == was[0]).all() and (to == was[1]).all():
                break
        roots = [at, to]
        return pa.table({"node": np.concatenate([s["node"][m] for s, _, m in found]),
                         "links": np.concatenate([n[m] for _, n, m in found]).astype("int64"),
                         "root": np.concatenate([r[m] for r, (_, _, m) in zip(roots, found)])})

    entries = vectors.mapInArrow(
        index, "table long, bucket long, node long, copies long, code binary, factor double, raw binary")
    sizes = entries.groupBy("table", "bucket").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    paired = (entries.join(sizes, ["table", "bucket"]).withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    return paired.groupBy("table", "bucket", F.least("block", "other"), F.greatest("block", "other")).applyInArrow(
        compare, "node long, links long, root long")


def near_duplicate_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Per row of ``vectors`` (vec_id, embedding): n_links, component_id and kept.

    Vectors with a cosine of ``cosine`` or more are linked; a pair right at the threshold is
    found with a chance of 99 %, closer ones almost surely, and no pair below it. Null, empty
    and zero vectors and those with null or non-finite parts link with nothing, nor do vectors
    of different lengths. Equal vectors are compared once and counted as often as they occur.
    """
    parts = F.col("embedding").cast("array<double>")
    sound = F.coalesce(F.forall(parts, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                       & F.exists(parts, lambda x: x != 0), F.lit(False))
    rows = vectors.select("vec_id", F.when(sound, parts).alias("embedding"))
    keyed = rows.withColumn("node", F.when(F.col("embedding").isNotNull(), F.xxhash64("embedding")))
    distinct = materialize(keyed.where("node is not null").groupBy("node").agg(
        F.count("*").alias("copies"), F.first("embedding").alias("embedding")))
    found = None
    for (dim,) in distinct.select(F.size("embedding")).distinct().collect():
        links = vector_links(distinct.where(F.size("embedding") == dim), cosine, dim)
        found = links if found is None else found.union(links)
    if found is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.lit(True).alias("kept"))
    found = materialize(found)
    totals = found.groupBy("node").agg(F.sum("links").alias("others"))
    classes = components(found.select("node", "root"))
    linked = (keyed.select("vec_id", "node").join(distinct.select("node", "copies"), "node", "left")
              .join(totals, "node", "left").join(classes, "node", "left")
              .withColumn("component", F.coalesce("component", "node")))
    smallest = linked.where("component is not null").groupBy("component").agg(F.min("vec_id").alias("least"))
    return linked.join(smallest, "component", "left").select(
        "vec_id", (F.coalesce(F.col("copies") - 1, F.lit(0)) + F.coalesce("others", F.lit(0))).cast("long").alias("n_links"),
        F.coalesce("least", "vec_id").alias("component_id")).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_components(spark: SparkSession, base: str) -> DataFrame:
    """Links and groups of all vectors with a cosine of 0.9 or more."""
    return near_duplicate_vectors(spark.read.parquet(f"{base}/embeddings.parquet"))
