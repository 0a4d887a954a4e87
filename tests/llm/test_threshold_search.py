import math

import numpy as np
import pytest

from engagekit.llm import threshold_search
from engagekit.llm.threshold_search import embedding_matches, top_matches, whole_vectors


def brute_force(rows, queries, k):
    """Every query against every vector, in whole numbers."""
    vectors = {i: [math.floor(256 * x) for x in v] for i, v in rows
               if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for q in queries & vectors.keys():
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return out


@pytest.mark.parametrize("vectors,queries,depth", [(8192, 1024, 32), (60, 7, 1), (40, 50, 3)])
def test_matches_equal_brute_force(spark, monkeypatch, vectors, queries, depth):
    for name, value in (("VECTORS", vectors), ("QUERIES", queries), ("DEPTH", depth)):
        monkeypatch.setattr(threshold_search, name, value)
    rng = np.random.default_rng(4)
    rows = [None, [], [0.0] * 6, [None] + [1.0] * 5, [float("nan")] * 6, [float("inf")] + [1.0] * 5, [1.0, 2.0], [1e5] * 6]
    rows += (rng.standard_normal((200, 6)) * [3, 1, 0.3, 0.1, 0.1, 0.01]).tolist()
    rows += rows[10:20] * 8 + rng.integers(-1, 2, (60, 6)).astype(float).tolist()
    table = list(enumerate(rows)) + [(None, [1.0] * 6)]
    frame = whole_vectors(spark.createDataFrame([(i, v, 1) for i, v in table + table[30:60]],
                                                "vec_id long, embedding array<double>, block int").repartition(4))
    got = top_matches(frame, frame.where("vec_id % 3 = 0"), 4).collect()
    assert len(got) == len({tuple(r) for r in got})
    assert {tuple(r) for r in got} == brute_force(table, set(range(0, len(rows), 3)), 4)


def test_the_search_ends_before_the_lists_do():
    rng = np.random.default_rng(1)
    vectors = np.floor(rng.standard_normal((5000, 3)) * 256)

    class Counted(np.ndarray):
        read = 0

        def __getitem__(self, at):
            if isinstance(at, np.ndarray) and at.ndim == 1:
                Counted.read += len(at)
            return super().__getitem__(at)

    ids, scores = threshold_search.best_matches(vectors.view(Counted), np.arange(5000), np.argsort(vectors, axis=0),
                                                vectors[7], 7, 5)
    exact = vectors @ vectors[7]
    exact[7] = -np.inf
    assert np.asarray(scores).tolist() == np.sort(exact)[:-6:-1].tolist() and 5 <= Counted.read < 2500


def test_few_or_no_vectors(spark):
    frame = whole_vectors(spark.createDataFrame([(0, [1.0]), (50, [0.5])], "vec_id long, embedding array<float>"))
    assert sorted(map(tuple, top_matches(frame, frame).collect())) == [(0, 1, 50, 32768), (50, 1, 0, 32768)]
    none = frame.where("vec_id < 0")
    assert top_matches(none, none).count() == 0 and top_matches(frame, none).count() == 0


def test_whole_table(spark, tiny):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{tiny}/embeddings.parquet").collect()]
    got = {tuple(r) for r in embedding_matches(spark, tiny).collect()}
    assert got == brute_force(rows, {i for i, _ in rows if i % 50 == 0}, 5)
