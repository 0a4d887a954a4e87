import numpy as np
import pytest

from engagekit.llm import vectors
from engagekit.llm.vectors import embedding_components, near_duplicate_vectors


def brute_force(rows):
    sound = {i: np.array(v, float) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)}
    links, root = {i: 0 for i, _ in rows}, {i: i for i, _ in rows}
    for i, a in sound.items():
        for j, b in sound.items():
            if i < j and len(a) == len(b) and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= 0.9:
                links[i] += 1
                links[j] += 1
                x, y = sorted((root[i], root[j]))
                root = {k: x if r == y else r for k, r in root.items()}
    return links, root


@pytest.mark.parametrize("bucket,block", [(256, 2048), (30, 2048), (256, 40)])
def test_links_match_brute_force(spark, monkeypatch, bucket, block):
    monkeypatch.setattr(vectors, "BUCKET", bucket)
    monkeypatch.setattr(vectors, "BLOCK", block)
    rng = np.random.default_rng(3)
    rows = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [1.0, 2.0], [2.0, 4.0]]
    for _ in range(60):
        centre = rng.standard_normal(16)
        rows += [(centre + rng.standard_normal(16) * 0.15).tolist() for _ in range(rng.integers(1, 5))]
    rows += rows[8:11] * 3 + [[x * 3 for x in rows[12]]]
    table = list(enumerate(rows))
    links, root = brute_force(table)
    got = near_duplicate_vectors(spark.createDataFrame(
        [(*r, 0) for r in table], "vec_id long, embedding array<double>, copies int").repartition(3)).collect()
    assert len(got) == len(rows)
    assert all(r.n_links <= links[r.vec_id] and r.kept == (r.vec_id == r.component_id) for r in got)
    assert sum(r.n_links for r in got) >= 0.97 * sum(links.values())
    assert sum(r.component_id == root[r.vec_id] for r in got) >= 0.97 * len(rows)


def test_pairs_near_the_threshold_are_found_with_many_rotations(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BUCKET", 2)
    tables, bits = vectors.table_shape(800, 0.9)
    assert tables * bits > 4 * 16
    rng = np.random.default_rng(5)
    a, b = np.linalg.qr(rng.standard_normal((400, 16, 2)))[0].transpose(2, 0, 1)
    rows = np.concatenate((a, 0.905 * a + (1 - 0.905 ** 2) ** 0.5 * b)).tolist()
    links, _ = brute_force(list(enumerate(rows)))
    got = near_duplicate_vectors(spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")).collect()
    assert all(r.n_links <= links[r.vec_id] for r in got)
    assert sum(r.n_links for r in got) >= 0.97 * sum(links.values()) > 0


def test_recall_on_a_whole_table(spark, tiny):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{tiny}/embeddings.parquet").collect()]
    unit = np.array([v for _, v in rows], float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    expected = dict(zip((i for i, _ in rows), (unit @ unit.T >= 0.9).sum(1) - 1))
    got = {r.vec_id: r.n_links for r in embedding_components(spark, tiny).collect()}
    assert all(got[i] <= n for i, n in expected.items())
    assert sum(got.values()) >= 0.95 * sum(expected.values())


def test_empty_table(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
