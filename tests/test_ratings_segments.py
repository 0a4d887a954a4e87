"""The tuned rating model and user segments keep their laws."""

import math

import numpy as np
import pytest

from engagekit.plans import ratings, segments
from engagekit.plans.models import latest_model_dir
from engagekit.sources.tables import load_table
from tests.conftest import DATA_DIR


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_rating_model_beats_the_mean(spark, folder):
    base = f"{DATA_DIR}/{folder}"
    got = ratings.rating_model(spark, base).collect()
    raw = [(r.userId, r.courseId, r.proportionWatched * 100) for r in load_table(spark, base, "course_ratings").collect()
           if r.proportionWatched is not None and math.isfinite(r.proportionWatched)]
    assert sorted((r.userId, r.courseId, r.rating) for r in got) == sorted(raw)
    sides, predictions = {}, {}
    for r in got:
        assert math.isfinite(r.prediction)
        sides.setdefault((r.userId, r.courseId), set()).add(r.split)
        predictions.setdefault((r.userId, r.courseId), set()).add(r.prediction)
    assert all(len(s) == 1 for s in sides.values()) and all(len(p) == 1 for p in predictions.values())
    train, holdout = ([r for r in got if r.split == s] for s in ("train", "holdout"))
    if len(holdout) >= 1000:
        mean = sum(r.rating for r in train) / len(train)
        assert sum((r.rating - r.prediction) ** 2 for r in holdout) < 0.99 * sum((r.rating - mean) ** 2 for r in holdout)


def test_segments_are_compact_and_can_be_assigned_later(spark, sf001):
    got = segments.user_segments(spark, sf001)
    rows = got.collect()
    assert len(rows) == load_table(spark, sf001, "segment_snapshots").distinct().count()
    x = np.array([[math.log1p(v) if v is not None and math.isfinite(v) and v > 0 else 0.0 for v in (r[m] for m in segments.MEASURES)] for r in rows])
    x = (x - x.mean(0)) / x.std(0)
    own = np.array([r.segment for r in rows]) - 1
    sizes = np.bincount(own)
    assert len(sizes) == 5 and (np.diff(sizes) <= 0).all()
    centres = np.array([x[own == k].mean(0) for k in range(5)])
    distance = ((x[:, None] - centres) ** 2).sum(2)
    assert (distance.argmin(1) != own).mean() <= 0.02
    rng, best = np.random.default_rng(0), np.inf
    for _ in range(30):
        c = x[rng.choice(len(x), 5, replace=False)]
        for _ in range(40):
            near = ((x[:, None] - c) ** 2).sum(2).argmin(1)
            c = np.array([x[near == k].mean(0) if (near == k).any() else c[k] for k in range(5)])
        best = min(best, ((x - c[near]) ** 2).sum())
    assert distance[np.arange(len(x)), own].sum() <= 1.2 * best
    path = latest_model_dir(spark, "user_segments", sf001)
    again = segments.assign_segments(spark, got.drop("segment"), path)
    assert again.exceptAll(got.select(*again.columns)).isEmpty()


@pytest.mark.parametrize("rows", [0, 1, 2])
def test_few_positions(spark, odd, tmp_path, rows):
    load_table(spark, odd, "segment_snapshots").dropna(subset=["ad_revenue_d7"]).dropDuplicates(["session_count"]).limit(rows).write.parquet(
        f"{tmp_path}/segment_snapshots.parquet")
    assert {r.segment for r in segments.user_segments(spark, str(tmp_path)).collect()} == set(range(1, rows + 1))
