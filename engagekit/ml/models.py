"""Model training, keyed tuning and scoring on MLlib estimators.

Tuning is repeatable: train/holdout and the inner train/validation split are
keyed hashes (``operators.encoding.keyed_split``), not ``randomSplit``, so the
chosen candidate does not depend on partitioning. All candidates are fitted
concurrently on the cached inner-training rows; the best
(ties to the earlier candidate) is refitted on all training rows.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from engagekit.operators.encoding import keyed_split


def positive_probability(col: str = "probability") -> F.Column:
    """Probability of class 1 from a classifier's probability vector."""
    return vector_to_array(F.col(col))[1]


def grid(estimator: Estimator, **values: Sequence[float]) -> list[dict]:
    """Parameter maps in nested order: the first parameter varies slowest."""
    builder = ParamGridBuilder()
    for name, options in values.items():
        builder = builder.addGrid(estimator.getParam(name), list(options))
    maps = builder.build()
    names = list(values)
    order = {tuple(v): i for i, v in enumerate(itertools.product(*[list(values[n]) for n in names]))}
    return sorted(maps, key=lambda m: order[tuple(m[estimator.getParam(n)] for n in names)])


@dataclass
class Tuned:
    model: Model
    best: dict
    candidates: list[tuple[dict[str, float], float]]


def tune(estimator: Estimator, maps: list[dict], train: DataFrame, key: str, evaluator: Evaluator,
         train_ratio: float = 0.8, seed: int = 43, parallelism: int = 8) -> Tuned:
    """Fit every candidate on an inner keyed split of ``train``, score it on the
    validation part, and refit the best one on all of ``train``.

    Up to ``parallelism`` candidates are fitted at once (concurrent Spark jobs
    over the same cached rows), which keeps the cluster busy while each
    iterative fit runs its small per-iteration jobs.
    """
    inner = keyed_split(train, key, train_ratio, seed, out="__inner")
    fit_rows = inner.where(F.col("__inner") == "train").drop("__inner").persist(StorageLevel.MEMORY_AND_DISK)
    valid_rows = inner.where(F.col("__inner") == "holdout").drop("__inner").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        def score(param_map: dict) -> float:
            model = estimator.fit(fit_rows, param_map)
            return evaluator.evaluate(model.transform(valid_rows))

        with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(maps)))) as pool:
            scores = list(pool.map(score, maps))
    finally:
        fit_rows.unpersist()
        valid_rows.unpersist()
    larger_better = evaluator.isLargerBetter()
    best_index = 0
    for i, s in enumerate(scores):
        if (s > scores[best_index]) if larger_better else (s < scores[best_index]):
            best_index = i
    best = maps[best_index]
    model = estimator.copy(best).fit(train)
    named = [{p.name: v for p, v in m.items()} for m in maps]
    return Tuned(model, named[best_index], list(zip(named, scores)))
