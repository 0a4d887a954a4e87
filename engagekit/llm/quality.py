"""Quality rules: an isolation forest over the rule statistics of whole documents.

Each tree splits a sample of labelled documents at random until rows stand alone. Rows that
are alone after few splits are unusual, and a threshold on the mean path length, chosen on
the labelled rows, tells unusual documents to drop from ordinary ones.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# At most this many labelled documents, drawn by a hash of their ids, fit the forest.
LABELLED_ROWS = 20_000
TREES, SAMPLE, SEED = 200, 512, 7
SYMBOLS = b"#*$%&|<>"
# Of the labelled good documents, at most this share may be lost to the threshold.
GOOD_LOSS = 0.002

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
EXTRA = ["n_bytes", "n_upper", "n_marks", "n_distinct_words", "n_lines"]
UPPER = bytes(range(65, 91))
MARKS = bytes(b for b in range(33, 127) if not chr(b).isalnum())


def text_statistics(text: bytes) -> tuple[int, ...]:
    """``COUNTS`` and ``EXTRA`` of one text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    repeated = 0
    if len(words) > 3:
        codes = np.fromiter(map(hash, words), "int64", len(words)).view("uint64")
        with np.errstate(over="ignore"):
            keys = (codes[:-2] * np.uint64(0x9E3779B97F4A7C15) + codes[1:-1]) * np.uint64(0xC2B2AE3D27D4EB4F) + codes[2:]
        ordered = np.sort(keys)
        twice = ordered[1:][ordered[1:] == ordered[:-1]]
        if twice.size:
            found = np.flatnonzero(np.isin(keys, twice))
            covered = np.zeros(len(words), bool)
            for k in range(3):
                covered[found + k] = True
            repeated = int(covered.sum())
    size = len(text)
    return (len(words), len(b"".join(words).decode()), size - len(text.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated, size, size - len(text.translate(None, UPPER)),
            size - len(text.translate(None, MARKS)), len(set(words)), len(lines))


def features(rows: pd.DataFrame) -> np.ndarray:
    """Rule ratios, cut off where a document is unusual whatever the rest: word length,
    symbols, repeated lines, repeated words, upper case and punctuation."""
    words = np.maximum(rows["n_words"].to_numpy(float), 1)
    size = np.maximum(rows["n_bytes"].to_numpy(float), 1)
    return np.column_stack([
        np.clip(rows["word_chars"] / words, 2, 12), np.minimum(rows["n_symbols"] / words, 0.5),
        rows["n_dup_lines"] / np.maximum(rows["n_lines"], 1), rows["n_repeat_words"] / words,
        np.minimum(rows["n_upper"] / size, 0.3), np.minimum(rows["n_marks"] / words, 1.0)]).astype("float64")


def _normal_path(n: np.ndarray | int) -> np.ndarray:
    """Mean path length of an unsuccessful search among ``n`` rows."""
    n = np.asarray(n, "float64")
    return np.where(n > 1, 2 * (np.log(np.maximum(n - 1, 1)) + 0.5772156649015329) - 2 * (n - 1) / np.maximum(n, 1), 0.0)


class IsolationForest:
    """Random split trees, stored as complete binary trees in arrays."""

    def __init__(self, rows: np.ndarray, box: tuple[np.ndarray, np.ndarray], trees: int = TREES,
                 sample: int = SAMPLE, seed: int = SEED):
        """Fit on ``rows``; splits are drawn from ``box`` (lowest and highest values), so
        that they also cut the space where ``rows`` has nothing."""
        rng = np.random.default_rng(seed)
        sample = min(sample, len(rows))
        self.depth = max(1, math.ceil(math.log2(max(sample, 2))))
        self.normal = max(float(_normal_path(sample)), 1e-9)
        nodes = 2 ** (self.depth + 1) - 1
        self.feature = np.zeros((trees, nodes), "int32")
        self.split = np.full((trees, nodes), np.inf)
        self.path = np.zeros((trees, nodes))
        for tree in range(trees):
            groups = {0: (rows[rng.choice(len(rows), sample, replace=False)], *box)}
            for node in range(nodes):
                if node not in groups:
                    continue
                own, low, high = groups.pop(node)
                level = (node + 1).bit_length() - 1
                wide = np.flatnonzero(high > low)
                self.path[tree, node] = level + _normal_path(len(own))
                if level < self.depth and len(own) > 1 and wide.size:
                    f = rng.choice(wide)
                    at = rng.uniform(low[f], high[f])
                    self.feature[tree, node], self.split[tree, node] = f, at
                    right, below, above = own[:, f] > at, high.copy(), low.copy()
                    below[f] = above[f] = at
                    groups[2 * node + 1], groups[2 * node + 2] = (own[~right], low, below), (own[right], above, high)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly of each row: near 1 if it stands alone early, below 0.5 if ordinary."""
        total, every = np.zeros(len(rows)), np.arange(len(rows))
        for feature, split, path in zip(self.feature, self.split, self.path):
            node = np.zeros(len(rows), "int64")
            for _ in range(self.depth):
                at = split[node]
                down = 2 * node + 1 + (rows[every, feature[node]] > at)
                node = np.where(np.isinf(at), node, down)
            total += path[node]
        return 2.0 ** (-total / len(self.feature) / self.normal)


def calibrate(scores: np.ndarray, good: np.ndarray) -> float:
    """The lowest score to reject: it loses at most ``GOOD_LOSS`` of the good rows, and
    among such thresholds tells the two kinds apart best."""
    cuts = np.unique(scores)
    lost = np.array([(scores[good] >= c).mean() for c in cuts]) if good.any() else np.zeros(len(cuts))
    found = np.array([(scores[~good] >= c).mean() for c in cuts]) if (~good).any() else np.zeros(len(cuts))
    gain = np.where(lost <= GOOD_LOSS, found - lost, -1.0)
    return float(cuts[gain.argmax()]) if len(cuts) and gain.max() > 0 else math.inf


def base_failed(rows: pd.DataFrame) -> np.ndarray:
    """Too few words, or most of them in repeated three-word runs."""
    return ((rows["n_words"] < 50) | (100 * rows["n_repeat_words"] > 50 * rows["n_words"])).to_numpy(bool)


def statistics_of(texts: pa.Array) -> pd.DataFrame:
    rows = [text_statistics(t or b"") for t in texts.cast(pa.binary()).to_pylist()]
    return pd.DataFrame(rows, columns=COUNTS + EXTRA, dtype="int64")


def fit_verdict(docs: DataFrame, labels: DataFrame) -> tuple[IsolationForest | None, float]:
    """A forest of the good labelled documents and the score from which to reject.

    ``labels`` has doc_id and quality (1 good, 0 bad; null is skipped). Without good
    documents that pass the base rules there is no forest.
    """
    chosen = (labels.where("quality is not null").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "quality").limit(LABELLED_ROWS))

    @F.arrow_udf("array<long>")
    def counted(texts: pa.Array) -> pa.Array:
        return pa.array(statistics_of(texts).to_numpy().tolist(), pa.list_(pa.int64()))

    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        "quality", counted("text").alias("counts")).collect()
    rows = pd.DataFrame([r.counts for r in found], columns=COUNTS + EXTRA, dtype="int64")
    good = np.array([r.quality == 1 for r in found], bool)
    passed = ~base_failed(rows)
    if not (passed & good).any():
        return None, math.inf
    values, good = features(rows)[passed], good[passed]
    forest = IsolationForest(values[good], (values.min(0), values.max(0)))
    return forest, calibrate(forest.score(values), good)


def verdict(forest: IsolationForest | None, threshold: float, text: Column | str) -> Column:
    """Struct of ``COUNTS``, base_failed, anomaly (null without a forest) and kept."""
    fields = ", ".join(f"{c}: long" for c in COUNTS)

    @F.arrow_udf(f"struct<{fields}, base_failed: boolean, anomaly: double, kept: boolean>")
    def judge(texts: pa.Array) -> pa.Array:
        rows = statistics_of(texts)
        failed = base_failed(rows)
        scores = forest.score(features(rows)) if forest and len(rows) else np.full(len(rows), np.nan)
        kept = ~failed & ~(scores >= threshold)
        return pa.StructArray.from_arrays(
            [*(pa.array(rows[c], pa.int64()) for c in COUNTS), pa.array(failed), pa.array(scores, from_pandas=True), pa.array(kept)],
            [*COUNTS, "base_failed", "anomaly", "kept"])

    return judge(text)


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns. A null text has no words and fails."""
    return docs.where(verdict(*fit_verdict(docs, labels), "text")["kept"])


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): the counts, base_failed, kept and the anomaly score.

    Null and empty texts have no words and fail; repeated rows are judged alike; columns
    beyond the two are ignored; without labels only the base rules decide.
    """
    judged = docs.select("doc_id", verdict(*fit_verdict(docs, labels), "text").alias("v"))
    return judged.select("doc_id", *[f"v.{c}" for c in COUNTS], "v.base_failed", "v.kept", "v.anomaly")


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Rule counts and verdict of every document, the threshold set on the labelled ones."""
    return judge_documents(spark.read.parquet(f"{base}/documents.parquet"), spark.read.parquet(f"{base}/labels.parquet"))
