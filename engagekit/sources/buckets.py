"""Merge targets on plain file formats, in buckets of keys.

Parquet has no MERGE. A table here is dealt into buckets by a hash of its key, and a merge
reads and rewrites only the buckets that its batch touches; all others keep their files. The
rewritten buckets go to a new folder and count once an append-only log (``<root>/_merges``)
names them, so a merge that stopped is never read and simply runs again. Nothing is
overwritten or deleted. Table formats with their own MERGE make this unnecessary.

The number of buckets is that of the shuffle partitions when the table is made.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_SCHEMA = "version bigint, step string, folder string, buckets array<int>, number_of_buckets int"
BUCKET = "__bucket"


def merges(spark: SparkSession, root: str) -> DataFrame | None:
    """The log of all merges, or None for a table that isn't there yet."""
    try:
        return spark.read.schema(LOG_SCHEMA).json(f"{root}/_merges")
    except AnalysisException:
        return None


def bucket_paths(spark: SparkSession, root: str) -> dict[int, str]:
    """The current folder of each filled bucket."""
    log = merges(spark, root)
    if log is None:
        return {}
    current = log.select("version", "folder", F.explode("buckets").alias("bucket")).groupBy("bucket").agg(
        F.max_by("folder", "version").alias("folder"))
    return {r.bucket: f"{root}/{r.folder}/{BUCKET}={r.bucket}" for r in current.collect()}


def read(spark: SparkSession, root: str, buckets: Sequence[int] | None = None) -> DataFrame | None:
    """The rows of ``buckets`` (of all when None); None where nothing is stored."""
    paths = [p for b, p in bucket_paths(spark, root).items() if buckets is None or b in set(buckets)]
    return spark.read.parquet(*paths) if paths else None


def merge(spark: SparkSession, root: str, batch: DataFrame, keys: Sequence[str], step: str,
          combine: Callable[[DataFrame | None, DataFrame], DataFrame]) -> bool:
    """Merge ``batch`` into the table at ``root`` unless ``step`` was merged before; returns whether it did.

    ``combine`` gets the stored rows that may share a key with the batch (None if there are
    none) and the batch, and returns the rows that replace them, with unchanged keys and at
    most one row per key and kind.
    """
    log = merges(spark, root)
    last = None if log is None else log.agg(F.max("version"), F.max("number_of_buckets"), F.max(F.col("step") == step)).first()
    if last is not None and last[2]:
        return False
    version, number = (0, int(spark.conf.get("spark.sql.shuffle.partitions"))) if last is None else (last[0] + 1, last[1])

    def bucket() -> Column:
        return F.pmod(F.xxhash64(*keys), F.lit(number)).cast("int")

    touched = sorted(r[0] for r in batch.select(bucket()).distinct().collect())
    folder = f"merge-{version:08d}-{uuid.uuid4().hex}"
    merged = combine(read(spark, root, touched) if touched else None, batch)
    merged.withColumn(BUCKET, bucket()).repartition(BUCKET).write.mode("errorifexists").partitionBy(BUCKET).parquet(f"{root}/{folder}")
    record(spark, root, (version, step, folder, touched, number))
    return True


def record(spark: SparkSession, root: str, entry: tuple) -> None:
    """Make a merge count."""
    spark.createDataFrame([entry], LOG_SCHEMA).coalesce(1).write.mode("append").json(f"{root}/_merges")
