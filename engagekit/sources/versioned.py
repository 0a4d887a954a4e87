"""Whole-table versions for merge targets on plain file formats.

Parquet has no MERGE, so a merged table is written as a new version folder and
then recorded in an append-only commit log (``<root>/_commits``: version,
step, path). Readers take the highest logged version. Every write goes to a
fresh folder, so nothing is ever overwritten or deleted: a crash between the
write and the log entry leaves an unlogged folder that readers ignore, and the
step is simply run again. Table formats with native MERGE (Delta, Iceberg)
make this unnecessary.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_SCHEMA = "version bigint, step string, path string"


def new_attempt() -> str:
    return uuid.uuid4().hex


def committed(spark: SparkSession, root: str) -> DataFrame | None:
    """The commit log (version, step, path) or None if nothing was committed yet."""
    try:
        return spark.read.schema(LOG_SCHEMA).json(f"{root}/_commits")
    except AnalysisException:
        return None


def _latest_entry(spark: SparkSession, root: str, step: str | None = None, prefix: str = ""):
    log = committed(spark, root)
    if log is None:
        return None
    log = log.where(F.col("step").startswith(prefix))
    if step is not None:
        log = log.where(F.col("step") == step)
    return log.orderBy(F.col("version").desc()).first()


def latest_version(spark: SparkSession, root: str, prefix: str = "") -> int | None:
    """The highest version, among those of steps that begin with ``prefix``."""
    entry = _latest_entry(spark, root, prefix=prefix)
    return None if entry is None else entry["version"]


def step_version(spark: SparkSession, root: str, step: str) -> int | None:
    """Version that committed ``step``, if any (steps are idempotency keys)."""
    entry = _latest_entry(spark, root, step)
    return None if entry is None else entry["version"]


def read_version(spark: SparkSession, root: str, version: int, fmt: str = "parquet") -> DataFrame:
    path = committed(spark, root).where(F.col("version") == version).first()["path"]
    return spark.read.format(fmt).load(path)


def read_latest(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame | None:
    entry = _latest_entry(spark, root)
    return None if entry is None else spark.read.format(fmt).load(entry["path"])


def commit(spark: SparkSession, root: str, version: int, step: str, df: DataFrame,
           fmt: str = "parquet", attempt: str | None = None) -> str:
    """Write ``df`` to a new folder and log it as ``version``, the result of ``step``."""
    path = f"{root}/version-{version:08d}-{attempt or new_attempt()}"
    df.write.format(fmt).mode("errorifexists").save(path)
    (spark.createDataFrame([(version, step, path)], LOG_SCHEMA)
     .coalesce(1).write.mode("append").json(f"{root}/_commits"))
    return path
