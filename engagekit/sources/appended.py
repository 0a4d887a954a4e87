"""Tables that grow by loads, each of which counts exactly once.

A load's rows are one partition (``__load``) of the table, and count once the log beside it
(``<target>_loads``) names them. A load that stopped before is never read and simply runs
again. For a source that is a table of files, the files already appended are known by path,
size and change time, so new files and new rows of grown files arrive and nothing else does.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from engagekit.sources.files import FILE_FIELDS, FILE_SCHEMA, files_of, not_loaded, with_file

LOAD = "__load"


def loads(spark: SparkSession, target: str) -> DataFrame | None:
    """(source, load_id, partition) of every load that counts, or None before the first."""
    try:
        return spark.read.schema(f"source string, load_id string, {LOAD} string").json(f"{target}_loads")
    except AnalysisException:
        return None


def read_appended(spark: SparkSession, target: str, fmt: str = "parquet", options: Mapping[str, str] | None = None,
                  source: str | None = None) -> DataFrame | None:
    """All rows that count, or those of one ``source``; None before the first load."""
    log = loads(spark, target)
    if log is None:
        return None
    counted = log.where(F.lit(source is None) | (F.col("source") == source)).select(LOAD).distinct()
    return spark.read.format(fmt).options(**dict(options or {})).load(target).join(counted, LOAD, "left_semi").drop(LOAD)


def _write(spark: SparkSession, rows: DataFrame, target: str, source: str, load_id: str, fmt: str,
           options: Mapping[str, str] | None, mode: str, part: str) -> None:
    rows.withColumn(LOAD, F.lit(part)).write.format(fmt).options(**dict(options or {})).mode(mode).partitionBy(LOAD).save(target)
    (spark.createDataFrame([(source, load_id, part)], f"source string, load_id string, {LOAD} string").coalesce(1)
     .write.mode("append").json(f"{target}_loads"))


def replace_rows(spark: SparkSession, rows: DataFrame, target: str, fmt: str = "parquet",
                 options: Mapping[str, str] | None = None) -> None:
    """Replace the whole table by ``rows``."""
    part = f"load-{uuid.uuid4().hex}"
    _write(spark, rows, target, "replaced", part, fmt, options, "overwrite", part)


def append_once(spark: SparkSession, rows: DataFrame, target: str, load_id: str, fmt: str = "parquet",
                options: Mapping[str, str] | None = None, source: str = "", part: str | None = None) -> bool:
    """Append ``rows`` unless ``load_id`` was appended before; returns whether they were.

    Columns follow the order of the rows already there, matched by name.
    """
    log = loads(spark, target)
    if log is not None and not log.where(F.col("load_id") == load_id).isEmpty():
        return False
    existing = read_appended(spark, target, fmt, options)
    if existing is not None:
        rows = rows.select(*existing.columns, *[c for c in rows.columns if c not in existing.columns])
    _write(spark, rows, target, source, load_id, fmt, options, "append", part or f"load-{uuid.uuid4().hex}")
    return True


def append_new(spark: SparkSession, table: DataFrame, target: str, source: str, fmt: str = "parquet",
               options: Mapping[str, str] | None = None) -> bool:
    """Append the rows of ``table`` that no load of this ``source`` has brought yet; returns whether there were any.

    ``table`` is the source as it was read. Unchanged files are skipped without reading them.
    If a known file has changed, all rows are compared with those appended before, repeats
    included.
    """
    log = loads(spark, target)
    rows, known = with_file(table), None
    if log is not None:
        try:
            known = spark.read.schema(f"{FILE_SCHEMA}, {LOAD} string").parquet(f"{target}_files").join(
                log.where(F.col("source") == source).select(LOAD), LOAD, "left_semi")
        except AnalysisException:
            known = None
    fresh = not_loaded(rows, known)
    if fresh.isEmpty():
        return False
    files = files_of(fresh)
    added = fresh.drop(*FILE_FIELDS)
    earlier = read_appended(spark, target, fmt, options, source)
    changed = known is not None and not files.join(known.select("file_path"), "file_path", "left_semi").isEmpty()
    if earlier is not None and (changed or files.isEmpty()):
        added = table.exceptAll(earlier.select(*table.columns))
    part = f"load-{uuid.uuid4().hex}"
    files.withColumn(LOAD, F.lit(part)).write.mode("append").partitionBy(LOAD).parquet(f"{target}_files")
    return append_once(spark, added, target, part, fmt, options, source, part)
