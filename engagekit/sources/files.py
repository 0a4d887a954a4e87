"""Which physical files a table's rows come from, so that loads never skip or repeat any.

A file is known by its path, size and change time together: a file that grew or was
replaced under its old name is a new one.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILE_FIELDS = ("file_path", "file_size", "file_modification_time")
FILE_SCHEMA = "file_path string, file_size bigint, file_modification_time timestamp"


def with_file(rows: DataFrame) -> DataFrame:
    """Add the file of each row as ``FILE_FIELDS``; NULL for rows that no file holds as they are.

    Works on a table or a stream as it was read, before anything else is done with it.
    """
    if set(FILE_FIELDS) <= set(rows.columns):
        return rows
    try:
        return rows.select("*", *[F.col(f"_metadata.{c}").alias(c) for c in FILE_FIELDS])
    except AnalysisException:
        return rows.select("*", *[F.lit(None).cast(t).alias(c) for c, t in (x.split() for x in FILE_SCHEMA.split(", "))])


def not_loaded(rows: DataFrame, loaded: DataFrame | None) -> DataFrame:
    """Rows of ``with_file`` whose file is not among the ``loaded`` ones; rows without a file always stay."""
    return rows if loaded is None else rows.join(loaded.select(*FILE_FIELDS), list(FILE_FIELDS), "left_anti")


def digest(files: DataFrame) -> str:
    """A name for a set of ``files_of`` rows, whatever their order."""
    n, total = files.agg(F.count(F.lit(1)), F.sum(F.xxhash64(*FILE_FIELDS).cast("decimal(38,0)"))).first()
    return f"files-{n}-{total or 0}"


def files_of(rows: DataFrame) -> DataFrame:
    """The distinct files of ``with_file`` rows."""
    return rows.select(*FILE_FIELDS).where(F.col("file_path").isNotNull()).distinct()
