"""Writers: pair text files, text reports and TSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_pairs(df: DataFrame, key: str, value: str, path: str) -> None:
    """Write ``(key,value)`` text lines; fails if ``path`` exists.

    A sorted input keeps its order across the part files, because a global sort
    range-partitions the rows and part files are numbered in range order.
    """
    (df.select(F.format_string("(%s,%d)", F.col(key), F.col(value)).alias("value"))
     .write.mode("errorifexists").text(path))


def read_pairs_text(spark: SparkSession, path: str, key: str, value: str) -> DataFrame:
    """Parse ``(key,value)`` lines written by ``write_pairs`` (keys without commas)."""
    pattern = r"^\((.*),(-?[0-9]+)\)$"
    return spark.read.text(path).select(
        F.regexp_extract("value", pattern, 1).alias(key),
        F.regexp_extract("value", pattern, 2).cast("bigint").alias(value))


def write_lines(df: DataFrame, path: str, col: str = "line") -> None:
    """Write one text line per row of ``col``; fails if ``path`` exists."""
    df.select(F.col(col).alias("value")).write.mode("errorifexists").text(path)


def export_tsv(df: DataFrame, path: str) -> None:
    """Tab-separated text with a header row, one part file per partition.

    Values are written untrimmed (the CSV writer trims by default), a NULL as an
    empty field and an empty string as a quoted empty field; the folder must be new.
    """
    (df.write.mode("errorifexists")
     .option("sep", "\t").option("header", "true")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("encoding", "UTF-8")
     .csv(path))


def read_tsv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read an ``export_tsv`` folder back with every column as a string.

    The parser yields ``nullValue`` for an unquoted empty field and the empty
    string for a quoted one (``""``); setting ``nullValue`` to a character that
    text never holds keeps the two apart: empty fields are NULL, ``""`` is ''.
    """
    schema = ", ".join(f"`{c}` string" for c in columns)
    return (spark.read.schema(schema)
            .option("sep", "\t").option("header", "true").option("multiLine", "true")
            .option("nullValue", "\u0000")
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .option("enforceSchema", "false")
            .csv(path))
