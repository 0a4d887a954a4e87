"""Table readers.

``load_table`` opens one of the platform tables stored as ``<base>/<name>.parquet``.
``read_table`` opens any named table through a configurable data source, so a
warehouse connector (with its credentials option) can replace Parquet without
code changes. ``read_selected`` asks the source for only some columns and rows:
the projection and the predicate reach the scan (``PushedFilters`` /
``ReadSchema`` in the plan), so storage skips the rest.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One platform table from a folder of ``<name>.parquet`` files."""
    return spark.read.parquet(table_path(base, name))


def read_table(spark: SparkSession, name: str, fmt: str = "parquet",
               options: Mapping[str, str] | None = None,
               credentials_file: str | None = None) -> DataFrame:
    """Open a table by name or path through any data source.

    ``credentials_file`` is passed as the ``credentialsFile`` option, which is how
    warehouse connectors take a service-account key.
    """
    reader = spark.read.format(fmt).options(**dict(options or {}))
    if credentials_file:
        reader = reader.option("credentialsFile", credentials_file)
    return reader.load(name)


def read_selected(spark: SparkSession, name: str, columns: Sequence[str],
                  where: Column | str | None = None, fmt: str = "parquet",
                  options: Mapping[str, str] | None = None) -> DataFrame:
    """Only ``columns`` (in that order) of the rows meeting ``where``."""
    df = read_table(spark, name, fmt, options)
    if where is not None:
        df = df.where(where)
    return df.select(*columns)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per text line, column ``line``."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_pairs(spark: SparkSession, path: str, key_type: str = "int",
               value_type: str = "int", names: Sequence[str] = ("key", "value")) -> DataFrame:
    """First two comma-separated fields of each line of headerless files.

    Every comma splits (no quoting), extra fields are ignored, an empty field is NULL,
    and any other field that does not read as its type fails the job.
    """
    parts = F.transform(F.split(F.col("value"), ","), lambda field: F.nullif(field, F.lit("")))

    def strict(field, type_name: str, name: str):
        # Fails the job on a field that does not read as the type, ANSI mode or not.
        value = field.try_cast(type_name)
        bad = F.concat(F.lit(f"{name} is not {type_name}: "), field)
        return F.when(field.isNotNull() & value.isNull(), F.raise_error(bad).cast(type_name)) \
            .otherwise(value).alias(name)

    return spark.read.text(path).select(
        strict(parts.getItem(0), key_type, names[0]),
        strict(parts.getItem(1), value_type, names[1]),
    )


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None,
             strict_header: bool = True) -> DataFrame:
    """CSV files with a header row.

    With a schema, the header names are checked against it (``enforceSchema``
    off), so files whose columns are reordered or renamed are rejected instead of
    being read by position. Without one, types are inferred.
    """
    reader = spark.read.option("header", "true")
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", str(not strict_header).lower())
        if strict_header:
            reader = reader.option("mode", "FAILFAST")
    else:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def from_rows(spark: SparkSession, rows: Sequence[tuple], schema: StructType | str) -> DataFrame:
    """A small table from rows that the program holds: lookup lists, coefficients, rules."""
    return spark.createDataFrame(list(rows), schema)
