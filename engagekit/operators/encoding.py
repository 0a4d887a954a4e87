"""Category encoding and repeatable splits, as plain DataFrame operations.

A *frequency dictionary* numbers each column's distinct values (as decimal
text) from 0 by falling row count, ties by the text in code-point order, the
same order MLlib's ``StringIndexer`` uses. It is a DataFrame
(column_name, label, index, rows), so it can be saved next to a model and
reused to encode new rows: an unseen value then has no index.

Dictionaries are applied by a join, which Spark turns into a broadcast when they
are small.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from engagekit.operators.ordering import materialize, positions


def as_label(c: Column | str) -> Column:
    """A category value as its decimal text, the form dictionaries store."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("string")


def frequency_dictionary(df: DataFrame, cols: Sequence[str], null_last: bool = False) -> DataFrame:
    """(column_name, label, index double, rows bigint) for every value of ``cols``.

    With ``null_last`` a NULL value is a category of its own, ranked after all
    values; otherwise NULLs get no index.
    """
    labels = df.select(*[as_label(c).alias(c) for c in cols]).unpivot(
        [], list(cols), "column_name", "label")
    if not null_last:
        labels = labels.where(F.col("label").isNotNull())
    counts = materialize(labels.groupBy("column_name", "label").agg(F.count(F.lit(1)).alias("rows"))
                         .withColumn("__null", F.col("label").isNull()))
    order = [F.col("__null").asc(), F.col("rows").desc(), F.col("label").asc()]
    # Number all (column, value) rows in one global order, range by range; a
    # value's index is its position minus the first position of its column.
    ranked = positions(counts, [F.col("column_name").asc(), *order], "__pos")
    starts = ranked.groupBy("column_name").agg(F.min("__pos").alias("__start"))
    ranked = ranked.join(starts, "column_name").withColumn("index", F.col("__pos") - F.col("__start"))
    return materialize(ranked.select("column_name", "label", F.col("index").cast("double").alias("index"), "rows"))


def dictionary_sizes(dictionary: DataFrame) -> dict[str, int]:
    """Number of categories per column (driver-side, one row per column)."""
    return {r[0]: r[1] for r in dictionary.groupBy("column_name").count().collect()}


def _invalid(value: Column, src: str, size: int, handle_invalid: str) -> Column:
    """What a value without an index becomes: NULL, index ``size``, or an error."""
    if handle_invalid == "null":
        return value
    if handle_invalid == "keep":
        return F.coalesce(value, F.lit(float(size)))
    if handle_invalid == "error":
        message = F.concat(F.lit(f"no index for {src} = "), F.coalesce(as_label(src), F.lit("NULL")))
        return F.when(value.isNull(), F.raise_error(message).cast("double")).otherwise(value)
    raise ValueError(f"handle_invalid must be null, keep or error, not {handle_invalid!r}")


def index_columns(df: DataFrame, dictionary: DataFrame, cols: Mapping[str, str],
                  sizes: Mapping[str, int] | None = None, handle_invalid: str = "null") -> DataFrame:
    """Add an index column per ``{source: output}``.

    A NULL source value gets the dictionary's NULL category if it has one.
    Values with no index (unseen, or NULL without a NULL category) become NULL
    (``handle_invalid="null"``), the index after the last one (``"keep"``, like
    ``StringIndexer(handleInvalid="keep")``), or fail the job (``"error"``).
    """
    sizes = dict(sizes) if sizes is not None else dictionary_sizes(dictionary)
    order = [*df.columns, *[out for out in cols.values() if out not in df.columns]]
    values = {}
    for i, (src, out) in enumerate(cols.items()):
        part = dictionary.where(F.col("column_name") == src).select(
            F.col("label").alias(f"__label{i}"), F.col("index").alias(f"__index{i}"))
        df = df.join(part, as_label(src).eqNullSafe(F.col(f"__label{i}")), "left")
        values[out] = _invalid(F.col(f"__index{i}"), src, sizes.get(src, 0), handle_invalid)
    return df.withColumns(values).select(*order)


def decode_index(df: DataFrame, dictionary: DataFrame, column: str, index_col: str,
                 out: str) -> DataFrame:
    """Add ``out``: the label that ``index_col`` stands for in ``column``'s dictionary."""
    part = dictionary.where(F.col("column_name") == column).select(
        F.col("index").alias("__index"), F.col("label").alias("__label"))
    return (df.join(part, F.col(index_col).cast("double") == F.col("__index"), "left")
            .withColumn(out, F.col("__label")).drop("__index", "__label"))


def one_hot(index: Column | str, categories: int) -> Column:
    """``categories - 1`` slots with 1.0 at the index; the last index and an
    unknown (NULL) index are all zeros."""
    index = F.col(index) if isinstance(index, str) else index
    slots = categories - 1
    if slots <= 0:
        return F.array().cast("array<double>")
    return F.transform(F.sequence(F.lit(0), F.lit(slots - 1)),
                       lambda i: F.when(i.cast("double") == index, F.lit(1.0)).otherwise(F.lit(0.0)))


def keyed_fraction(key: Column | str, seed: int | str) -> Column:
    """A number in [0, 1) fixed by (seed, key): the first 8 hex digits of
    MD5('seed:key') read as an unsigned integer, divided by 2^32."""
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint").cast("double") / F.lit(2.0 ** 32)


def keyed_split(df: DataFrame, key: str, train_weight: float, seed: int | str = 42,
                out: str = "split", names: tuple[str, str] = ("train", "holdout")) -> DataFrame:
    """Label each row train or holdout by a hash of its key.

    Rows sharing a key land on the same side, and the result depends neither on
    partitioning nor on row order, unlike ``randomSplit``.
    """
    return df.withColumn(out, F.when(keyed_fraction(key, seed) < F.lit(train_weight),
                                     F.lit(names[0])).otherwise(F.lit(names[1])))
