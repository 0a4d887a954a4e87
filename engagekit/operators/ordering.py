"""Positions and running totals in a global order, without a single-task window.

``Window.orderBy`` with no partition key moves every row to one task. Here the
rows are range-partitioned on the order instead: a window inside each range
gives its running totals, and a table with one row per range supplies the
offsets.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Row groups of intermediate tables. A writer keeps one in memory, which matters for whole texts.
ROW_GROUP_BYTES = 16 << 20


def ranges(df: DataFrame, order: Sequence[Column | str], partitions: int | None = None) -> DataFrame:
    """``df`` cut into ranges of ``order``, numbered in ``__range``.

    The rows are written with their range: Spark samples them to choose the bounds, and
    would choose others each time the plan runs.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return materialize(df.repartitionByRange(n, *order).withColumn("__range", F.spark_partition_id()))


def running_totals(df: DataFrame, order: Sequence[Column | str], sums: Mapping[str, str],
                   partitions: int | None = None) -> DataFrame:
    """Add ``{out: col}`` columns: the inclusive running sum of ``col`` in ``order``.

    ``col`` must be a non-null integer column; ties in ``order`` are summed in an
    arbitrary order, so give a unique order for deterministic totals.
    """
    ranged = ranges(df, order, partitions)
    inside = Window.partitionBy("__range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy("__range").agg(*[F.sum(c).alias(f"__t_{o}") for o, c in sums.items()])
    offsets = totals.select("__range", *[F.coalesce(F.sum(f"__t_{o}").over(before), F.lit(0)).alias(f"__o_{o}") for o in sums])
    return (ranged.withColumns({o: F.sum(c).over(inside) for o, c in sums.items()}).join(offsets, "__range")
            .withColumns({o: (F.col(o) + F.col(f"__o_{o}")).cast("bigint") for o in sums})
            .drop("__range", *[f"__o_{o}" for o in sums]))


def positions(df: DataFrame, order: Sequence[Column | str], out: str,
              partitions: int | None = None) -> DataFrame:
    """Add ``out``: the 0-based position of each row in ``order`` (like
    ``row_number() - 1`` over the whole table)."""
    counted = running_totals(df.withColumn("__one", F.lit(1).cast("bigint")), order, {out: "__one"}, partitions)
    return counted.withColumn(out, F.col(out) - 1).drop("__one")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage, for small results read several times.

    The rows are written as a table in a new folder below the shared checkpoint
    root and read back; unlike ``checkpoint()``, this computes them only once.
    """
    from engagekit.session import new_run_dir
    path = new_run_dir(df.sparkSession, "materialized")
    df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    return df.sparkSession.read.parquet(path)
