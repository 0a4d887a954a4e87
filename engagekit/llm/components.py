"""Connected components of a link table by Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from engagekit.operators.ordering import materialize


def _star(links: DataFrame) -> DataFrame:
    """Hang the larger neighbours of every node, and the node itself, on its smallest neighbour."""
    both = links.union(links.select("b", "a"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
    return (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
            .where("a != b").distinct())


def _shrink(links: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them. ``links`` has a > b."""
    least = links.groupBy("a").agg(F.min("b").alias("root"))
    return (links.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("root").alias("b"))
            .where("a != b").distinct())


def components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links`` (two columns of one type; loops and nulls
    are ignored). A component's id is its smallest node. Alternating star steps halve
    distances, so long chains take few rounds; each round is written and read back."""
    a, b = links.columns
    now = materialize(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a != b").distinct())
    mark = None
    while True:
        now = materialize(_shrink(_star(now)))
        found = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == mark:
            break
        mark = found
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        now.select("b", "b").distinct())
