"""Fitted decision trees as rules that people can read and Spark can apply."""

from __future__ import annotations

import functools
import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LeafRule:
    """A leaf: numbers above and at most a bound, category columns within a set of labels, and the class."""

    above: Mapping[str, float] = field(default_factory=dict)
    up_to: Mapping[str, float] = field(default_factory=dict)
    within: Mapping[str, tuple[str, ...]] = field(default_factory=dict)
    prediction: int = 0

    def condition(self) -> Column:
        """True for the rows that the leaf holds."""
        parts = ([F.col(c) > x for c, x in self.above.items()] + [F.col(c) <= x for c, x in self.up_to.items()]
                 + [F.col(c).isin(*labels) for c, labels in self.within.items()])
        return functools.reduce(operator.and_, parts, F.lit(True))


def leaf_rules(spark: SparkSession, path: str, features: Sequence[str],
               categories: Mapping[str, Sequence[str]]) -> list[LeafRule]:
    """The rules of the tree saved at ``path``, from its left to its right leaf.

    ``features`` names the columns in the order of the tree's vector; ``categories`` gives the
    labels of those that are categories, in the order of their indexes. Every row meets
    exactly one rule.
    """
    nodes = {n.id: n for n in spark.read.parquet(f"{path}/data").collect()}

    def walk(node, rule: LeafRule) -> list[LeafRule]:
        if node.leftChild < 0:
            return [replace(rule, prediction=int(node.prediction))]
        name, values = features[node.split.featureIndex], node.split.leftCategoriesOrThreshold
        if name in categories:
            left = {categories[name][int(v)] for v in values}
            sides = [replace(rule, within={**rule.within, name: tuple(x for x in rule.within[name] if (x in left) == inside)})
                     for inside in (True, False)]
        else:
            # The bound of a deeper split is always the tighter one.
            sides = [replace(rule, up_to={**rule.up_to, name: values[0]}), replace(rule, above={**rule.above, name: values[0]})]
        return walk(nodes[node.leftChild], sides[0]) + walk(nodes[node.rightChild], sides[1])

    return walk(nodes[0], LeafRule(within={c: tuple(labels) for c, labels in categories.items()}))


def save_tree(model: DecisionTreeClassificationModel, path: str) -> str:
    """Save a fitted tree to the new folder ``path``, where ``leaf_rules`` reads it."""
    model.write().save(path)
    return path
