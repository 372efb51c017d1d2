"""Join components that are already known along further links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempora.llm.common import stored
from tempora.operators.components import components


def joined(labels: DataFrame, links: DataFrame) -> DataFrame:
    """Join whole components, given as ``id, component``, along links that lead from one to another."""
    ends = links.join(_named(labels, "a", "ca"), "a", "left").join(_named(labels, "b", "cb"), "b", "left")
    between = components(ends.select(F.coalesce("ca", "a").alias("a"), F.coalesce("cb", "b").alias("b")))
    moved = labels.join(between.select(F.col("id").alias("component"), F.col("component").alias("now")), "component", "left")
    moved = moved.select("id", F.coalesce("now", "component").alias("component"))
    return stored(moved.union(between.join(labels, "id", "left_anti")), "components")


def _named(labels: DataFrame, key: str, value: str) -> DataFrame:
    return labels.select(F.col("id").alias(key), F.col("component").alias(value))
