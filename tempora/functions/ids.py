"""Key allocation: next free ids and dense, repeatable id numbering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def next_ids(versions: DataFrame) -> DataFrame:
    """One row: 1 + the largest id and 1 + the largest entity_id (1 and 1 for an empty table)."""
    return versions.agg(
        (F.coalesce(F.max("id"), F.lit(0)) + 1).cast("bigint").alias("next_id"),
        (F.coalesce(F.max("entity_id"), F.lit(0)) + 1).cast("bigint").alias("next_entity_id"),
    )


def count_below(limits: str, value: Column, n: int) -> Column:
    """How many of up to ``n`` ascending ``limits`` (an array column) lie below ``value``, found by halving; 0 for NULL."""
    steps = F.array(*(F.lit(1 << i) for i in reversed(range(n.bit_length()))))
    further = lambda at, step: F.when(F.get(F.col(limits), at + step - 1) < value, at + step).otherwise(at)
    return F.aggregate(steps, F.lit(0), further)


def dense_ids(
    df: DataFrame,
    key: str,
    groups: tuple[str, ...] | list[str] = (),
    ties: tuple[str, ...] | list[str] = (),
    start: int | DataFrame = 1,
    id_col: str = "id",
    buckets: int | None = None,
) -> DataFrame:
    """Number rows ``start, start+1, ...`` without gaps in the order ``groups, key, ties``.

    A global ``row_number`` would pull every row into one task.  Instead rows
    are cut into ranges that hold similar numbers of rows, each range is
    counted, a running sum over the range counts gives every range its first
    number, and a ``row_number`` inside each range finishes the job.  A value
    so common that it is a limit itself is a range of its own, cut further by
    the first of ``ties``, which has to be a number then.  ``groups`` must be
    few distinct values (a phase, a batch).  The result equals a global
    numbering and does not depend on partitioning or input order, provided
    ``groups, key, ties`` identify a row.

    ``start`` is a number, or a one-row DataFrame with a column ``start``.
    """
    spark = df.sparkSession
    n = buckets or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    groups, ties = list(groups), list(ties)
    k = F.col(key)
    parts = [i / n for i in range(1, n)] or [1.0]
    bounds = df.agg(
        F.percentile_approx(k, parts, 10_000).alias("_cuts"),
        (F.percentile_approx(F.col(ties[0]), parts, 10_000) if ties else F.lit(None)).alias("_ties"),
    )
    if isinstance(start, DataFrame):
        bounds = bounds.crossJoin(start.select(F.col("start").cast("bigint").alias("_start")))
    else:
        bounds = bounds.withColumn("_start", F.lit(int(start)).cast("bigint"))
    below = lambda cuts, c: count_below(cuts, c, n)
    common = F.coalesce(F.get("_cuts", below("_cuts", k)) == k, F.lit(False))
    part = F.when(common & F.col("_ties").isNotNull(), below("_ties", F.col(ties[0]))).otherwise(0) if ties else F.lit(0)
    tagged = df.crossJoin(F.broadcast(bounds)).withColumns({"_b": below("_cuts", k) * 2 + common.cast("int"), "_p": part}).drop("_cuts", "_ties")
    counts = tagged.groupBy(*groups, "_b", "_p").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(*groups, "_b", "_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    within = Window.partitionBy(*groups, "_b", "_p").orderBy(key, *ties)
    renamed = offsets.select(*[F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)], F.col("_b").alias("_ob"), F.col("_p").alias("_op"), "_off")
    cond = [F.col(g).eqNullSafe(F.col(f"_g{i}")) for i, g in enumerate(groups)] + [F.col("_b") == F.col("_ob"), F.col("_p") == F.col("_op")]
    return (
        tagged.join(renamed, cond)
        .withColumn(id_col, (F.col("_start") + F.col("_off") + F.row_number().over(within) - 1).cast("bigint"))
        .drop("_b", "_ob", "_p", "_op", "_off", "_start", *[f"_g{i}" for i in range(len(groups))])
    )
