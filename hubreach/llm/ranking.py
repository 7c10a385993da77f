"""Row numbers within groups of any size, without a task that holds a whole group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hubreach.plans.workspace import store_table


def unused_name(rows: DataFrame, name: str) -> str:
    """``name`` with as many underscores before it as no column of ``rows`` has."""
    taken = {c.lower() for c in rows.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def row_ranks(rows: DataFrame, by: list[str], order: list[Column], name: str = "rank") -> DataFrame:
    """``rows`` with each row's place, from 0, within its group ``by`` in the given order.

    The rows are sorted over all partitions at once and stored; a row's place is
    its place in its own partition plus the group's rows in earlier partitions,
    so even a group that holds most rows is spread over many tasks.  Null is a
    group like any other.  Ties keep one stored order.  An empty table stays empty.
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [*map(F.col, by), *order]
    placed = rows.repartitionByRange(partitions, *keys).sortWithinPartitions(*keys)
    at = unused_name(rows, "_at")
    placed = store_table(placed.withColumn(at, F.monotonically_increasing_id()), "ranked")
    part = F.shiftright(at, 33)
    runs = placed.groupBy(part.alias("part"), *(F.col(k).alias(f"by_{i}") for i, k in enumerate(by))).agg(F.min(at).alias("first"), F.count("*").alias("n"))
    groups = [f"by_{i}" for i in range(len(by))]
    earlier = Window.partitionBy(*groups).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).alias("runs")
    same = F.shiftright(f"placed.{at}", 33) == F.col("runs.part")
    for key, group in zip(by, groups):
        same &= F.col(f"placed.{key}").eqNullSafe(F.col(f"runs.{group}"))
    rank = F.col(f"placed.{at}") - F.col("runs.first") + F.col("runs.before")
    return placed.alias("placed").join(runs, same).select(*(F.col(f"placed.{c}") for c in rows.columns), rank.alias(name))
