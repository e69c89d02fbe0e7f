"""Exact positions and running totals in an order, over tables of any size.

Rows are dealt to tasks by ranges of their order and sorted inside them, so that a row's
position is its place in its range plus the rows of all ranges before it. Only the sizes
of the ranges, one number for each task, are summed up in one place. Running totals work
in the same way.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recallkit.sources.tables import stored

#: monotonically_increasing_id puts the number of the partition above this many bits.
_ROW_BITS = 33


def with_position(df: DataFrame, *order: Column, name: str = "position") -> DataFrame:
    """`df` with each row's position from 1 in the given order. Rows that are equal in it
    take neighbouring positions in any order."""
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = stored(ranged.withColumn("_id", F.monotonically_increasing_id()))
    rows = rows.withColumn("_range", F.shiftright("_id", _ROW_BITS))
    sizes = rows.groupBy("_range").agg(F.count("*").alias("_n"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row for each range
    starts = stored(sizes.select("_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start")))
    within = F.col("_id").bitwiseAND((1 << _ROW_BITS) - 1) + 1
    return rows.join(F.broadcast(starts), "_range").withColumn(name, F.col("_start") + within).drop("_id", "_range", "_start")


def beside_groups(df: DataFrame, groups: DataFrame, keys: Sequence[str]) -> DataFrame:
    """`df` with the other columns of the row of `groups` that has its keys. A null key is a
    key like any other; without keys, `groups` has one row, which goes with all."""
    if not keys:
        return df.join(F.broadcast(groups))
    renamed = groups.withColumnsRenamed({k: f"_g_{k}" for k in keys})
    return df.join(renamed, reduce(and_, (df[k].eqNullSafe(renamed[f"_g_{k}"]) for k in keys))).drop(*[f"_g_{k}" for k in keys])


def with_running_total(df: DataFrame, amount: str, order: str, by: Sequence[str] = (), name: str = "running") -> DataFrame:
    """`df` with the sum of `amount` over the rows of its group `by` up to and including its
    own, in order of the column `order`, nulls first. Its values must differ within a group.

    A group of any size is spread over many tasks. Each sums up a range of it."""
    by = list(by)
    rows = stored(df.repartitionByRange(*by, order).withColumn("_range", F.spark_partition_id()))
    totals = rows.groupBy("_range", *by).agg(F.sum(amount).alias("_total"))
    earlier = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # one row for each range
    starts = stored(totals.select("_range", *by, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_start")))
    within = Window.partitionBy("_range", *by).orderBy(F.col(order).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = beside_groups(rows.withColumn("_within", F.sum(amount).over(within)), starts, ["_range", *by])
    return rows.withColumn(name, F.col("_start") + F.col("_within")).drop("_range", "_start", "_within")
