"""Approximate summaries for inputs too large for exact answers to be worth it.

These use Spark's mergeable sketches (a quantile summary and HyperLogLog++),
which aggregate partially on every partition and merge in the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Quantile sketch accuracy: relative rank error about 1 / ACCURACY.
ACCURACY = 10000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def approx_quantiles(df: DataFrame, value: str, percents: Sequence[int]) -> DataFrame:
    """(percent, value): observed values whose rank error is far below 1%."""
    probs = [p / 100.0 for p in percents]
    q = df.agg(F.percentile_approx(F.col(value), probs, ACCURACY).alias("_q"))
    return q.select(
        F.posexplode("_q").alias("_i", "_v")
    ).select(
        F.element_at(F.array(*[F.lit(p) for p in percents]), F.col("_i") + 1).cast("int").alias("percent"),
        F.col("_v").cast("double").alias("value"),
    )


def approx_quartiles_by(df: DataFrame, value: str, by: str) -> DataFrame:
    """Per group with at least one value: exact n and approximate quartiles."""
    g = df.where(F.col(value).isNotNull()).groupBy(by).agg(
        F.count(value).cast("bigint").alias("n"), F.percentile_approx(F.col(value), [0.25, 0.5, 0.75], ACCURACY).alias("_q")
    )
    return g.select(
        by, "n", *[F.col("_q")[i].cast("double").alias(name) for i, name in enumerate(["q25", "q50", "q75"])]
    )


def approx_distinct_by(df: DataFrame, value: str, by: str, distinct_col: str, count_col: str) -> DataFrame:
    """Per group: approximate distinct non-null values and the exact row count."""
    return df.groupBy(by).agg(
        F.approx_count_distinct(value, DISTINCT_RSD).cast("bigint").alias(distinct_col),
        F.count(F.lit(1)).cast("bigint").alias(count_col),
    )
