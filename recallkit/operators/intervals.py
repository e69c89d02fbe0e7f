"""Confidence intervals of quantiles, without assumptions about the distribution.

The number of sampled values below the true quantile follows a binomial
distribution, so its quantiles give the ranks of the two values that enclose the
true one. This is where resampling the rows ever more often would lead, without
drawing any. Everything comes from counts per distinct value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallkit.functions.stats import binomial_at_most
from recallkit.operators.distribution import midranks_of_values, summarize_values, value_counts
from recallkit.operators.order import beside_groups


def quantile_intervals(df: DataFrame, value: str, by: Sequence[str] = (), percent: int = 50, confidence: float = 0.95) -> DataFrame:
    """(by..., n, estimate, lower, upper): per group the number of values, their quantile,
    and an interval that holds the true one with at least the given confidence.

    A bound is null where the group has too few values for it: a median needs six at
    95 %. Null values are left out, and a group without others has no row. A null
    group key forms a group of its own.
    """
    by, chance, tail = list(by), percent / 100, (1 - confidence) / 2
    counts = value_counts(df.where(F.col(value).isNotNull()), value, by)
    groups = summarize_values(counts, value, by, (percent,)).where("n > 0").select(*by, "n", F.col(f"q{percent}").alias("estimate"))
    ranked = midranks_of_values(counts, value, by)
    upto = F.round(F.col("midrank") + (F.col("t") - 1) / 2.0).cast("bigint")  # values up to and including this one
    ranked = beside_groups(ranked.select(*by, F.col(value).alias("_value"), upto.alias("_upto")), groups, by)
    n, v = F.col("n"), F.col("_value")
    ranked = ranked.select(
        *by, "n", "estimate", v,
        ((binomial_at_most(F.col("_upto"), n, chance) > tail) & (binomial_at_most(F.lit(0), n, chance) <= tail)).alias("_lower"),
        (binomial_at_most(F.col("_upto") - 1, n, chance) >= 1 - tail).alias("_upper"),
    )
    found = ranked.groupBy(*by).agg(
        F.first("n").alias("n"), F.first("estimate").alias("estimate"),
        F.min(F.when(F.col("_lower"), v)).alias("lower"), F.min(F.when(F.col("_upper"), v)).alias("upper"),
    )
    return found.where("n > 0")
