"""Frequency tables, cross tabulations, yearly counts, shares and trend series.

Every operator aggregates first (a partial hash aggregate on each input
partition, then one shuffle of partial counts); running totals, ranks and
shares are windows over the aggregated table, whose size is the number of
observed levels, not the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recallkit.operators.distribution import group_medians


def _pct(num: Column, den: Column) -> Column:
    return F.when(den > 0, F.lit(100.0) * num / den)


def frequency(df: DataFrame, col: str, include_missing: bool = True, count_col: str = "n") -> DataFrame:
    """Count, percent, cumulative count and cumulative percent per level in
    ascending value order, null first.

    With `include_missing`, null is a level in the denominator; otherwise the
    null row keeps its count but has null percent and is left out of the
    denominator and the running totals."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias(count_col))
    ordered = Window.orderBy(F.col(col).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(F.lit(1))
    if include_missing:
        n_in = F.col(count_col)
    else:
        n_in = F.when(F.col(col).isNotNull(), F.col(count_col)).otherwise(F.lit(0))
    total = F.sum(n_in).over(whole)
    cum = F.sum(n_in).over(ordered)
    out = counts.select(
        col,
        F.col(count_col).cast("bigint").alias(count_col),
        F.when(F.lit(include_missing) | F.col(col).isNotNull(), _pct(F.col(count_col), total)).alias("percent"),
        F.when(F.lit(include_missing) | F.col(col).isNotNull(), cum).cast("bigint").alias("cum_n"),
        F.when(F.lit(include_missing) | F.col(col).isNotNull(), _pct(cum, total)).alias("cum_percent"),
    )
    return out


def frequency_by_count(
    df: DataFrame, col: str, with_percent: bool = True, count_col: str = "n"
) -> DataFrame:
    """Levels ranked by count, most frequent first, ties by value ascending
    with null first. `position` numbers the levels from 1; with
    `with_percent`, also percent of all rows and running totals in position
    order (null counted as a level)."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).cast("bigint").alias(count_col))
    order = [F.col(count_col).desc(), F.col(col).asc_nulls_first()]
    ranked = counts.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
    if not with_percent:
        return ranked.select(col, count_col, "position")
    total = F.sum(count_col).over(Window.partitionBy(F.lit(1)))
    cum = F.sum(count_col).over(Window.orderBy("position").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return ranked.select(
        col,
        count_col,
        _pct(F.col(count_col), total).alias("percent"),
        cum.cast("bigint").alias("cum_n"),
        _pct(cum, total).alias("cum_percent"),
        "position",
    )


def crosstab_list(df: DataFrame, row: str, col: str, count_col: str = "n") -> DataFrame:
    """Counts of observed (row, col) pairs, nulls as values, most frequent
    first; ties by row then col ascending, nulls first."""
    counts = df.groupBy(row, col).agg(F.count(F.lit(1)).cast("bigint").alias(count_col))
    order = [F.col(count_col).desc(), F.col(row).asc_nulls_first(), F.col(col).asc_nulls_first()]
    return counts.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def count_by_period(df: DataFrame, period: str, count_col: str = "n") -> DataFrame:
    """Rows per period with each period's percent of the rows with a
    non-null period; a null period keeps its count with null percent."""
    return frequency(df, period, include_missing=False, count_col=count_col).select(period, count_col, "percent")


def summarize_counts(counts: DataFrame, period: str = "date1year", count_col: str = "n") -> DataFrame:
    """n, mean, sample standard deviation, min and max of per-period counts
    over the non-null periods."""
    c = F.col(count_col)
    return counts.where(F.col(period).isNotNull()).agg(
        F.count(F.lit(1)).cast("bigint").alias("years"),
        F.avg(c).alias("mean_n"),
        F.stddev_samp(c).alias("sd_n"),
        F.min(c).cast("bigint").alias("min_n"),
        F.max(c).cast("bigint").alias("max_n"),
    )


def stack_levels(df: DataFrame, dims: Sequence[str], keep: Sequence[str], name: str = "dimension") -> DataFrame:
    """One row per input row and dimension: (keep..., name, level) with the
    dimension's value as text. One scan feeds all dimensions."""
    return df.select(*keep, *[F.col(d).cast("string").alias(d) for d in dims]).unpivot(
        list(keep), list(dims), name, "level"
    )


def crosstab_many(df: DataFrame, period: str, dims: Sequence[str], count_col: str = "n") -> DataFrame:
    """Year-by-category counts for several dimensions in one pass. percent is
    of the dimension's rows with non-null period and level; pairs with a null
    period or level keep their count with null percent."""
    stacked = stack_levels(df, dims, [period])
    counts = stacked.groupBy("dimension", period, "level").agg(F.count(F.lit(1)).cast("bigint").alias(count_col))
    valid = F.col(period).isNotNull() & F.col("level").isNotNull()
    den = F.sum(F.when(valid, F.col(count_col)).otherwise(F.lit(0))).over(Window.partitionBy("dimension"))
    return counts.select(
        "dimension", period, "level", count_col, F.when(valid, _pct(F.col(count_col), den)).alias("percent")
    )


def share_within_period(
    df: DataFrame, period: str, group: str, count_col: str = "n", share_col: str = "share"
) -> DataFrame:
    """Each group's share of its period: 100 * n / rows of the period with a
    non-null group. Null group rows keep n with null share; nulls in the
    period column form a period of their own."""
    counts = df.groupBy(period, group).agg(F.count(F.lit(1)).cast("bigint").alias(count_col))
    den = F.sum(F.when(F.col(group).isNotNull(), F.col(count_col)).otherwise(F.lit(0))).over(
        Window.partitionBy(period)
    )
    return counts.select(
        period, group, count_col, F.when(F.col(group).isNotNull(), _pct(F.col(count_col), den)).alias(share_col)
    )


def share_by_period_each_dimension(
    df: DataFrame, period: str, dims: Sequence[str], count_col: str = "n", share_col: str = "share"
) -> DataFrame:
    """For several dimensions at once, each level's share of its period, over
    rows with non-null period and level (the table behind stacked bars)."""
    stacked = stack_levels(df, dims, [period]).where(F.col(period).isNotNull() & F.col("level").isNotNull())
    counts = stacked.groupBy("dimension", period, "level").agg(F.count(F.lit(1)).cast("bigint").alias(count_col))
    den = F.sum(count_col).over(Window.partitionBy("dimension", period))
    return counts.select("dimension", period, "level", count_col, _pct(F.col(count_col), den).alias(share_col))


def trend_series(df: DataFrame, period: str, groupings: Sequence[str], count_col: str = "n") -> DataFrame:
    """Ordered (grouping, level, period, n) points: counts per level and
    period for each grouping, numbered by level then period, nulls first.
    Periods without rows have no point."""
    stacked = stack_levels(df, groupings, [period], name="grouping")
    counts = stacked.groupBy("grouping", "level", period).agg(F.count(F.lit(1)).cast("bigint").alias(count_col))
    w = Window.partitionBy("grouping").orderBy(F.col("level").asc_nulls_first(), F.col(period).asc_nulls_first())
    return counts.select(
        "grouping", "level", period, count_col, F.row_number().over(w).cast("int").alias("position")
    )


def entity_history(
    events: DataFrame,
    entity: str,
    period: str,
    value: str,
    level: str,
    flagged_level: str,
) -> DataFrame:
    """Per (entity, period): events, events at `flagged_level` of `level`, the
    sorted distinct levels as text, and the count and exact median of `value`;
    beside them the entity's totals over all periods (events, periods, first
    and last period) to pick out repeat entities.

    The median comes from (entity, period, value) counts, so an entity that
    holds a large share of the events is reduced before its one shuffle and
    never gathered whole; the per-entity window runs over the aggregated
    periods only. `level` should have few values (such as a hazard class):
    its distinct values are listed per (entity, period)."""
    counts = events.groupBy(entity, period).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col(level) == F.lit(flagged_level)).alias("flagged_events"),
        F.array_sort(F.collect_set(level)).alias("_levels"),
    )
    med = group_medians(events.select(entity, period, value), value, [entity, period]).select(
        entity, period, F.col("n").alias("n_values"), F.col("median").alias("median_value")
    )
    # A null entity is a group of its own, so the keys match null-safe.
    keys = [counts[entity].eqNullSafe(med[entity]), counts[period].eqNullSafe(med[period])]
    joined = counts.join(med, keys, "inner").drop(med[entity]).drop(med[period])
    whole = Window.partitionBy(entity)
    return joined.select(
        entity,
        period,
        F.col("events").cast("bigint").alias("events"),
        F.col("flagged_events").cast("bigint").alias("flagged_events"),
        F.when(F.size("_levels") > 0, F.array_join("_levels", ", ")).alias("levels"),
        F.col("n_values").cast("bigint").alias("n_values"),
        F.col("median_value"),
        F.sum("events").over(whole).cast("bigint").alias("entity_events"),
        F.count(F.lit(1)).over(whole).cast("bigint").alias("entity_periods"),
        F.min(period).over(whole).alias("first_period"),
        F.max(period).over(whole).alias("last_period"),
    )
