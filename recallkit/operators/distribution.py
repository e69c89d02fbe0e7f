"""Exact distribution statistics computed from value counts.

Every statistic here is derived from a `(group..., value, count)` table: one
partially aggregated shuffle turns any number of rows into one row per
distinct value of each group. Running counts are then windows over those
distinct values, so a group holding a third of all rows costs no more than
its number of distinct values. For a duration in days that number is bounded
by the span of the calendar, whatever the input size. Numbers with fractions can
have as many distinct values as rows; their running counts are summed up over
ranges of the values by many tasks (see `order`).

Quantiles follow type 2 of Hyndman and Fan (1996): with n sorted values and
n * p = j + g, take x[j+1] if g > 0, else the mean of x[j] and x[j+1]; p = 0
and p = 1 give the minimum and maximum. g = 0 is decided in whole numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recallkit.operators.order import beside_groups, with_running_total
from recallkit.sources.tables import stored

CNT = "_cnt"


def value_counts(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """(by..., value, _cnt): rows per distinct value of each group, the null
    value included as a row of its own."""
    return df.groupBy(*by, value).agg(F.count(F.lit(1)).alias(CNT))


def is_continuous(df: DataFrame, value: str) -> bool:
    """Whether a column holds numbers with fractions, which may have any number of distinct values."""
    return isinstance(df.schema[value].dataType, (T.DoubleType, T.FloatType, T.DecimalType))


def _quantile_ranks(n: Column, percent: int) -> tuple[Column, Column]:
    """1-based ranks (k1, k2) whose values average to the type-2 quantile."""
    if percent <= 0:
        return F.lit(1).cast("bigint"), F.lit(1).cast("bigint")
    if percent >= 100:
        return n, n
    num = n * F.lit(percent)
    j = ((num - F.pmod(num, F.lit(100))) / F.lit(100)).cast("bigint")
    exact = F.pmod(num, F.lit(100)) == 0
    return F.when(exact, j).otherwise(j + 1), j + 1


def qcol(percent: int) -> str:
    return f"q{percent}"


def summarize_values(
    vc: DataFrame,
    value: str,
    by: Sequence[str] = (),
    percents: Sequence[int] = (),
    cnt: str = CNT,
) -> DataFrame:
    """One row per group of a value-count table with:

    n (non-null values), nmiss (nulls), mean, var and std (sample, need n >= 2),
    min, max, mode (smallest most frequent value, null unless it occurs twice)
    and q<percent> for each requested percent (type-2 quantiles)."""
    by = list(by)
    v = F.col(value)
    c = F.col(cnt)
    nn = F.when(v.isNotNull(), c).otherwise(F.lit(0))
    totals = {"_n": F.sum(nn), "_sum": F.sum(nn * v.cast("double")), "_maxcnt": F.max(F.when(v.isNotNull(), c))}
    if is_continuous(vc, value):
        counted = with_running_total(vc.select(*by, v, c, nn.alias("_nn")), "_nn", value, by, "_cum")
        groups = vc.groupBy(*by).agg(*[total.alias(name) for name, total in totals.items()])
        enriched = beside_groups(counted, groups.withColumn("_mean", F.try_divide("_sum", "_n")), by)
    else:
        part = Window.partitionBy(*by) if by else Window.partitionBy()
        running = part.orderBy(v.asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        mean = F.try_divide(totals["_sum"].over(part), totals["_n"].over(part)).alias("_mean")
        enriched = vc.select(*by, v, c, F.sum(nn).over(running).alias("_cum"), totals["_n"].over(part).alias("_n"), totals["_maxcnt"].over(part).alias("_maxcnt"), mean)
    n = F.col("_n")
    cum = F.col("_cum")
    aggs = [
        F.coalesce(F.max("_n"), F.lit(0)).cast("bigint").alias("n"),
        F.coalesce(F.sum(F.when(v.isNull(), c).otherwise(F.lit(0))), F.lit(0)).cast("bigint").alias("nmiss"),
        F.max("_mean").alias("mean"),
        F.sum(F.when(v.isNotNull(), c * (v.cast("double") - F.col("_mean")) ** 2)).alias("_ss"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
        F.min(F.when(v.isNotNull() & (c == F.col("_maxcnt")), v)).alias("_mode"),
        F.max("_maxcnt").alias("_maxcnt"),
    ]
    for p in percents:
        k1, k2 = _quantile_ranks(n, p)
        aggs.append(F.min(F.when(v.isNotNull() & (cum >= k1), v)).alias(f"_x1_{p}"))
        aggs.append(F.min(F.when(v.isNotNull() & (cum >= k2), v)).alias(f"_x2_{p}"))
    out = enriched.groupBy(*by).agg(*aggs)
    var = F.when(F.col("n") >= 2, F.col("_ss") / (F.col("n") - 1))
    cols = [
        *by,
        "n",
        "nmiss",
        F.when(F.col("n") > 0, F.col("mean")).alias("mean"),
        var.alias("var"),
        F.sqrt(var).alias("std"),
        "min",
        "max",
        F.when(F.col("_maxcnt") >= 2, F.col("_mode")).alias("mode"),
    ]
    for p in percents:
        x1 = F.col(f"_x1_{p}").cast("double")
        x2 = F.col(f"_x2_{p}").cast("double")
        cols.append(((x1 + x2) / 2.0).alias(qcol(p)))
    return out.select(*cols)


def quantile_table(df: DataFrame, value: str, percents: Sequence[int], by: Sequence[str] = ()) -> DataFrame:
    """Long form: (by..., percent, value) exact type-2 quantiles of the
    non-null values of each group."""
    s = summarize_values(value_counts(df, value, by), value, by, percents)
    stacked = s.select(
        *by,
        F.explode(F.array(*[F.struct(F.lit(p).alias("percent"), F.col(qcol(p)).alias("value")) for p in percents])).alias(
            "_q"
        ),
    )
    return stacked.select(*by, F.col("_q.percent").cast("int").alias("percent"), F.col("_q.value").alias(value))


def basic_measures(df: DataFrame, value: str) -> DataFrame:
    """n, nmiss, missing_percent, mean, median, mode, std, variance, range and
    iqr of one numeric column."""
    s = summarize_values(value_counts(df, value), value, (), (25, 50, 75))
    total = F.col("n") + F.col("nmiss")
    return s.select(
        "n",
        "nmiss",
        F.when(total > 0, F.lit(100.0) * F.col("nmiss") / total).alias("missing_percent"),
        "mean",
        F.col(qcol(50)).alias("median"),
        F.col("mode").cast("bigint").alias("mode"),
        "std",
        F.col("var").alias("variance"),
        (F.col("max") - F.col("min")).cast("bigint").alias("range"),
        (F.col(qcol(75)) - F.col(qcol(25))).alias("iqr"),
    )


def box_stats(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Per group (rows with a null value or group key dropped): n, mean, min,
    q1, median, q3, max, the 1.5 IQR fences, the whiskers (most extreme
    observed values inside the fences) and the number of outliers."""
    by = list(by)
    kept = df.where(F.col(value).isNotNull())
    for b in by:
        kept = kept.where(F.col(b).isNotNull())
    vc = value_counts(kept, value, by)
    s = summarize_values(vc, value, by, (25, 50, 75))
    iqr = F.col(qcol(75)) - F.col(qcol(25))
    fences = s.select(
        *by,
        "n",
        "mean",
        "min",
        F.col(qcol(25)).alias("q1"),
        F.col(qcol(50)).alias("median"),
        F.col(qcol(75)).alias("q3"),
        "max",
        (F.col(qcol(25)) - 1.5 * iqr).alias("lower_fence"),
        (F.col(qcol(75)) + 1.5 * iqr).alias("upper_fence"),
    )
    # Whiskers and outliers need each distinct value against its group's
    # fences: join the value counts (distinct values) to the per-group row.
    v = F.col(value)
    inside = (v >= F.col("lower_fence")) & (v <= F.col("upper_fence"))
    marks = (
        vc.join(fences.select(*by, "lower_fence", "upper_fence"), by, "inner")
        .groupBy(*by)
        .agg(
            F.min(F.when(inside, v)).alias("lower_whisker"),
            F.max(F.when(inside, v)).alias("upper_whisker"),
            F.sum(F.when(~inside, F.col(CNT)).otherwise(F.lit(0))).cast("bigint").alias("outliers"),
        )
    )
    return fences.join(marks, by, "inner")


def box_outliers(df: DataFrame, value: str, by: Sequence[str], fences: DataFrame) -> DataFrame:
    """Rows whose value lies strictly outside their group's fences."""
    f = stored(fences.select(*by, "lower_fence", "upper_fence"))
    kept = df.where(F.col(value).isNotNull())
    for b in by:
        kept = kept.where(F.col(b).isNotNull())
    v = F.col(value)
    return kept.join(f, list(by), "inner").where((v < F.col("lower_fence")) | (v > F.col("upper_fence")))


def group_medians(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """(by..., n_rows, n, median): per group, all rows, non-null values and
    the median of the values; null group keys form groups of their own."""
    vc = value_counts(df, value, by)
    s = summarize_values(vc, value, by, (50,))
    return s.select(*by, (F.col("n") + F.col("nmiss")).alias("n_rows"), "n", F.col(qcol(50)).alias("median"))


def midranks_of_values(vc: DataFrame, value: str, by: Sequence[str] = (), cnt: str = CNT) -> DataFrame:
    """(by..., value, t, midrank) for the non-null values: 1 + the number of
    smaller values + (t - 1) / 2, t the number of ties."""
    by = list(by)
    v = F.col(value)
    vc = vc.where(v.isNotNull()).groupBy(*by, value).agg(F.sum(cnt).alias("t"))
    if is_continuous(vc, value):
        vc = with_running_total(vc, "t", value, by, "_upto")
        smaller = F.col("_upto") - F.col("t")
    else:
        part = Window.partitionBy(*by) if by else Window.partitionBy()
        below = part.orderBy(v).rowsBetween(Window.unboundedPreceding, -1)
        smaller = F.coalesce(F.sum("t").over(below), F.lit(0))
    return vc.select(*by, value, F.col("t").cast("bigint").alias("t"), (smaller + 1 + (F.col("t") - 1) / 2.0).alias("midrank"))


def extreme_rows(df: DataFrame, value: str, id_col: str, k: int = 5) -> DataFrame:
    """The k smallest and k largest non-null values with their row ids: side,
    rank (1 = most extreme), id and value. Ties are broken by id ascending.
    Each side is a top-k (partial top-k per partition, then a merge)."""
    v = F.col(value)
    kept = df.where(v.isNotNull()).select(id_col, value)
    low = kept.orderBy(v.asc(), F.col(id_col).asc()).limit(k)
    high = kept.orderBy(v.desc(), F.col(id_col).asc()).limit(k)
    lw = Window.orderBy(v.asc(), F.col(id_col).asc())
    hw = Window.orderBy(v.desc(), F.col(id_col).asc())
    return low.select(F.lit("lowest").alias("side"), F.row_number().over(lw).cast("int").alias("rank"), id_col, value).unionByName(
        high.select(F.lit("highest").alias("side"), F.row_number().over(hw).cast("int").alias("rank"), id_col, value)
    )


def date_summary(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per date column: n, nmiss, min and max dates, the median day (mean of
    the two middle days for an even n, floored) and the range in days."""
    stacked = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.unix_date(F.col(c)).alias("day")) for c in cols])
        ).alias("_d")
    ).select("_d.column_name", "_d.day")
    s = summarize_values(value_counts(stacked, "day", ["column_name"]), "day", ["column_name"], (50,))
    return s.select(
        "column_name",
        "n",
        "nmiss",
        F.date_from_unix_date(F.col("min")).alias("min_date"),
        F.date_from_unix_date(F.col("max")).alias("max_date"),
        F.date_from_unix_date(F.floor(F.col(qcol(50))).cast("int")).alias("median_date"),
        (F.col("max") - F.col("min")).cast("bigint").alias("range_days"),
    )


def with_group_median(df: DataFrame, value: str, by: Sequence[str], out: str = "group_median") -> DataFrame:
    """Every row with the median of `value` over its group (null keys form a
    group of their own). The medians come from value counts and are joined
    back null-safely; the per-group table is stored first, so that Spark
    broadcasts it and detail rows aren't shuffled."""
    by = list(by)
    med = stored(group_medians(df, value, by).select(*[F.col(b).alias(f"_g_{b}") for b in by], F.col("median").alias(out)))
    cond = None
    for b in by:
        term = df[b].eqNullSafe(med[f"_g_{b}"])
        cond = term if cond is None else cond & term
    return df.join(med, cond, "left").drop(*[f"_g_{b}" for b in by])


def order_groups_by_median(df: DataFrame, value: str, level: str, by: Sequence[str] = ()) -> DataFrame:
    """Levels (null level and null values dropped) with n and median,
    numbered by decreasing median within `by`, ties by level ascending."""
    by = list(by)
    kept = df.where(F.col(level).isNotNull() & F.col(value).isNotNull())
    med = group_medians(kept, value, by + [level])
    w = Window.partitionBy(*by).orderBy(F.col("median").desc(), F.col(level).asc()) if by else Window.orderBy(
        F.col("median").desc(), F.col(level).asc()
    )
    return med.select(*by, level, "n", "median", F.row_number().over(w).cast("int").alias("position"))
