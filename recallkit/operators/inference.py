"""Rank and location tests computed from value counts.

Midranks need a global order, but only over distinct values: rows are first
reduced to `(group, value, count)` with a partial aggregate, and rank sums
are `count * midrank` summed per group. Nothing holds a group's rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recallkit.functions import binomial_two_sided_half, chi2_upper_tail, normal_two_sided, t_two_sided
from recallkit.operators.distribution import CNT, is_continuous, midranks_of_values, value_counts
from recallkit.operators.order import beside_groups
from recallkit.sources.tables import stored

# Largest sample for which the signed-rank p-value is exact; above it a t
# approximation is used.
EXACT_SIGNED_RANK_MAX = 20


def midranks(df: DataFrame, value: str, keep: Sequence[str]) -> DataFrame:
    """Every row with a non-null value and its midrank among all such rows:
    1 + rows with a smaller value + (ties - 1) / 2.

    The rank table has one row per distinct value; it is joined back to the
    rows on the value (Spark's adaptive execution broadcasts it when small
    and splits skewed values when not)."""
    ranks = stored(midranks_of_values(value_counts(df.where(F.col(value).isNotNull()), value), value))
    return df.where(F.col(value).isNotNull()).select(*keep, value).join(ranks.select(value, "midrank"), value, "inner").select(
        *keep, value, "midrank"
    )


def _rank_sums(stacked: DataFrame, value: str, group: str, by: list[str]) -> tuple[DataFrame, DataFrame]:
    """(by..., group, n_g, r_sum): rows and sum of midranks of each group, and
    (by..., tie_sum): the sum of t^3 - t over the sizes t of ties. Rows with a null
    value or group are dropped first."""
    kept = stacked.where(F.col(value).isNotNull() & F.col(group).isNotNull())
    vc = value_counts(kept, value, by + [group])
    if is_continuous(vc, value):
        ranked = beside_groups(vc, midranks_of_values(vc, value, by), [*by, value])
    else:
        peers = Window.partitionBy(*by, value)
        upto = Window.partitionBy(*by).orderBy(value).rangeBetween(Window.unboundedPreceding, Window.currentRow)
        t = F.sum(CNT).over(peers)
        ranked = vc.select(
            *by,
            group,
            value,
            CNT,
            t.alias("t"),
            (F.sum(CNT).over(upto) - t + (t + 1) / 2.0).alias("midrank"),
        )
    per_group = ranked.groupBy(*by, group).agg(
        F.sum(CNT).cast("double").alias("n_g"), F.sum(F.col(CNT) * F.col("midrank")).alias("r_sum")
    )
    ties = ranked.select(*by, value, "t").distinct().groupBy(*by).agg(
        F.sum(F.col("t").cast("double") ** 3 - F.col("t").cast("double")).alias("tie_sum")
    )
    return per_group, ties


def pairwise_rank_tests(stacked: DataFrame, value: str, level: str, factor: str, alpha: float = 0.05) -> DataFrame:
    """For every factor and pair of its levels, whether their mean midranks among all
    rows of the factor differ: z, its two-sided p-value, and that value times the
    number of pairs. All three are null if all values are equal."""
    groups, ties = _rank_sums(stacked, value, level, [factor])
    whole = Window.partitionBy(factor)
    groups = groups.select(
        factor,
        level,
        "n_g",
        (F.col("r_sum") / F.col("n_g")).alias("mean_rank"),
        F.sum("n_g").over(whole).alias("N"),
        F.count("*").over(whole).alias("levels"),
    )
    groups = stored(groups.join(ties, factor))
    a = groups.select(factor, "N", "levels", "tie_sum", *[F.col(c).alias(f"{c}_a") for c in (level, "n_g", "mean_rank")])
    b = groups.select(factor, *[F.col(c).alias(f"{c}_b") for c in (level, "n_g", "mean_rank")])
    pairs = a.join(b, factor).where(F.col(f"{level}_a") < F.col(f"{level}_b"))
    n = F.col("N")
    variance = n * (n + 1) / 12 - F.try_divide("tie_sum", 12 * (n - 1))
    spread = variance * (1 / F.col("n_g_a") + 1 / F.col("n_g_b"))
    # With all values equal, the variance is 0 but for rounding.
    z = F.when(F.col("tie_sum") < n * n * n - n, (F.col("mean_rank_a") - F.col("mean_rank_b")) / F.sqrt(spread))
    tested = pairs.withColumn("z", z).withColumn("p_value", normal_two_sided(F.col("z")))
    adjusted = F.col("p_value") * F.col("levels") * (F.col("levels") - 1) / 2
    return tested.withColumn("p_adjusted", F.when(F.col("p_value").isNotNull(), F.least(adjusted, F.lit(1.0)))).select(
        factor,
        F.col(f"{level}_a").alias("level_a"),
        F.col(f"{level}_b").alias("level_b"),
        F.col("n_g_a").cast("bigint").alias("n_a"),
        F.col("n_g_b").cast("bigint").alias("n_b"),
        "mean_rank_a",
        "mean_rank_b",
        "z",
        "p_value",
        "p_adjusted",
        (F.col("p_adjusted") < alpha).alias("differs"),
    )


def kruskal_wallis(stacked: DataFrame, value: str, group: str, by: Sequence[str] = ()) -> DataFrame:
    """Kruskal-Wallis test of `value` across levels of `group`, separately for
    each combination of `by` (rows with a null value or group dropped first).

    Returns by..., n, groups, h, df, p_value with the tie correction
    C = 1 - sum(t^3 - t) / (N^3 - N). A single group or C = 0 gives null h
    and p_value."""
    if not by:
        stacked = stacked.withColumn("_all", F.lit(0))
        return kruskal_wallis(stacked, value, group, ["_all"]).drop("_all")
    by = list(by)
    part = Window.partitionBy(*by)
    per_group, ties = _rank_sums(stacked, value, group, by)
    n_total = F.sum("n_g").over(part)
    g = per_group.select(*by, "n_g", "r_sum", n_total.alias("N"))
    summary = g.groupBy(*by).agg(
        F.max("N").alias("N"),
        F.count(F.lit(1)).cast("bigint").alias("groups"),
        F.sum(F.col("n_g") * (F.col("r_sum") / F.col("n_g") - (F.col("N") + 1) / 2.0) ** 2).alias("ss"),
    )
    joined = summary.join(ties, by, "inner")
    nn = F.col("N")
    c = F.lit(1.0) - F.col("tie_sum") / (nn * nn * nn - nn)
    ok = (F.col("groups") > 1) & (c > 0)
    h = F.when(ok, F.lit(12.0) / (nn * (nn + 1)) * F.col("ss") / c)
    dof = (F.col("groups") - 1).cast("bigint")
    return joined.select(
        *by,
        nn.cast("bigint").alias("n"),
        "groups",
        h.alias("h"),
        dof.alias("df"),
        chi2_upper_tail(h, dof).alias("p_value"),
    )


def kruskal_wallis_many(df: DataFrame, value: str, factors: Sequence[str], alpha: float = 0.05) -> DataFrame:
    """One Kruskal-Wallis row per factor: the factors are stacked into
    (factor, level) so one plan tests them all; reject is p_value < alpha."""
    stacked = df.select(value, *[F.col(f).cast("string").alias(f) for f in factors]).unpivot(
        [value], list(factors), "factor", "level"
    )
    kw = kruskal_wallis(stacked, value, "level", ["factor"])
    # Every factor gets a row, also one without a single usable value.
    names = df.sparkSession.range(1).select(F.explode(F.array(*[F.lit(f) for f in factors])).alias("factor"))
    out = names.join(kw, "factor", "left")
    return out.select(
        "factor",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.coalesce("groups", F.lit(0)).cast("bigint").alias("groups"),
        "h",
        F.when(F.col("groups") >= 1, F.col("df")).alias("df"),
        "p_value",
        (F.col("p_value") < F.lit(alpha)).alias("reject"),
    )


def location_tests(df: DataFrame, value: str, mu0: float = 0.0) -> DataFrame:
    """One-sample t, sign and signed-rank tests of location mu0 (two-sided).

    Rows: test, statistic, p_value. The sign and signed-rank tests drop zero
    differences. The signed-rank p-value is exact (all sign assignments, by a
    subset-sum count over at most 20 doubled midranks) for n <= 20, else S is
    referred to t with n - 1 degrees of freedom."""
    d = (F.col(value).cast("double") - F.lit(mu0)).alias("d")
    # Value counts of the differences carry every statistic below; the
    # windows run over distinct differences only.
    vc = df.where(F.col(value).isNotNull()).select(d).groupBy("d").agg(F.count(F.lit(1)).alias(CNT))
    c = F.col(CNT)
    dd = F.col("d")
    nonzero = dd != 0
    whole = Window.partitionBy()
    by_abs = Window.partitionBy(F.abs(dd))
    upto = Window.orderBy(F.abs(dd)).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    nz_cnt = F.when(nonzero, c).otherwise(F.lit(0))
    if is_continuous(df, value):
        ranks = midranks_of_values(vc.where(nonzero).select(F.abs(dd).alias("_size"), c), "_size")
        totals = vc.agg(F.try_divide(F.sum(c * dd), F.sum(c)).alias("_mean"), F.sum(nz_cnt).alias("_nz"))
        # A difference of 0 has no rank.
        enriched = beside_groups(vc.join(ranks, F.abs(dd) == F.col("_size"), "left"), totals, [])
    else:
        t = F.sum(nz_cnt).over(by_abs)
        enriched = vc.select(
            dd,
            c,
            (F.sum(c * dd).over(whole) / F.sum(c).over(whole)).alias("_mean"),
            F.sum(nz_cnt).over(whole).alias("_nz"),
            t.alias("t"),
            (F.sum(nz_cnt).over(upto) - t + (t + 1) / 2.0).alias("midrank"),
        )
    exact_list = F.when(
        nonzero & (F.col("_nz") <= EXACT_SIGNED_RANK_MAX),
        F.array_repeat((F.col("midrank") * 2).cast("bigint"), c.cast("int")),
    )
    pos = dd > 0
    stats = enriched.agg(
        F.sum(c).alias("n"),
        F.max("_mean").alias("mean"),
        F.sum(c * (dd - F.col("_mean")) ** 2).alias("ss"),
        F.sum(nz_cnt).cast("double").alias("nz"),
        F.sum(F.when(pos, c).otherwise(F.lit(0))).cast("double").alias("npos"),
        F.sum(F.when(pos, c * F.col("midrank")).otherwise(F.lit(0.0))).alias("tplus"),
        # Each distinct |d| contributes t^3 - t, spread over its rows as cnt * (t^2 - 1).
        F.sum(F.when(nonzero, c * (F.col("t").cast("double") ** 2 - 1)).otherwise(F.lit(0.0))).alias("tie_sum"),
        F.flatten(F.collect_list(exact_list)).alias("r2"),
    )
    n = F.col("n").cast("double")
    sd = F.when(n >= 2, F.sqrt(F.col("ss") / (n - 1)))
    t_stat = F.when(sd > 0, F.col("mean") / (sd / F.sqrt(n)))
    nz = F.col("nz")
    m_stat = F.when(nz > 0, (F.col("npos") - (nz - F.col("npos"))) / 2.0)
    s_stat = F.when(nz > 0, F.col("tplus") - nz * (nz + 1) / 4.0)
    v = nz * (nz + 1) * (2 * nz + 1) / 24.0 - F.col("tie_sum") / 48.0
    denom = nz * v - s_stat * s_stat
    t_approx = F.when(denom > 0, s_stat * F.sqrt((nz - 1) / denom)).when(
        (denom <= 0) & (s_stat == 0), F.lit(0.0)
    )
    p_approx = t_two_sided(t_approx, nz - 1)
    # Exact: number of subsets of the doubled ranks by their sum.
    counts = F.aggregate(
        F.col("r2"),
        F.array(F.lit(1).cast("bigint")),
        lambda acc, r: F.transform(
            F.sequence(F.lit(0), F.size(acc) - 1 + r.cast("int")),
            lambda i: F.coalesce(F.get(acc, i), F.lit(0).cast("bigint"))
            + F.coalesce(F.get(acc, i - r.cast("int")), F.lit(0).cast("bigint")),
        ),
    )
    total2 = F.aggregate(F.col("r2"), F.lit(0).cast("bigint"), lambda acc, r: acc + r)
    obs2 = F.abs(F.lit(4.0) * F.col("tplus") - total2)
    extreme = F.aggregate(
        F.sequence(F.lit(0), F.size(counts) - 1),
        F.lit(0).cast("bigint"),
        lambda acc, s: acc + F.when(F.abs(2 * s - total2) >= obs2 - 1e-9, F.element_at(counts, s + 1)).otherwise(F.lit(0)),
    )
    p_exact = extreme.cast("double") / F.pow(F.lit(2.0), nz)
    p_sr = F.when(nz <= 0, F.lit(None).cast("double")).when(nz <= EXACT_SIGNED_RANK_MAX, p_exact).otherwise(p_approx)
    return stats.select(
        F.explode(
            F.array(
                F.struct(F.lit("t").alias("test"), t_stat.alias("statistic"), t_two_sided(t_stat, n - 1).alias("p_value")),
                F.struct(
                    F.lit("sign").alias("test"),
                    m_stat.alias("statistic"),
                    binomial_two_sided_half(F.col("npos").cast("bigint"), nz.cast("bigint")).alias("p_value"),
                ),
                F.struct(F.lit("signed_rank").alias("test"), s_stat.alias("statistic"), p_sr.alias("p_value")),
            )
        ).alias("r")
    ).select("r.test", "r.statistic", "r.p_value")
