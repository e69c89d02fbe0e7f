"""Recall events in time: bursts of one firm, lasting changes of a region, typical durations
of any span of months, and names of firms that may be one."""

from __future__ import annotations

from fractions import Fraction
from math import log

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recallkit.functions import merged_spelling
from recallkit.plans.current_records import link_firm_names_by_address
from recallkit.plans.events import event_table
from recallkit.sources.tables import stored

#: Days between two starts of one firm that still belong to one episode.
EPISODE_DAYS = 30
#: Months of the shortest run of one level.
LEVEL_MONTHS = 12
#: Size of the duration sketches. The rank error of a quantile stays far below 1 %.
SKETCH_SIZE = 2048
QUARTILES = (25, 50, 75)


def firm_recall_episodes(spark: SparkSession, root: str, gap: int = EPISODE_DAYS) -> DataFrame:
    """Runs of a firm's recall events in which each starts at most `gap` days after the one before."""
    events = event_table(spark, root).select(merged_spelling("recalling_firm").alias("firm"), "date1", "classification", "general_reason")
    # One row for each firm and day from here on, so that a firm's window is bounded by the calendar.
    days = events.where("firm is not null").groupBy("firm", "date1").agg(
        F.count("*").alias("events"), F.count_if(F.col("classification") == "Class I").alias("class_1_events"), F.collect_set("general_reason").alias("reasons")
    )
    in_order = Window.partitionBy("firm").orderBy("date1")
    opens = F.coalesce(F.datediff("date1", F.lag("date1").over(in_order)) > gap, F.lit(True))
    numbered = days.withColumn("opens", opens.cast("int")).withColumn("episode", F.sum("opens").over(in_order).cast("int"))
    episodes = numbered.groupBy("firm", "episode").agg(
        F.min("date1").alias("first_start"),
        F.max("date1").alias("last_start"),
        F.sum("events").alias("events"),
        F.sum("class_1_events").alias("class_1_events"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("reasons")))).alias("reasons"),
    )
    before = F.lag("last_start").over(Window.partitionBy("firm").orderBy("episode"))
    return episodes.withColumn("gap_days", F.datediff("first_start", before).cast("bigint"))


def level_runs(counts: list[int], shortest: int = LEVEL_MONTHS) -> list[int]:
    """Where to cut a series into runs of one level each, so that the squared deviations from
    the runs' means and a price for each cut are smallest together. The price grows with how
    much neighbouring values differ. Sums are exact, so that equal costs are seen as equal:
    then fewer cuts are taken, and earlier ones."""
    n, sums, squares = len(counts), [0], [0]
    for y in counts:
        sums.append(sums[-1] + y)
        squares.append(squares[-1] + y * y)
    spread = lambda a, b: squares[b] - squares[a] - Fraction((sums[b] - sums[a]) ** 2, b - a)
    price = sum((a - b) ** 2 for a, b in zip(counts, counts[1:])) / (n - 1) * log(n) if n > 1 else 0.0
    best = {end: (spread(0, end), ()) for end in range(shortest, n + 1)} | {n: (spread(0, n), ())}
    choices = [best[n]]
    while len(choices) < n // shortest:
        best = {
            end: min((best[cut][0] + spread(cut, end), (*best[cut][1], cut)) for cut in range(shortest * len(choices), end - shortest + 1))
            for end in range(shortest * (len(choices) + 1), n + 1)
        }
        choices.append(best[n])
    return list(min(choices, key=lambda c: (float(c[0]) + len(c[1]) * price, len(c[1])))[1])


def _level_rows(shortest: int):
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        months = pd.date_range(rows["first"].iloc[0], rows["last"].iloc[0], freq="MS")
        counts = rows.assign(month=pd.to_datetime(rows["month"])).set_index("month")["n"].reindex(months, fill_value=0).tolist()
        edges, out, before = [0, *level_runs(counts, shortest), len(counts)], [], None
        for number, (a, b) in enumerate(zip(edges, edges[1:]), 1):
            mean = sum(counts[a:b]) / (b - a)
            out.append((rows["usda_region"].iloc[0], number, months[a].date(), months[b - 1].date(), sum(counts[a:b]), mean, None if before is None else mean - before))
            before = mean
        return pd.DataFrame(out, columns=["usda_region", "run", "first_month", "last_month", "events", "monthly_mean", "change"])

    return run


def region_level_shifts(spark: SparkSession, root: str, shortest: int = LEVEL_MONTHS) -> DataFrame:
    """Each region's months in runs of one level of recalls. A region's series has one number
    for each month of the calendar, so a task holds little, whatever the number of events."""
    counts = event_table(spark, root).groupBy("usda_region", F.trunc("date1", "month").alias("month")).agg(F.count("*").alias("n"))
    counts = stored(counts)
    span = counts.agg(F.min("month").alias("first"), F.max("month").alias("last"))
    kinds = "usda_region string, run int, first_month date, last_month date, events bigint, monthly_mean double, change double"
    return counts.join(F.broadcast(span)).groupBy("usda_region").applyInPandas(_level_rows(shortest), kinds)


def monthly_durations(spark: SparkSession, root: str) -> DataFrame:
    """(month, n, days): for each month with events, their number and a mergeable sketch of their durations, as a written table."""
    events = event_table(spark, root).where("date1 is not null").groupBy(F.trunc("date1", "month").alias("month"))
    return stored(events.agg(F.count("days").alias("n"), F.kll_sketch_agg_bigint("days", SKETCH_SIZE).alias("days")))


def span_quartiles(summaries: DataFrame, spans: DataFrame) -> DataFrame:
    """For each row of `spans` (span, first_month, last_month), the number of durations in its
    months and their quartiles, from the monthly summaries alone."""
    months = F.explode(F.sequence("first_month", "last_month", F.expr("interval 1 month")))
    held = spans.select("span", months.alias("month")).join(summaries, "month", "left")
    merged = held.groupBy("span").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.kll_merge_agg_bigint(F.when(F.col("n") > 0, F.col("days"))).alias("days"))
    quantile = lambda p: F.when(F.col("n") > 0, F.kll_sketch_get_quantile_bigint("days", F.lit(p / 100))).cast("double")
    return merged.select("span", "n", *[quantile(p).alias(f"q{p}") for p in QUARTILES])


def trailing_year_days_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Quartiles of recall duration over the year that ends with each month."""
    summaries = monthly_durations(spark, root)
    months = F.sequence(F.min("month"), F.max("month"), F.expr("interval 1 month"))
    calendar = summaries.agg(months.alias("months")).select(F.explode("months").alias("span"))
    spans = calendar.select("span", F.add_months("span", -11).alias("first_month"), F.col("span").alias("last_month"))
    return span_quartiles(summaries, spans).withColumnRenamed("span", "month")


def _without_two(name: str) -> Column:
    """Hashes of all that is left of a name without at most two of its characters."""
    end = F.length(name) + 2  # deleting one of the two places behind the end deletes nothing
    cut = lambda i, j: F.concat(F.substr(name, F.lit(1), i - 1), F.substr(name, i + 1, j - i - 1), F.substr(name, j + 1))
    pairs = F.transform(F.sequence(F.lit(1), end - 1), lambda i: F.transform(F.sequence(i + 1, end), lambda j: F.xxhash64(cut(i, j))))
    return F.array_distinct(F.flatten(pairs))


def names_within_two_edits(names: DataFrame, name: str) -> DataFrame:
    """(a, b, distance) for all pairs of different values of `name`, a before b, at most two edits apart.

    Such names become equal when at most two characters are deleted from each. So names meet
    on what is left of them, and hardly any others do, however common a part of a name is."""
    rests = stored(names.select(F.col(name).alias("name"), F.explode(_without_two(name)).alias("rest")))
    others = rests.withColumnRenamed("name", "b")
    met = rests.withColumnRenamed("name", "a").join(others, "rest").where("a < b").select("a", "b").distinct()
    return met.withColumn("distance", F.levenshtein("a", "b", 2)).where("distance between 0 and 2")


def similar_firm_names(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of firm names that differ by at most two typing errors, and whether addresses link them."""
    firms = stored(link_firm_names_by_address(spark, root))
    pairs = names_within_two_edits(firms, "firm")
    side = lambda x: firms.select(F.col("firm").alias(x), F.col("firm_group").alias(f"group_{x}"), F.col("records").alias(f"records_{x}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    return both.select(F.col("a").alias("firm_a"), F.col("b").alias("firm_b"), "distance", "records_a", "records_b", (F.col("group_a") == F.col("group_b")).alias("same_group"))
