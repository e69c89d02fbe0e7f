"""Analyses of the event table: counts, shares, trends, durations and tests.

Each job takes the feed folder and returns a lazy DataFrame. They all start
from `event_table`, which is built once per application and read back from
Parquet, so an analysis scans only the columns it uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recallkit import presets
from recallkit.functions import classify_text, format_date, merged_spelling
from recallkit.operators import approx, codebook as cb, distribution as dist, effects, frequency as freq, geo, inference, intervals, rows
from recallkit.operators.word_sets import closed_word_sets, text_words
from recallkit.plans.events import event_table
from recallkit.sources import feed

FACTORS = presets.DURATION_FACTORS
DIMENSIONS = presets.YEARLY_DIMENSIONS


def _factor_rows(events: DataFrame, factors: list[str], keep: list[str]) -> DataFrame:
    """(keep..., factor, level): one row per event and factor, level as text."""
    return freq.stack_levels(events, factors, keep, name="factor")


# Frequency tables and yearly counts.


def voluntary_status_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Who started each recall, after the case fix: count, percent and
    running totals in value order, missing counted as a level."""
    return freq.frequency(event_table(spark, root), "voluntary_mandated", include_missing=True)


def region_frequency_by_count(spark: SparkSession, root: str) -> DataFrame:
    """Events per USDA region, most frequent first."""
    return freq.frequency_by_count(event_table(spark, root), "usda_region", with_percent=False)


def reason_frequency_by_count(spark: SparkSession, root: str) -> DataFrame:
    """General reasons, most frequent first, with percentages and running totals."""
    return freq.frequency_by_count(event_table(spark, root), "general_reason", with_percent=True)


def region_state_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Events per observed (region, state) pair, to check the region mapping."""
    return freq.crosstab_list(event_table(spark, root), "usda_region", "state")


def events_per_year(spark: SparkSession, root: str) -> DataFrame:
    """Events per start year with each year's percent."""
    return freq.count_by_period(event_table(spark, root), "date1year")


def yearly_count_summary(spark: SparkSession, root: str) -> DataFrame:
    """Number of years, mean, standard deviation, min and max of yearly counts."""
    return freq.summarize_counts(events_per_year(spark, root), "date1year")


def yearly_counts_by_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Year-by-category counts for five dimensions in one table."""
    return freq.crosstab_many(event_table(spark, root), "date1year", DIMENSIONS)


def reason_share_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Events per start year and general reason, with each reason's share of its year."""
    return freq.share_within_period(event_table(spark, root), "date1year", "general_reason", share_col="share")


def share_by_year_each_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Each category's percent of its year, for five dimensions (stacked bars)."""
    return freq.share_by_period_each_dimension(event_table(spark, root), "date1year", DIMENSIONS)


def yearly_trends(spark: SparkSession, root: str) -> DataFrame:
    """Yearly event counts as ordered series by region, class and voluntary status."""
    return freq.trend_series(event_table(spark, root), "date1year", presets.TREND_GROUPINGS)


def reason_by_region_counts(spark: SparkSession, root: str) -> DataFrame:
    """Events per region and general reason, with each reason's share of its region."""
    return freq.share_within_period(
        event_table(spark, root), "usda_region", "general_reason", share_col="percent"
    )


# Duration statistics.


def event_date_summary(spark: SparkSession, root: str) -> DataFrame:
    """Counts, missing values, range and median of the start and end dates."""
    return dist.date_summary(event_table(spark, root), ["date1", "date4"])


def format_event_dates(spark: SparkSession, root: str) -> DataFrame:
    """Each event's dates in the day-month-year display form (05JAN2013)."""
    e = event_table(spark, root)
    return e.select("event_id", format_date("date1").alias("date1_text"), format_date("date4").alias("date4_text"))


def duration_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Events with a missing or negative duration, with the cause."""
    e = event_table(spark, root)
    cause = (
        F.when(F.col("date1").isNull(), F.lit("bad start"))
        .when(F.col("date4").isNull(), F.lit("bad end"))
        .otherwise(F.lit("end before start"))
    )
    return e.where(F.col("days").isNull() | (F.col("days") < 0)).select(
        "event_id", "termination_date", "days", cause.alias("cause")
    )


def days_basic_measures(spark: SparkSession, root: str) -> DataFrame:
    """Centre, spread and missing values of the duration in days."""
    return dist.basic_measures(event_table(spark, root), "days")


def days_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact type-2 quantiles of the duration at eleven levels."""
    q = dist.quantile_table(event_table(spark, root), "days", presets.QUANTILE_LEVELS)
    return q.select("percent", F.col("days").alias("value"))


def days_location_tests(spark: SparkSession, root: str) -> DataFrame:
    """t, sign and signed-rank tests that the duration's location is zero."""
    return inference.location_tests(event_table(spark, root), "days")


def days_extreme_events(spark: SparkSession, root: str) -> DataFrame:
    """The five shortest and five longest durations, with their events."""
    return dist.extreme_rows(event_table(spark, root), "days", "event_id", k=5).select("side", "rank", "event_id", "days")


def _box_by_factor(events: DataFrame) -> DataFrame:
    rows = _factor_rows(events, FACTORS, ["event_id", "days"])
    return dist.box_stats(rows, "days", ["factor", "level"])


def days_box_by_factor(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot statistics of the duration per level of six factors."""
    b = _box_by_factor(event_table(spark, root))
    return b.select(
        "factor",
        "level",
        "n",
        "mean",
        F.col("min").cast("bigint").alias("min"),
        "q1",
        "median",
        "q3",
        F.col("max").cast("bigint").alias("max"),
        "lower_fence",
        "upper_fence",
        F.col("lower_whisker").cast("bigint").alias("lower_whisker"),
        F.col("upper_whisker").cast("bigint").alias("upper_whisker"),
        "outliers",
    )


def days_median_intervals(spark: SparkSession, root: str) -> DataFrame:
    """How far the median duration of each level of six factors can be trusted: the
    interval that holds the true median with 95 % confidence. Levels whose intervals
    don't overlap differ by more than chance."""
    rows = _factor_rows(event_table(spark, root), FACTORS, ["days"]).where("level is not null")
    found = intervals.quantile_intervals(rows, "days", ["factor", "level"])
    return found.select("factor", "level", "n", F.col("estimate").alias("median"), F.col("lower").cast("bigint").alias("lower"), F.col("upper").cast("bigint").alias("upper"))


def days_box_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Events beyond their group's box-plot fences, for six factors."""
    e = event_table(spark, root)
    rows = _factor_rows(e, FACTORS, ["event_id", "days"])
    fences = dist.box_stats(rows, "days", ["factor", "level"])
    return dist.box_outliers(rows, "days", ["factor", "level"], fences).select("factor", "level", "event_id", "days")


def events_with_group_median(spark: SparkSession, root: str) -> DataFrame:
    """Every event with the median duration of its level, for six factors."""
    rows = _factor_rows(event_table(spark, root), FACTORS, ["event_id", "days"])
    return dist.with_group_median(rows, "days", ["factor", "level"]).select(
        "factor", "event_id", "level", "days", "group_median"
    )


def factor_levels_by_median(spark: SparkSession, root: str) -> DataFrame:
    """Levels of six factors ordered by decreasing median duration."""
    rows = _factor_rows(event_table(spark, root), FACTORS, ["days"])
    return dist.order_groups_by_median(rows, "days", "level", ["factor"])


def median_days_by_year_each_factor(spark: SparkSession, root: str) -> DataFrame:
    """Median duration per start year and level, for five factors."""
    rows = _factor_rows(event_table(spark, root), DIMENSIONS, ["date1year", "days"])
    med = dist.group_medians(rows, "days", ["factor", "date1year", "level"])
    return med.select(
        "factor", "date1year", "level", F.col("n_rows").alias("n"), F.col("n").alias("n_days"), F.col("median").alias("median_days")
    )


def days_midranks(spark: SparkSession, root: str) -> DataFrame:
    """Every event with non-null duration and its midrank (ties averaged)."""
    return inference.midranks(event_table(spark, root), "days", ["event_id"]).select("event_id", "days", "midrank")


def days_kruskal_wallis_by_factor(spark: SparkSession, root: str) -> DataFrame:
    """Kruskal-Wallis test of the duration across levels of six factors."""
    return inference.kruskal_wallis_many(event_table(spark, root), "days", FACTORS)


def days_pairwise_tests(spark: SparkSession, root: str) -> DataFrame:
    """Which levels of each of six factors differ in duration: a rank test of every
    pair of levels, adjusted for the number of pairs."""
    events = event_table(spark, root)
    return inference.pairwise_rank_tests(_factor_rows(events, FACTORS, ["days"]), "days", "level", "factor")


def days_factor_effects(spark: SparkSession, root: str) -> DataFrame:
    """Which of the six factors still matter for the duration when the others are held constant."""
    return effects.factor_effects(event_table(spark, root), "days", FACTORS)


# Approximate summaries for very large inputs.


def approx_days_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate duration quantiles at eleven levels (rank error well under 1%)."""
    return approx.approx_quantiles(event_table(spark, root), "days", presets.QUANTILE_LEVELS)


def approx_days_quartiles_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Approximate duration quartiles per USDA region."""
    return approx.approx_quartiles_by(event_table(spark, root), "days", "usda_region")


def approx_distinct_firms_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct recalling firms and exact events per USDA region."""
    return approx.approx_distinct_by(event_table(spark, root), "recalling_firm", "usda_region", "firms", "events")


# Codebook.


def table_contents(spark: SparkSession, root: str) -> DataFrame:
    """The event table's columns with type, kind and label, beside its row count."""
    return cb.table_contents(event_table(spark, root))


def recall_codebook(spark: SparkSession, root: str) -> DataFrame:
    """Profile of every column of the event table, one result table."""
    return cb.codebook(event_table(spark, root))


def _codebook_kind(spark: SparkSession, root: str, kind: str, level_rows: bool | None) -> DataFrame:
    """Codebook rows of one kind: only the columns of that kind are profiled."""
    e = event_table(spark, root)
    cols = [f.name for f in e.schema.fields if cb.column_kind(f) == kind]
    sel = cb.codebook(e.select(*cols)).where(F.col("kind") == kind)
    if level_rows is True:
        sel = sel.where(F.col("summary").isNull())
    elif level_rows is False:
        sel = sel.where(F.col("summary").isNotNull())
    return sel.drop("position")


def profile_date_columns(spark: SparkSession, root: str) -> DataFrame:
    """Codebook rows of the date columns."""
    return _codebook_kind(spark, root, "Date", None)


def profile_numeric_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Codebook rows of numeric columns with many levels."""
    return _codebook_kind(spark, root, "Numeric", False)


def profile_string_levels(spark: SparkSession, root: str) -> DataFrame:
    """Codebook rows of text columns with at most 15 distinct values."""
    return _codebook_kind(spark, root, "Character", True)


def profile_string_ids(spark: SparkSession, root: str) -> DataFrame:
    """Codebook rows of text columns with more than 15 distinct values."""
    return _codebook_kind(spark, root, "Character", False)


def profile_numeric_levels(spark: SparkSession, root: str) -> DataFrame:
    """Codebook level rows of the numeric columns of the page list with few values."""
    pages = feed.read_pages(spark, root)
    numeric = [f.name for f in pages.schema.fields if cb.column_kind(f) == "Numeric"]
    book = cb.codebook(pages.select(*numeric))
    return book.where((F.col("kind") == "Numeric") & F.col("summary").isNull()).drop("position")


def codebook_label_date_rule(spark: SparkSession, root: str) -> DataFrame:
    """Codebook of the event table that reads numeric columns labelled as
    dates as day counts from 1960-01-01."""
    return cb.codebook(event_table(spark, root), date_rule="label")


def codebook_raw_records(spark: SparkSession, root: str) -> DataFrame:
    """Codebook of the raw product records (empty strings are values)."""
    return cb.codebook(feed.read_records(spark, root))


def table_preview(spark: SparkSession, root: str) -> DataFrame:
    """The five events with the smallest event_id (as text), numbered 1 to 5."""
    return rows.preview(event_table(spark, root).select(*presets.EVENT_COLUMNS), ["event_id"], 5)


# Map tables.


def region_event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Every event with the number of events in its USDA region."""
    e = event_table(spark, root).select("event_id", "usda_region", "state", "country", "days")
    return geo.with_group_count(e, "event_id", "usda_region")


def country_event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Events per firm country."""
    return geo.count_by_area(event_table(spark, root), "country", "event_id")


def state_map_response(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (region total, region, state, country, days) rows."""
    return region_event_counts(spark, root).select("count_event", "usda_region", "state", "country", "days").distinct()


def state_map_table(spark: SparkSession, root: str) -> DataFrame:
    """State outline vertices with their state's region and region total."""
    e = event_table(spark, root).select("event_id", "usda_region", "state")
    region_totals = geo.count_by_area(e, "usda_region", "event_id")
    states = e.where(F.col("state").isNotNull()).select("state", "usda_region").distinct()
    response = states.join(region_totals, "usda_region", "left")
    vertices = feed.read_outlines(spark, root).where(F.col("area_type") == "state").drop("area_type")
    joined = geo.join_map_response(vertices, response, "area_code", "state", ["usda_region", "count_event"])
    return joined.select("area_code", "segment", "vertex_order", "lat", "long", "usda_region", "count_event")


def country_map_table(spark: SparkSession, root: str) -> DataFrame:
    """Country outline vertices with the number of events per firm country."""
    counts = country_event_counts(spark, root)
    vertices = feed.read_outlines(spark, root).where(F.col("area_type") == "country").drop("area_type")
    joined = geo.join_map_response(vertices, counts, "area_code", "country", ["count_event"])
    return joined.select("area_code", "segment", "vertex_order", "lat", "long", "count_event")


def projected_state_outlines(spark: SparkSession, root: str) -> DataFrame:
    """State outline vertices projected to an equal-area conic centred on the data."""
    vertices = feed.read_outlines(spark, root).where(F.col("area_type") == "state")
    return geo.project_albers(vertices.select("area_code", "segment", "vertex_order", "lat", "long"))


# The whole analysis as one long table.


def _long(df: DataFrame, section: str, group: str | None, level: str | None, year: str | None, metrics: list[str]) -> DataFrame:
    def text(c: str | None):
        return F.col(c).cast("string") if c else F.lit(None).cast("string")

    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
    return df.select(
        F.lit(section).alias("section"),
        text(group).alias("grouping"),
        text(level).alias("level"),
        text(year).alias("date1year"),
        F.explode(pairs).alias("_m"),
    ).select("section", "grouping", "level", "date1year", "_m.metric", "_m.value")


def recall_analysis_report(spark: SparkSession, root: str) -> DataFrame:
    """Every analysis of the event table in one long table of (section,
    grouping, level, date1year, metric, value): yearly counts and their
    summary, year-by-category counts, trend series, stacked shares, box
    statistics and rank tests per factor."""
    e = event_table(spark, root)
    per_year = freq.count_by_period(e, "date1year")
    parts = [
        _long(per_year, "events_per_year", None, None, "date1year", ["n", "percent"]),
        _long(freq.summarize_counts(per_year, "date1year"), "yearly_count_summary", None, None, None,
              ["years", "mean_n", "sd_n", "min_n", "max_n"]),
        _long(freq.crosstab_many(e, "date1year", DIMENSIONS), "yearly_counts_by_dimension", "dimension", "level",
              "date1year", ["n", "percent"]),
        _long(freq.trend_series(e, "date1year", presets.TREND_GROUPINGS), "yearly_trends", "grouping", "level",
              "date1year", ["n", "position"]),
        _long(freq.share_by_period_each_dimension(e, "date1year", DIMENSIONS), "share_by_year", "dimension", "level",
              "date1year", ["n", "share"]),
        _long(_box_by_factor(e), "days_box_by_factor", "factor", "level", None,
              ["n", "mean", "min", "q1", "median", "q3", "max", "lower_fence", "upper_fence", "lower_whisker",
               "upper_whisker", "outliers"]),
        _long(inference.kruskal_wallis_many(e, "days", FACTORS), "days_kruskal_wallis", "factor", None, None,
              ["n", "groups", "h", "df", "p_value"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def firm_recall_history(spark: SparkSession, root: str) -> DataFrame:
    """Per recalling firm (as stored) and start year: events, Class I events,
    the classes seen, and the exact median duration, beside the firm's totals
    over all years, to follow repeat recallers."""
    hist = freq.entity_history(
        event_table(spark, root), "recalling_firm", "date1year", "days", "classification", presets.MOST_HAZARDOUS_CLASS
    )
    return hist.select(
        "recalling_firm",
        "date1year",
        "events",
        F.col("flagged_events").alias("class_i_events"),
        F.col("levels").alias("classes"),
        F.col("n_values").alias("n_days"),
        F.col("median_value").alias("median_days"),
        F.col("entity_events").alias("firm_events"),
        F.col("entity_periods").alias("firm_years"),
        F.col("first_period").alias("first_year"),
        F.col("last_period").alias("last_year"),
    )


def country_map_response(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (country total, region, state, country, days) rows."""
    e = event_table(spark, root).select("event_id", "usda_region", "state", "country", "days")
    counted = geo.with_group_count(e, "event_id", "country")
    return counted.select("count_event", "usda_region", "state", "country", "days").distinct()


def firm_recall_history_merged(spark: SparkSession, root: str) -> DataFrame:
    """The recalls of each firm by start year beside its totals, with firm names
    merged that differ only in case or white space."""
    events = event_table(spark, root).withColumn("firm", merged_spelling("recalling_firm"))
    hazardous = F.count_if(F.col("classification") == presets.MOST_HAZARDOUS_CLASS)
    years = events.groupBy("firm", "date1year").agg(
        F.count("*").alias("events"),
        hazardous.alias("class_1_events"),
        F.array_sort(F.collect_set("classification")).alias("classes"),
        F.median("days").alias("median_days"),
    )
    firm = Window.partitionBy("firm")
    return years.withColumn("total_events", F.sum("events").over(firm)).withColumn("total_class_1_events", F.sum("class_1_events").over(firm))


def reason_rule_overlaps(spark: SparkSession, root: str) -> DataFrame:
    """Events by all the keyword rules that their reason meets, to see how far the
    order of the rules decides the general reason."""
    met = [F.when(classify_text("reason_for_recall", [rule]) == rule[0], rule[0]) for rule in presets.REASON_RULES]
    rules = F.filter(F.array(*met), lambda label: label.isNotNull())
    counts = event_table(spark, root).groupBy(rules.alias("rules")).agg(F.count("*").alias("events"))
    return counts.select("rules", F.coalesce(F.get("rules", F.lit(0)), F.lit(presets.REASON_DEFAULT)).alias("general_reason"), "events")


def reason_word_sets(spark: SparkSession, root: str) -> DataFrame:
    """Words that typically occur together in the texts of each general reason, with the share
    of its events that hold them and the share of such events that have this general reason.
    Sets with a high precision are candidates for new keyword rules."""
    events = event_table(spark, root).select("general_reason", "reason_for_recall")
    found = closed_word_sets(events, "general_reason", text_words("reason_for_recall"))
    return found.select(
        "general_reason",
        "words",
        F.col("rows").alias("events"),
        (F.col("rows") / F.col("group_rows")).alias("reason_share"),
        (F.col("rows") / F.col("all_rows")).alias("precision"),
    )
