"""Product records over time, and what their current state says about the market.

The feed delivers a record again when it changes. Its history keeps every version with the
time for which it held, so that the feed can be read as it stood at any moment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recallkit import presets
from recallkit.functions import matches_any_like, merged_spelling
from recallkit.operators.dependencies import column_dependencies
from recallkit.operators.distribution import CNT, midranks_of_values, qcol, summarize_values, value_counts
from recallkit.operators.order import beside_groups
from recallkit.operators.select import tag_windows_of_date
from recallkit.plans.current_records import RECEIVED_ORDER, by_copies, fetch_period, latest_table, received_records, tracked_recalls
from recallkit.session import scratch_path
from recallkit.sources import feed
from recallkit.sources.tables import read_table, stored

_VALUES = [c for c in presets.RECORD_FIELDS if c != "recall_number"]
#: Columns of the history before the fields of the record.
_PERIOD = ["recall_number", "version", "valid_from", "valid_to", "current", "changed"]

#: A number, plain or with commas between groups of three digits, and a unit that begins with a letter.
QUANTITY = r"(?s)^([0-9]{1,3}(?:,[0-9]{3})+(?:\.[0-9]+)?|[0-9]+(?:\.[0-9]+)?) ?(\p{L}.*)$"
#: Twelve digits, or groups of 1, 5, 5 and 1 of them as they are printed under bar codes.
BAR_CODE = r"(?<![0-9])(?:[0-9]{12}|[0-9][ -][0-9]{5}[ -][0-9]{5}[ -][0-9])(?![0-9])"


def version_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each product record: neighbouring copies with equal fields are one."""
    single, repeated = by_copies(received_records(spark, root))
    in_order = Window.partitionBy("recall_number").orderBy(*[F.col(c).asc_nulls_first() for c in RECEIVED_ORDER])
    fields = F.struct(*_VALUES)
    rows = repeated.select("recall_number", *RECEIVED_ORDER, *_VALUES, F.lag(fields).over(in_order).alias("before"))
    changed = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in sorted(_VALUES)]))
    rows = rows.withColumn("changed", F.when(F.col("before").isNull(), F.array().cast("array<string>")).otherwise(changed))
    rows = rows.where(F.col("before").isNull() | (F.size("changed") > 0)).withColumns(
        {
            "version": F.row_number().over(in_order),
            "valid_from": F.col("fetched_at"),
            "valid_to": F.lead("fetched_at").over(in_order),
            "current": F.lead("page_id").over(in_order).isNull(),
        }
    )
    once = single.withColumns(
        {
            "version": F.lit(1),
            "valid_from": F.col("fetched_at"),
            "valid_to": F.lit(None).cast("timestamp"),
            "current": F.lit(True),
            "changed": F.array().cast("array<string>"),
        }
    )
    return rows.select(*_PERIOD, *_VALUES).unionByName(once.select(*_PERIOD, *_VALUES))


def records_as_of(history: DataFrame, moment: Column) -> DataFrame:
    """The product records as the feed showed them at a moment. Records whose time of receipt
    isn't known count as there from the beginning."""
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= moment)
    return history.where(begun & (F.col("current") | (F.col("valid_to") > moment))).select(*presets.RECORD_FIELDS)


def record_version_history(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the history of all product records as a new table, and return it."""
    path = f"{(out_dir or scratch_path(spark, 'record-history')).rstrip('/')}/versions"
    version_history(spark, root).write.parquet(path)
    return read_table(spark, path)


def replay_window_requests(spark: SparkSession, root: str) -> DataFrame:
    """What the feed would answer to each window's request now: ended recalls of the target
    area whose start date lies in the window, whatever batch they were received in."""
    latest = latest_table(spark, root).where(F.col("status") == presets.TARGET_STATUS)
    wanted = latest.where(matches_any_like("distribution_pattern", presets.DISTRIBUTION_PATTERNS))
    tagged = tag_windows_of_date(wanted, feed.read_windows(spark, root), "recall_initiation_date")
    return tagged.select(*presets.RECORD_FIELDS, "ds", F.col("batch").alias("received_batch"))


def open_recalls_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Recalls opened, closed and still open in each month, per hazard class."""
    recalls = stored(tracked_recalls(spark, root).select("classification", "ended", "start", "until"))
    month = lambda day: F.trunc(day, "month").alias("month")
    period = fetch_period(spark, root)
    months = F.explode(F.sequence(F.trunc("first_day", "month"), F.trunc("last_day", "month"), F.expr("interval 1 month")))
    calendar = recalls.select("classification").distinct().join(F.broadcast(period.select(months.alias("month"))))
    none, one = F.lit(0), F.lit(1)
    changes = recalls.select("classification", month("start"), one.alias("opened"), none.alias("closed"))
    changes = changes.unionByName(recalls.where("ended").select("classification", month("until"), none.alias("opened"), one.alias("closed")))
    changes = changes.join(F.broadcast(period), F.col("month") <= F.col("last_day")).select("classification", "month", "opened", "closed")
    counts = changes.unionByName(calendar.select("classification", "month", none.alias("opened"), none.alias("closed")))
    counts = counts.groupBy("classification", "month").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    # One row for each class and month of the calendar.
    until_now = Window.partitionBy("classification").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counts.withColumn("open_at_end", F.sum(F.col("opened") - F.col("closed")).over(until_now))


def recalled_quantities_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Per unit and hazard class, exact statistics of the recalled quantities, and their mean
    rank among all quantities of the unit. Quantities that can't be read have no unit."""
    text = merged_spelling("product_quantity")
    part = lambda k: F.when(text.rlike(QUANTITY), F.regexp_extract(text, QUANTITY, k))
    records = latest_table(spark, root).select("classification", part(2).alias("unit"), F.regexp_replace(part(1), ",", "").cast("double").alias("quantity"))
    group = ["unit", "classification"]
    counts = stored(value_counts(records, "quantity", group))
    stats = summarize_values(counts, "quantity", group, (25, 50, 75))
    ranks = midranks_of_values(counts, "quantity", ["unit"])
    sums = beside_groups(counts.where("quantity is not null"), ranks, ["unit", "quantity"]).groupBy(*group)
    sums = sums.agg(F.sum(F.col(CNT) * F.col("quantity")).alias("total"), (F.sum(F.col(CNT) * F.col("midrank")) / F.sum(CNT)).alias("mean_rank"))
    unread = stats.where("unit is null").withColumns({"total": F.lit(None).cast("double"), "mean_rank": F.lit(None).cast("double")})
    both = beside_groups(stats.where("unit is not null"), sums, group).unionByName(unread)
    quartiles = [F.col(qcol(p)).alias(name) for p, name in ((25, "q1"), (50, "median"), (75, "q3"))]
    return both.select(*group, (F.col("n") + F.col("nmiss")).alias("records"), "total", "mean", "min", *quartiles, "max", "mean_rank")


def field_dependencies(spark: SparkSession, root: str) -> DataFrame:
    """For each pair of record fields, for how many records the first fixes the second."""
    return column_dependencies(latest_table(spark, root), presets.RECORD_FIELDS)


def product_code_index(spark: SparkSession, root: str) -> DataFrame:
    """Each bar code in the product texts with the recalls that name it, and whether one is open."""
    texts = ["product_description", "code_info", "more_code_info"]
    found = F.flatten(F.array(*[F.coalesce(F.regexp_extract_all(c, F.lit(BAR_CODE), F.lit(0)), F.array().cast("array<string>")) for c in texts]))
    codes = F.array_distinct(F.transform(found, lambda code: F.regexp_replace(code, "[ -]", "")))
    named = latest_table(spark, root).select(F.explode(codes).alias("code"), "event_id", "classification", "status")
    return named.groupBy("code").agg(
        F.count("*").alias("records"),
        F.array_sort(F.collect_set("event_id")).alias("events"),
        F.array_sort(F.collect_set("classification")).alias("classes"),
        F.coalesce(F.bool_or(F.col("status") != presets.TARGET_STATUS), F.lit(False)).alias("open"),
    )
