"""The feed's current state: each product record as received last, and jobs on it.

The event table holds ended recalls only, as the feed was asked for them. These jobs
start from every record instead, open recalls included.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recallkit import presets
from recallkit.functions import matches_any_like, merged_spelling, parse_date
from recallkit.operators.components import connected_components
from recallkit.operators.select import conform_strings
from recallkit.plans.events import record_columns, records_all_sources, written_once
from recallkit.sources import feed
from recallkit.sources.json_pages import flatten_page_bodies
from recallkit.sources.tables import stored

#: Records that the feed returns for one request at most.
REQUEST_LIMIT = 1000


#: What puts the copies of a record in the order in which they were received.
RECEIVED_ORDER = ["fetched_at", "page_id", "ordinal_results", "from_body"]


def received_records(spark: SparkSession, root: str) -> DataFrame:
    """Every row received for a product record, trimmed, over flat and JSON pages, with the columns of `RECEIVED_ORDER`."""
    bodies, pages = feed.read_page_bodies(spark, root), feed.read_pages(spark, root)
    flat = record_columns(feed.read_records(spark, root)).join(pages.select("page_id", "fetched_at"), "page_id", "left")
    parsed = record_columns(flatten_page_bodies(bodies)).join(bodies.select("page_id", "fetched_at"), "page_id", "left")
    both = flat.withColumn("from_body", F.lit(0)).unionByName(parsed.withColumn("from_body", F.lit(1)))
    return conform_strings(both, presets.RECORD_FIELDS).where("recall_number is not null")


def by_copies(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose recall_number occurs once, and the others. Keys alone are counted, so the
    long text of records that came once isn't shuffled."""
    repeated = stored(rows.groupBy("recall_number").count().where("count > 1").select("recall_number"))
    return rows.join(repeated, "recall_number", "left_anti"), rows.join(repeated, "recall_number", "left_semi")


def latest_product_records(spark: SparkSession, root: str) -> DataFrame:
    """Each product record as received last, over flat and JSON pages, with the time
    and the number of its copies. All values come from that one copy, nulls too."""
    columns = [*presets.RECORD_FIELDS, "page_id", "ordinal_results", "batch", "fetched_at"]
    single, repeated = by_copies(received_records(spark, root))
    latest = F.max_by(F.struct(*[c for c in columns if c != "recall_number"]), F.struct(*RECEIVED_ORDER))
    found = repeated.groupBy("recall_number").agg(latest.alias("r"), F.count("*").alias("copies"))
    single = single.select(*columns, F.lit(1).cast("bigint").alias("copies"))
    return single.unionByName(found.select("recall_number", "r.*", "copies"))


def latest_table(spark: SparkSession, root: str) -> DataFrame:
    tables = (feed.RECORDS, feed.PAGE_BODIES, feed.PAGES)
    return written_once(spark, root, "latest-records", tables, lambda: latest_product_records(spark, root))


def fetch_period(spark: SparkSession, root: str) -> DataFrame:
    """One row with the first and last day of the active fetch windows; none without any."""
    active = feed.read_windows(spark, root).where("active")
    period = active.agg(F.min("window_start").cast("date").alias("first_day"), F.max("window_end").cast("date").alias("last_day"))
    return period.where("first_day is not null and last_day is not null")


def _in_period(records: DataFrame, period: DataFrame) -> DataFrame:
    """Records distributed to the target area that began in the period, with their `start`."""
    wanted = records.where(matches_any_like("distribution_pattern", presets.DISTRIBUTION_PATTERNS))
    return wanted.withColumn("start", parse_date("recall_initiation_date")).join(
        F.broadcast(period), F.col("start").between(F.col("first_day"), F.col("last_day"))
    )


def _cut_windows(limit: int):
    """Windows over the days of a period, which come in order with their matches."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out, start, last, total = [], None, None, 0
        for first_day, last_day, day, n in (row for f in frames for row in f.itertuples(index=False)):
            if start is None:
                start, last = first_day, last_day
            if pd.isna(n):  # the only row of a period without matches
                continue
            if total + n > limit and day > start:
                out.append((start, day - timedelta(days=1), total))
                start, total = day, 0
            total += int(n)
            if total > limit:
                out.append((day, day, total))
                start, total = day + timedelta(days=1), 0
        if start is not None and start <= last:
            out.append((start, last, total))
        rows = [(k, *window, window[2] > limit) for k, window in enumerate(out, 1)]
        yield pd.DataFrame(rows, columns=["position", "window_start", "window_end", "matches", "over_limit"])

    return run


def cut_into_windows(days: DataFrame, period: DataFrame, limit: int = REQUEST_LIMIT) -> DataFrame:
    """Date windows that cover the period (first_day, last_day) without gaps, each as
    long as its matches stay within the limit; a day above it is a window of its own.
    `days` has a row (day, n) for each day with matches, so its size is bounded by
    the calendar, and one task reads it in order."""
    rows = period.join(F.broadcast(days), F.col("day").between(F.col("first_day"), F.col("last_day")), "left")
    ordered = rows.select("first_day", "last_day", "day", "n").coalesce(1).sortWithinPartitions("day")
    return ordered.mapInPandas(_cut_windows(limit), "position int, window_start date, window_end date, matches bigint, over_limit boolean")


def plan_fetch_windows(spark: SparkSession, root: str) -> DataFrame:
    """Date windows for the next fetch, none of which exceeds the feed's limit unless a single day does."""
    period = fetch_period(spark, root)
    ended = latest_table(spark, root).where(F.col("status") == presets.TARGET_STATUS)
    days = _in_period(ended, period).groupBy(F.col("start").alias("day")).agg(F.count("*").alias("n"))
    return cut_into_windows(days, period)


def open_share(durations: DataFrame, group: str) -> DataFrame:
    """Product-limit estimate of the share still open after so many days, per group.
    `durations` has `days` and `ended`, false for what was still open after these days."""
    counts = durations.groupBy(group, "days").agg(F.count("*").alias("n"), F.count_if("ended").alias("ended"))
    by_days = Window.partitionBy(group).orderBy("days")
    at_risk = F.sum("n").over(by_days.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    left = counts.withColumn("at_risk", at_risk).withColumn("left", 1 - F.col("ended") / F.col("at_risk"))
    share = F.product("left").over(by_days.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return left.withColumn("open_share", share).where("ended > 0").select(group, "days", "at_risk", "ended", "open_share")


def tracked_recalls(spark: SparkSession, root: str) -> DataFrame:
    """(classification, ended, start, until, days): each event as its newest record tells, open
    ones until the day of the latest fetch. Events without a valid duration are left out."""
    latest = latest_table(spark, root)
    rows = _in_period(latest.where("event_id is not null and status is not null"), fetch_period(spark, root))
    newest = F.max_by(
        F.struct("classification", "status", "termination_date", "start"),
        F.struct("fetched_at", "page_id", "ordinal_results", "recall_number"),
    )
    events = rows.groupBy("event_id").agg(newest.alias("e")).select("e.*")
    seen = latest.agg(F.max("fetched_at").cast("date").alias("seen"))
    ended = F.col("status") == presets.TARGET_STATUS
    until = F.when(ended, parse_date("termination_date")).otherwise(F.col("seen"))
    days = F.datediff(until, F.col("start")).cast("bigint")
    tracked = events.join(F.broadcast(seen)).select("classification", ended.alias("ended"), "start", until.alias("until"), days.alias("days"))
    return tracked.where("days >= 0")


def termination_survival_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Per hazard class, the share of recalls still open after so many days, with open
    recalls counted up to the day of the latest fetch."""
    return open_share(tracked_recalls(spark, root), "classification")


def link_firm_names_by_address(spark: SparkSession, root: str) -> DataFrame:
    """Each recalling firm with its group: firms that share an address, also over others."""
    records = conform_strings(records_all_sources(spark, root), presets.RECORD_FIELDS)
    address = {c: merged_spelling(c) for c in ("address_1", "city", "postal_code")}
    named = records.select(merged_spelling("recalling_firm").alias("firm"), *[v.alias(c) for c, v in address.items()])
    # One row per firm and address from here on, however many records a firm has.
    places = stored(named.where("firm is not null").groupBy("firm", *address).agg(F.count("*").alias("n")))
    known = places.where("address_1 is not null and postal_code is not null")
    known = known.select("firm", F.struct("address_1", F.coalesce("city", F.lit("")).alias("city"), "postal_code").alias("address"))
    first = known.groupBy("address").agg(F.min("firm").alias("first"))
    groups = connected_components(known.join(first, "address").select(F.col("firm").alias("a"), F.col("first").alias("b")))
    firms = places.groupBy("firm").agg(F.sum("n").alias("records")).join(groups.withColumnRenamed("node", "firm"), "firm", "left")
    firms = stored(firms.select("firm", F.coalesce("component", "firm").alias("firm_group"), "records"))
    sizes = firms.groupBy("firm_group").agg(F.count("*").alias("group_firms"))
    return firms.join(sizes, "firm_group").select("firm", "firm_group", "group_firms", "records")
