"""Jobs on the raw feed: selection audits, page audits and rule lookups.

They read the product records, the page list and the JSON bodies directly,
before or beside the event build, to show what the feed delivered and how
the cleaning rules act on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recallkit.functions import blank_to_null, classify_text, map_region, proper_case, spelling_key
from recallkit.operators import audit
from recallkit.operators.clean import first_per_key
from recallkit.plans.events import complete_rows, event_table, event_table_all_sources, selected_table
from recallkit.sources import feed
from recallkit.sources.json_pages import flatten_page_bodies, page_field_drift as field_drift


def status_by_window(spark: SparkSession, root: str) -> DataFrame:
    """Raw records by status in each fetch window, before any selection."""
    return audit.status_by_window(feed.read_records(spark, root))


def missing_field_counts(spark: SparkSession, root: str) -> DataFrame:
    """Selected records per window by how many required fields they lack."""
    return audit.missing_field_counts(selected_table(spark, root))


def window_completeness_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per active window: selected, complete, rejected rows and surviving events."""
    selected = selected_table(spark, root)
    # The survivor order starts with the window, so an event's first window is that of its survivor.
    windows = first_per_key(complete_rows(selected), "event_id", ["ds"], keep=["ds"])
    return audit.window_completeness(feed.read_windows(spark, root), selected, windows.select("ds"))


def earliest_records_per_window(spark: SparkSession, root: str) -> DataFrame:
    """The earliest 1,000 selected records of each window, as the feed's sort and limit return them."""
    return audit.first_n_per_window(selected_table(spark, root), 1000)


def window_overlap_copies(spark: SparkSession, root: str) -> DataFrame:
    """Records selected in more than one fetch window."""
    return audit.window_overlap_copies(selected_table(spark, root))


def event_product_counts(spark: SparkSession, root: str) -> DataFrame:
    """Complete rows, distinct products and windows behind each event."""
    return audit.event_product_counts(complete_rows(selected_table(spark, root)))


def events_with_conflicting_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Events whose complete records disagree in reason text, with the survivor's reason."""
    return audit.conflicting_reasons(complete_rows(selected_table(spark, root)), event_table(spark, root)).select(
        "event_id", "products", "reasons", "general_reasons", "survivor_reason", "survivor_general_reason"
    )


def refetched_record_changes(spark: SparkSession, root: str) -> DataFrame:
    """Records whose copies within a window disagree, with the fields that vary."""
    return audit.record_versions(feed.read_records(spark, root))


def page_fetch_audit(spark: SparkSession, root: str) -> DataFrame:
    """Pages, second fetches and records received against announced, per window and delivery."""
    return audit.page_fetch_audit(
        feed.read_pages(spark, root),
        feed.read_records(spark, root).select("page_id"),
        flatten_page_bodies(feed.read_page_bodies(spark, root)).select("page_id"),
    )


def page_field_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per JSON page: known fields absent from every record and unknown fields present."""
    return field_drift(feed.read_page_bodies(spark, root))


def region_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct trimmed state value and its USDA region."""
    states = feed.read_records(spark, root).select(blank_to_null("state").alias("state")).distinct()
    return states.select("state", map_region("state").alias("usda_region"))


def reason_by_text(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct trimmed reason text and its general reason."""
    reasons = feed.read_records(spark, root).select(blank_to_null("reason_for_recall").alias("reason_for_recall")).distinct()
    return reasons.select("reason_for_recall", classify_text("reason_for_recall").alias("general_reason"))


def voluntary_case_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Raw spellings of who started a recall that merge into one value after the case fix."""
    return audit.case_collisions(feed.read_records(spark, root), "voluntary_mandated", proper_case).select(
        "proper", "variants", "rows"
    )


def firm_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Recalling firm names written in two or more ways that differ only in
    case or blanks: the shared key, the raw spellings, and their rows, to
    judge whether firm histories should merge them."""
    return audit.case_collisions(feed.read_records(spark, root), "recalling_firm", spelling_key, min_spellings=2).select(
        F.col("proper").alias("firm_key"), "variants", "spellings", "rows"
    )


def window_date_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per fetch window: raw records by where their start date falls against
    the window, and the first and last selected start dates with the days left
    uncovered at each end, to spot records filed in the wrong window."""
    return audit.window_date_coverage(feed.read_windows(spark, root), feed.read_records(spark, root), selected_table(spark, root))


def event_reason_changes(spark: SparkSession, root: str) -> DataFrame:
    """Events whose surviving reason or duration differs between the event
    table built from the flattened records and the one built from the records
    together with the JSON page bodies, to review the effect of late pages;
    events only the pages bring are listed as added."""
    return audit.version_changes(
        event_table(spark, root),
        event_table_all_sources(spark, root),
        "event_id",
        [("reason_for_recall", "reason"), ("days", "days")],
        shown=["recall_number", "general_reason"],
    )
