"""The event table: from raw product records to one cleaned row per recall event.

Flow (one shuffle, on event_id):

    records --trim/select (broadcast window join)--> selected
    selected --required fields present?--> complete | rejected
    complete --first row per event_id (partial min aggregate)--> survivors
    survivors --derive region, dates, days, reason; label--> events

The analyses downstream read the event table after it has been written once
to the shared folder, so each analysis starts from Parquet instead of
recomputing the build.
"""

from __future__ import annotations

import threading
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recallkit import presets
from recallkit.operators.clean import derive_event_columns, first_per_key, split_complete, with_date_parts
from recallkit.operators.select import select_window_records
from recallkit.session import scratch_path
from recallkit.sources import feed
from recallkit.sources.json_pages import (
    flatten_page_bodies,
    flatten_page_files,
    flatten_parsed_pages,
    parse_body,
    parse_pages,
    read_json_pages,
    unparseable_bodies,
    unparseable_parsed_pages,
)
from recallkit.sources.tables import label_columns, read_table, stored, table_version, write_table

# Survivor order over selected rows, where the batch is carried as `ds`.
SELECTED_ORDER = ["ds"] + presets.SURVIVOR_ORDER[1:]

REJECT_COLUMNS = presets.EVENT_SOURCE_FIELDS + ["ds", "date1year", "date1", "date4"]


@dataclass
class EventBuild:
    """The lazy tables of one build."""

    selected: DataFrame
    complete: DataFrame
    rejected: DataFrame
    events: DataFrame


def reject_table(rejected: DataFrame) -> DataFrame:
    """Rejected rows as trimmed, with their window and parsed dates."""
    return with_date_parts(rejected).select(*REJECT_COLUMNS)


def survivors(complete: DataFrame) -> DataFrame:
    """The first complete row of each event by the survivor order."""
    keep = presets.EVENT_SOURCE_FIELDS + SELECTED_ORDER
    return first_per_key(complete, "event_id", SELECTED_ORDER, keep=keep)


def build_from_records(records: DataFrame, windows: DataFrame) -> EventBuild:
    """Build the event table from any DataFrame with the product record columns
    (the 24 fields, page_id, ordinal_results, batch)."""
    selected = select_window_records(records, windows)
    complete, rejected = split_complete(selected)
    events = label_columns(derive_event_columns(survivors(complete)), presets.EVENT_LABELS, presets.EVENT_FORMATS)
    return EventBuild(selected=selected, complete=complete, rejected=reject_table(rejected), events=events)


def record_columns(df: DataFrame) -> DataFrame:
    """The product record columns in their stored order."""
    return df.select(*presets.RECORD_FIELDS, "page_id", "ordinal_results", "batch")


def records_all_sources(spark: SparkSession, root: str, parsed_pages: DataFrame | None = None) -> DataFrame:
    """Flattened records together with the records of parseable JSON pages
    (taken from `parsed_pages`, the output of `parse_pages`, when given)."""
    flat = record_columns(feed.read_records(spark, root))
    if parsed_pages is None:
        pages = flatten_page_bodies(feed.read_page_bodies(spark, root))
    else:
        pages = flatten_parsed_pages(parsed_pages)
    return flat.unionByName(record_columns(pages))


def event_build(spark: SparkSession, root: str) -> EventBuild:
    """The build over the flattened records of the feed folder `root`."""
    return build_from_records(feed.read_records(spark, root), feed.read_windows(spark, root))


def all_sources_build(spark: SparkSession, root: str, parsed_pages: DataFrame | None = None) -> EventBuild:
    """The build over flattened records and parsed JSON pages together."""
    return build_from_records(records_all_sources(spark, root, parsed_pages), feed.read_windows(spark, root))


def write_build(build: EventBuild, out_dir: str) -> tuple[str, str]:
    """Write the labelled event table and the reject table under `out_dir`,
    replacing earlier versions. Returns their paths."""
    events_path = f"{out_dir.rstrip('/')}/events"
    rejects_path = f"{out_dir.rstrip('/')}/rejects"
    write_table(build.events, events_path)
    write_table(build.rejected, rejects_path)
    return events_path, rejects_path


# Event tables already written in this application, keyed by input.
_WRITTEN: dict[tuple, str] = {}
_LOCK = threading.Lock()


def _input_signature(spark: SparkSession, root: str, names: tuple[str, ...]) -> tuple:
    return tuple((name, *table_version(spark, feed.table_path(root, name))) for name in names)


def written_once(spark: SparkSession, root: str, kind: str, names: tuple[str, ...], build) -> DataFrame:
    """A table derived from the feed folder, written once per application to
    the shared folder and read back from Parquet."""
    key = (spark.sparkContext.applicationId, root.rstrip("/"), kind, _input_signature(spark, root, names))
    with _LOCK:
        path = _WRITTEN.get(key)
        if path is None:
            path = scratch_path(spark, kind)
            write_table(build(), path)
            _WRITTEN[key] = path
    return read_table(spark, path)


def event_table(spark: SparkSession, root: str) -> DataFrame:
    """The event table of the feed folder, written once per application to the
    shared folder and read back from Parquet."""
    return written_once(
        spark, root, "events", (feed.RECORDS, feed.WINDOWS), lambda: event_build(spark, root).events
    )


def event_table_all_sources(spark: SparkSession, root: str) -> DataFrame:
    """As `event_table`, with JSON page records included."""
    return written_once(
        spark,
        root,
        "events-all",
        (feed.RECORDS, feed.WINDOWS, feed.PAGE_BODIES),
        lambda: all_sources_build(spark, root).events,
    )


def selected_table(spark: SparkSession, root: str) -> DataFrame:
    """The selected, trimmed product records (with page, position and window). Each
    audit reads from the stored records only the columns that it uses."""
    return event_build(spark, root).selected


def complete_rows(selected: DataFrame) -> DataFrame:
    """Selected rows with every required field present."""
    return split_complete(selected)[0]


# Jobs of the build, each taking the feed folder.


def build_recall_events(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Build the analysis table from the flattened records: write it (labelled)
    and its reject table under `out_dir`, and return the written table."""
    out_dir = out_dir or scratch_path(spark, "build")
    events_path, _ = write_build(event_build(spark, root), out_dir)
    return read_table(spark, events_path)


def reject_incomplete_records(spark: SparkSession, root: str) -> DataFrame:
    """Selected records lacking a required field, every copy with its window."""
    return reject_table(split_complete(selected_table(spark, root))[1])


def select_records(spark: SparkSession, root: str) -> DataFrame:
    """Records that satisfy the feed query, tagged with their fetch window."""
    return select_window_records(feed.read_records(spark, root), feed.read_windows(spark, root))


def parse_page_bodies(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Flat product records from the JSON page bodies, with page and position.
    Bodies that are not valid JSON are written to the quarantine under `out_dir`."""
    out_dir = out_dir or scratch_path(spark, "parsed-bodies")
    write_table(unparseable_pages(spark, root), f"{out_dir.rstrip('/')}/quarantine")
    return flatten_page_bodies(feed.read_page_bodies(spark, root))


def unparseable_pages(spark: SparkSession, root: str) -> DataFrame:
    """Page bodies that are not valid JSON: the quarantine list."""
    return unparseable_bodies(feed.read_page_bodies(spark, root))


def build_recall_events_all_sources(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Build the analysis table from flattened records and JSON pages together;
    write it, its reject table and the quarantine of unparseable bodies."""
    out_dir = out_dir or scratch_path(spark, "build-all")
    # The event table, the reject table and the quarantine are three jobs;
    # parsing each body once and staging the parsed pages spares two parses.
    staged = scratch_path(spark, "parsed-pages")
    write_table(parse_pages(feed.read_page_bodies(spark, root)), staged)
    parsed = read_table(spark, staged)
    events_path, _ = write_build(all_sources_build(spark, root, parsed), out_dir)
    write_table(unparseable_parsed_pages(parsed), f"{out_dir.rstrip('/')}/quarantine")
    return read_table(spark, events_path)


def build_from_page_files(spark: SparkSession, folder: str, windows: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Build the analysis table from a folder of JSON page files, as the feed's
    responses are saved; write it, its reject table and the quarantine of damaged
    files. The order of the files doesn't matter, and a damaged one costs only its own records."""
    out_dir = out_dir or scratch_path(spark, "build-files")
    files = read_json_pages(spark, folder)
    length = F.length("body").cast("int").alias("length")
    parsed = stored(files.select("source", "page_id", "batch", "fetched_at", length, parse_body(F.col("body")).alias("p")))
    events_path, _ = write_build(build_from_records(flatten_page_files(parsed), windows), out_dir)
    write_table(unparseable_parsed_pages(parsed), f"{out_dir.rstrip('/')}/quarantine")
    return read_table(spark, events_path)
