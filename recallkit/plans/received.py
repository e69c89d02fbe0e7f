"""An event table that grows with what the feed delivers.

The folder of such a table holds plain Parquet tables, and every delivery only adds to them:

    complete     for each event of a delivery its first complete record
    rejected     the records that lack a required field, with the number of their copies
    quarantine   page bodies that aren't valid JSON
    pages        pages that were taken in

An event's survivor is chosen when the table is read, as the first of its records over all
deliveries. So a record may arrive late, and one that is added twice changes nothing.
Rejects carry the name of their delivery. A delivery that was stopped and runs again adds
rows that are equal in everything, and these are read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recallkit import presets
from recallkit.operators.clean import derive_event_columns, first_per_key, split_complete
from recallkit.plans.events import SELECTED_ORDER, reject_table, survivors
from recallkit.sources.tables import is_committed, label_columns

_COLUMNS = list(dict.fromkeys(presets.EVENT_SOURCE_FIELDS + SELECTED_ORDER))
_TYPES = {"page_id": "bigint", "ordinal_results": "int"}
_RECORDS = ", ".join(f"{c} {_TYPES.get(c, 'string')}" for c in _COLUMNS)
SCHEMAS = {
    "complete": _RECORDS,
    "rejected": f"{_RECORDS}, delivery string, copies bigint",
    "quarantine": "page_id bigint, batch string, fetched_at timestamp, length int",
    "pages": "page_id bigint",
}


def add(table: str, name: str, rows: DataFrame) -> None:
    """Append `rows` to one of the tables in the folder `table`."""
    rows.write.mode("append").parquet(f"{table.rstrip('/')}/{name}")


def read(spark: SparkSession, table: str, name: str) -> DataFrame:
    """One of the tables in the folder `table`; empty before the first delivery."""
    path = f"{table.rstrip('/')}/{name}"
    if not is_committed(spark, path):
        return spark.createDataFrame([], SCHEMAS[name])
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def add_records(table: str, selected: DataFrame, delivery: str) -> None:
    """Add selected product records, under a name that tells this delivery from others."""
    complete, rejected = split_complete(selected)
    counted = rejected.groupBy(*_COLUMNS).agg(F.count("*").alias("copies"))
    add(table, "rejected", counted.select(*_COLUMNS, F.lit(delivery).alias("delivery"), "copies"))
    add(table, "complete", survivors(complete).select(*_COLUMNS))


def read_events(spark: SparkSession, table: str) -> DataFrame:
    """The labelled event table as of now, one row for each event."""
    first = first_per_key(read(spark, table, "complete"), "event_id", SELECTED_ORDER, keep=_COLUMNS)
    return label_columns(derive_event_columns(first), presets.EVENT_LABELS, presets.EVENT_FORMATS)


def read_rejects(spark: SparkSession, table: str) -> DataFrame:
    """The rejected records, every copy."""
    rows = read(spark, table, "rejected").distinct()
    return reject_table(rows.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))))


def read_quarantine(spark: SparkSession, table: str) -> DataFrame:
    """The page bodies that could not be read, each once."""
    return read(spark, table, "quarantine").distinct()
