"""Persisted analysis tables: labelled Parquet, written whole or not at all.

Column labels and display formats travel in each field's metadata, which
Parquet keeps in its footer, so a table read back still carries them.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recallkit.session import scratch_path

LABEL = "label"
FORMAT = "format"


def label_columns(
    df: DataFrame, labels: Mapping[str, str], formats: Mapping[str, str] | None = None
) -> DataFrame:
    """Attach labels (and display formats) to columns in one projection.

    Apply last: a computed replacement of a column loses its metadata."""
    formats = formats or {}
    cols = []
    for field in df.schema.fields:
        meta = dict(field.metadata)
        if field.name in labels:
            meta[LABEL] = labels[field.name]
        if field.name in formats:
            meta[FORMAT] = formats[field.name]
        cols.append(F.col(field.name).alias(field.name, metadata=meta))
    return df.select(*cols)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a table as Parquet, replacing any earlier version at `path`.

    Spark's file commit protocol publishes the files only when the job commits
    and then writes `_SUCCESS`, so a stopped write leaves no marker and a rerun
    replaces whatever it left behind."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def stored(df: DataFrame) -> DataFrame:
    """A small table written to the shared folder and read back. Spark then knows its
    size, and broadcasts it in a join without shuffling the other side first."""
    path = scratch_path(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a completed write left its `_SUCCESS` marker at `path`."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(path.rstrip("/") + "/_SUCCESS")))


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in `folder`, from one listing."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [str(s.getPath().getName()) for s in fs.listStatus(path)]


def publish_text(spark: SparkSession, folder: str, prefix: str, text: str) -> None:
    """Publish a small file as a new version `<prefix>.<sequence>`: written
    beside it first, then renamed into place, so a reader sees it whole or
    not at all. Earlier versions stay; the newest name wins."""
    new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    name = f"{prefix}.{time.time_ns():020d}"
    tmp = new_path(f"{folder}/.{name}.{uuid.uuid4().hex}.tmp")
    fs = tmp.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(tmp, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not fs.rename(tmp, new_path(f"{folder}/{name}")):
        raise RuntimeError(f"could not publish {folder}/{name}")


def latest_text(spark: SparkSession, folder: str, prefix: str) -> str | None:
    """The content of the newest published version of `prefix`, or None."""
    jvm = spark.sparkContext._jvm
    versions = jvm.org.apache.hadoop.fs.Path(f"{folder}/{prefix}.*")
    fs = versions.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = sorted((s.getPath() for s in fs.globStatus(versions) or []), key=lambda p: str(p.getName()))
    if not found:
        return None
    stream = fs.open(found[-1])
    text = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    stream.close()
    return str(text)


def table_version(spark: SparkSession, path: str) -> list[int]:
    """Number of files of a table, their bytes, and a hash over each file's path, size
    and time, so that a change in any of them shows. Spark lists the files in parallel."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    row = files.agg(
        F.count("*"), F.coalesce(F.sum("length"), F.lit(0)), F.coalesce(F.bit_xor(F.xxhash64("path", "length", "modificationTime")), F.lit(0))
    ).first()
    return [int(x) for x in row]


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Scan a persisted table; labels come back in the schema metadata."""
    return spark.read.parquet(path)
