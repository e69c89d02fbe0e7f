"""Session helpers: a local session for development and the shared folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "recallkit") -> SparkSession:
    """A local session for development and tests: ANSI on, UTC, AQE on, no UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def cluster_conf(
    input_bytes: int,
    input_bytes_per_partition: int = 1024 * 1024 * 1024,
    max_partitions: int = 32768,
) -> dict[str, str]:
    """Settings for a cluster run over `input_bytes` of feed data: adaptive
    execution (coalescing small partitions, splitting skewed join partitions,
    broadcasting small sides measured at run time) and shuffle partitions for
    about `input_bytes_per_partition` of input each, between 200 and
    `max_partitions`.

    The shuffles of these jobs carry partially aggregated or filtered rows, a
    small fraction of the input, so a partition per gigabyte of input leaves
    adaptive execution room to coalesce toward its advisory size; the cap
    keeps map outputs times reducers (the shuffle blocks to track) bounded
    when the input reaches hundreds of terabytes."""
    partitions = min(max_partitions, max(200, -(-input_bytes // input_bytes_per_partition)))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
        "spark.sql.ansi.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
    }


def shared_dir(spark: SparkSession) -> str:
    """The folder shared by the whole cluster, as named by spark.checkpoint.dir.

    Written intermediate tables go there so that they survive the loss of any
    executor. The setting is read from the session; only a local session
    without one gets a fresh folder of its own."""
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
        if d:
            spark.sparkContext.setCheckpointDir(d)
            d = spark.sparkContext.getCheckpointDir() or d
    if not d and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no cluster to share with: a fresh
        # folder of this run serves.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set: name a folder that every executor can reach")
    return d.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh path under the shared folder for one written table."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
