"""Streams and merges read tables stored as folders of part files, and empty ones."""

import pytest
from pyspark.sql import functions as F

from recallkit.functions import classify_text
from recallkit.operators.distribution import with_group_median
from recallkit.operators.geo import with_group_count
from recallkit.operators.inference import midranks
from recallkit.plans import incremental, received
from recallkit.plans.events import event_build
from recallkit.session import scratch_path
from recallkit.sources import feed
from recallkit.sources.json_pages import is_json
from recallkit.streaming import jobs


@pytest.fixture(scope="module")
def folder_feed(spark, data_dir):
    """The smallest feed with each table as a folder of several part files."""
    root = scratch_path(spark, "folder-feed")
    for name in (feed.RECORDS, feed.WINDOWS, feed.PAGE_BODIES):
        table = feed.read_feed_table(spark, f"{data_dir}/sf0.001", name)
        table.repartition(3).write.parquet(feed.table_path(root, name))
    return root


@pytest.mark.parametrize("job", [jobs.stream_recall_events, jobs.stream_page_bodies_into_events])
def test_streams_read_part_files(spark, data_dir, folder_feed, job):
    whole = job(spark, f"{data_dir}/sf0.001")
    parts = job(spark, folder_feed)
    assert whole.count() > 0
    assert whole.exceptAll(parts).isEmpty() and parts.exceptAll(whole).isEmpty()


def test_empty_records_give_an_empty_store(spark, data_dir):
    root = scratch_path(spark, "empty-feed")
    feed.read_records(spark, f"{data_dir}/sf0.001").limit(0).write.parquet(feed.table_path(root, feed.RECORDS))
    feed.read_windows(spark, f"{data_dir}/sf0.001").write.parquet(feed.table_path(root, feed.WINDOWS))
    assert jobs.stream_recall_events(spark, root).isEmpty()
    assert jobs.stream_yearly_reason_counts(spark, root).isEmpty()


def test_damaged_page_is_merged_when_it_comes_again_whole(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    windows, bodies = feed.read_windows(spark, root), feed.read_page_bodies(spark, root)
    stores = [scratch_path(spark, "store") for _ in range(2)]
    for store in stores:
        received.add_records(store, event_build(spark, root).selected, "records")
    incremental.merge_pages(spark, stores[0], bodies, windows)
    cut = bodies.withColumn("body", F.expr("substring(body, 1, length(body) - 5)"))
    incremental.merge_pages(spark, stores[1], cut, windows)
    incremental.merge_pages(spark, stores[1], bodies.unionByName(bodies), windows)  # and twice in one batch
    for read in (received.read_events, received.read_rejects):
        a, b = read(spark, stores[0]), read(spark, stores[1])
        assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_only_whole_json_documents_are_valid(spark):
    valid = ['{"results": []}', "[1,2]", '"text"', "null", "5", '{"results":"x"}', ' {"a": 1}\n', '{"after": 2, "body": "]}"}']
    invalid = ['{"results":[]}]', '{"results":[]}] tail', '{"a":1}],[{"b":2}', '{"a":1}}', '1,"after":1}', '{"a":1},', ",", "", "  ", '{"a": 1', '{"a": 1} text', '{"a": 1} {"b"', "{'a': 1}", '{"a": NaN}', None]
    rows = spark.createDataFrame([(x, True) for x in valid] + [(x, False) for x in invalid], "body string, want boolean")
    wrong = rows.where(is_json(F.col("body")) != F.col("want")).collect()
    assert not wrong


def test_reason_rules_see_across_line_breaks(spark):
    df = spark.createDataFrame([("ab\ncaution",), ("abc caution",)], "reason string")
    assert len({r[0] for r in df.select(classify_text("reason")).collect()} - {"Other"}) == 1


def test_group_joins_do_not_shuffle_detail_rows(spark):
    df = spark.range(2_000_000).select(F.col("id"), (F.col("id") % 7).cast("string").alias("g"), (F.col("id") % 90).alias("v"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "64k")
    try:
        for joined in (with_group_median(df, "v", ["g"]), with_group_count(df, "id", "g"), midranks(df, "v", ["id"])):
            plan = joined._jdf.queryExecution().executedPlan().toString()
            assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
