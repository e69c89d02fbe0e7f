"""Plan checks and properties of the event build and its analyses."""

import re

import pytest
from pyspark.sql import functions as F
from recallkit.operators import codebook
from recallkit.operators.clean import first_per_key
from recallkit.plans import analysis, events, feed_audit
from recallkit.plans.events import  event_build
from recallkit.sources.tables import write_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        analysis.days_box_by_factor,
        analysis.days_kruskal_wallis_by_factor,
        analysis.days_location_tests,
        analysis.recall_codebook,
        analysis.events_with_group_median,
        feed_audit.refetched_record_changes,
        feed_audit.page_field_drift,
        events.reject_incomplete_records,
        analysis.firm_recall_history,
        feed_audit.window_date_coverage,
        feed_audit.event_reason_changes,
        feed_audit.firm_name_variants,
    ],
)
def test_no_python_in_plans(spark, data_dir, job):
    text = plan_text(job(spark, f"{data_dir}/sf0.001"))
    assert not any(node in text for node in PYTHON_NODES)


def test_build_plan_aggregates_partially_before_one_shuffle(spark, data_dir):
    df = event_build(spark, f"{data_dir}/sf0.001").events
    df.write.format("noop").mode("overwrite").save()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "partial_min" in text
    assert text.count("Exchange hashpartitioning") == 1


def test_firm_history_median_holds_no_group_whole(spark, data_dir):
    text = plan_text(analysis.firm_recall_history(spark, f"{data_dir}/sf0.001"))
    assert "percentile" not in text and "collect_list" not in text
    assert "partial_count" in text


def test_complete_plus_rejected_is_selected(spark, data_dir):
    b = event_build(spark, f"{data_dir}/odd")
    assert b.complete.count() + b.rejected.count() == b.selected.count()


def test_shares_sum_to_100(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    df = analysis.share_by_year_each_dimension(spark, root)
    sums = df.groupBy("dimension", "date1year").agg(F.sum("share").alias("s")).collect()
    assert all(abs(r.s - 100.0) < 1e-9 for r in sums)
    r = analysis.reason_share_by_year(spark, root).where(F.col("share").isNotNull())
    assert all(abs(x.s - 100.0) < 1e-9 for x in r.groupBy("date1year").agg(F.sum("share").alias("s")).collect())


def test_every_state_code_maps_once(spark, data_dir):
    pairs = analysis.region_state_pairs(spark, f"{data_dir}/sf0.01")
    per_state = pairs.where(F.col("state").isNotNull()).groupBy("state").agg(F.countDistinct("usda_region").alias("k"))
    assert per_state.where(F.col("k") != 1).count() == 0


def test_midranks_sum(spark, data_dir):
    m = analysis.days_midranks(spark, f"{data_dir}/sf0.01")
    n = m.count()
    total = m.agg(F.sum("midrank")).first()[0]
    assert total == pytest.approx(n * (n + 1) / 2)


def test_first_per_key_with_one_key_holding_a_third_of_rows(spark):
    # Built rows: key 0 holds a third of all rows, spread over every partition.
    rows = []
    for i in range(3000):
        key = 0 if i % 3 == 0 else i
        rows.append((key, f"b{(i * 7919) % 97:03d}", i, f"payload-{i}"))
    df = spark.createDataFrame(rows, "k long, batch string, pos long, payload string").repartition(12)
    got = {r.k: (r.batch, r.pos, r.payload) for r in first_per_key(df, "k", ["batch", "pos"]).collect()}
    want = {}
    for k, batch, pos, payload in rows:
        if k not in want or (batch, pos) < want[k][:2]:
            want[k] = (batch, pos, payload)
    assert got == want


def test_cluster_shuffle_partitions_grow_with_input_within_bounds():
    from recallkit.session import cluster_conf

    parts = [int(cluster_conf(b)["spark.sql.shuffle.partitions"]) for b in (0, 10**9, 10**12, 10**14, 10**16)]
    assert parts == sorted(parts)
    assert parts[0] == 200 and parts[-1] == 32768


def _section(report, name, key_cols):
    rows = report.where(F.col("section") == name).collect()
    return {tuple(r[c] for c in key_cols) + (r.metric,): r.value for r in rows}


def _long_form(df, key_cols, metrics):
    out = {}
    for r in df.collect():
        for m in metrics:
            v = r[m]
            out[tuple(None if r[c] is None else str(r[c]) for c in key_cols) + (m,)] = None if v is None else float(v)
    return out


def _close(a, b):
    assert a.keys() == b.keys()
    for k in a:
        if a[k] is None or b[k] is None:
            assert a[k] is None and b[k] is None, k
        else:
            assert a[k] == pytest.approx(b[k], rel=1e-9, abs=1e-12), k


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_report_sections_equal_their_standalone_queries(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    report = analysis.recall_analysis_report(spark, root)
    _close(
        _section(report, "events_per_year", ["date1year"]),
        _long_form(analysis.events_per_year(spark, root), ["date1year"], ["n", "percent"]),
    )
    box_metrics = ["n", "mean", "min", "q1", "median", "q3", "max", "lower_fence", "upper_fence",
                   "lower_whisker", "upper_whisker", "outliers"]
    _close(
        _section(report, "days_box_by_factor", ["grouping", "level"]),
        _long_form(analysis.days_box_by_factor(spark, root), ["factor", "level"], box_metrics),
    )
    _close(
        _section(report, "days_kruskal_wallis", ["grouping"]),
        _long_form(analysis.days_kruskal_wallis_by_factor(spark, root), ["factor"], ["n", "groups", "h", "df", "p_value"]),
    )


def test_record_versions_keep_whole_rows_of_repeated_keys_only(spark, data_dir):
    df = feed_audit.refetched_record_changes(spark, f"{data_dir}/sf0.01")
    df.write.format("noop").mode("overwrite").save()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "LeftSemi" in text
    # The keys-only count aggregates partially before its shuffle.
    assert "partial_count" in text


def test_codebook_shuffles_no_long_text_and_scans_once_for_each_kind_of_row(spark, data_dir, monkeypatch):
    written = []
    monkeypatch.setattr(codebook, "write_table", lambda df, path: (written.append(df), write_table(df, path)))
    df = analysis.recall_codebook(spark, f"{data_dir}/sf0.001")
    relations = lambda x: re.findall(r"Relation \[([^\]]*)\]", x._jdf.queryExecution().optimizedPlan().toString())
    profiled = lambda x: [r for r in relations(x) if "event_id#" in r or "classification#" in r]
    # Distinct values are counted from digests, in one scan.
    (counts,) = written
    assert len(profiled(counts)) == 1 and "sha2(" in counts._jdf.queryExecution().optimizedPlan().toString()
    # One more scan gives the ranges, and one the levels of columns that have few.
    assert len(profiled(df)) == 2
    listed = {r.variable for r in df.where("summary is null").collect()}
    assert listed and "product_description" not in listed


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_firm_history_accounts_for_every_event_once(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    hist = analysis.firm_recall_history(spark, root).collect()
    assert sum(r.events for r in hist) == events.event_table(spark, root).count()
    by_firm = {}
    for r in hist:
        by_firm.setdefault(r.recalling_firm, []).append(r)
    for rows in by_firm.values():
        assert {r.firm_events for r in rows} == {sum(r.events for r in rows)}
        assert {r.firm_years for r in rows} == {len(rows)}
        assert all(r.class_i_events <= r.events and r.n_days <= r.events for r in rows)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_window_date_coverage_laws(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    rows = feed_audit.window_date_coverage(spark, root).collect()
    for r in rows:
        assert r.records == r.undated + r.before_window + r.inside_window + r.after_window
        assert r.selected <= r.inside_window
        if r.selected:
            assert r.active and r.window_start <= r.first_selected <= r.last_selected <= r.window_end
        else:
            assert r.first_selected is None and r.days_before_first is None


def test_codebook_of_large_identifiers(spark):
    first = 9_000_000_000_000_000_000
    rows = spark.range(first, first + 20, numPartitions=2).select("id", (-F.col("id")).alias("negative"))
    got = {r.variable: r.summary for r in codebook.codebook(rows).collect()}
    assert got["id"] == f"{first} - {first + 19} (Mean = {first + 9}.50, Missing = 0)"
    assert got["negative"] == f"-{first + 19} - -{first} (Mean = -{first + 9}.50, Missing = 0)"
