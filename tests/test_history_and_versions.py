"""Firm histories, window date coverage and version comparison on small
tables built here, checked against direct counts in Python."""

import datetime as dt
import statistics

from pyspark.sql import functions as F

from recallkit.functions import spelling_key
from recallkit.operators.audit import case_collisions, version_changes, window_date_coverage
from recallkit.operators.frequency import entity_history


def test_entity_history_matches_direct_counts_with_a_hot_entity(spark):
    # One firm holds most events; a null firm and a firm with no class are odd rows.
    rows = [("Hot", "2015", "Class I" if i % 3 == 0 else "Class II", i % 7) for i in range(60)]
    rows += [("Hot", "2016", "Class III", 5), ("Hot", "2016", "Class III", None)]
    rows += [(None, "2015", "Class I", 3), (None, "2015", "Class I", 4)]
    rows += [("Quiet", "2020", None, 10), ("Quiet", "2020", None, 20)]
    df = spark.createDataFrame(rows, "firm string, year string, cls string, days int")
    got = {(r.firm, r.year): r for r in entity_history(df, "firm", "year", "days", "cls", "Class I").collect()}

    assert set(got) == {("Hot", "2015"), ("Hot", "2016"), (None, "2015"), ("Quiet", "2020")}
    for (firm, year), r in got.items():
        mine = [x for x in rows if x[0] == firm and x[1] == year]
        days = [x[3] for x in mine if x[3] is not None]
        assert r.events == len(mine)
        assert r.flagged_events == sum(1 for x in mine if x[2] == "Class I")
        classes = sorted({x[2] for x in mine if x[2] is not None})
        assert r.levels == (", ".join(classes) if classes else None)
        assert r.n_values == len(days)
        assert r.median_value == statistics.median(days)
        firm_rows = [x for x in rows if x[0] == firm]
        assert r.entity_events == len(firm_rows)
        assert r.entity_periods == len({x[1] for x in firm_rows})
        assert (r.first_period, r.last_period) == (min(x[1] for x in firm_rows), max(x[1] for x in firm_rows))


def test_window_date_coverage_counts_rows_outside_their_window(spark):
    windows = spark.createDataFrame(
        [("w1", dt.date(2014, 1, 1), dt.date(2014, 6, 1), True), ("w2", dt.date(2014, 6, 1), dt.date(2014, 12, 31), False)],
        "batch string, window_start date, window_end date, active boolean",
    )
    records = spark.createDataFrame(
        [
            ("w1", "20140101 "),  # on the first day, trailing blank
            ("w1", "20131231"),  # a day before its window
            ("w1", "20140230"),  # impossible date
            ("w1", "   "),  # blank
            ("w1", "20140601"),  # on the shared last day
            ("w1", "20150101"),  # after its window
        ],
        "batch string, recall_initiation_date string",
    )
    selected = spark.createDataFrame(
        [("w1", "20140110"), ("w1", "20140520"), ("w1", "20140520")], "ds string, recall_initiation_date string"
    )
    got = {r.batch: r for r in window_date_coverage(windows, records, selected).collect()}
    w1, w2 = got["w1"], got["w2"]
    assert (w1.records, w1.undated, w1.before_window, w1.inside_window, w1.after_window) == (6, 2, 1, 2, 1)
    assert (w1.first_start, w1.last_start) == (dt.date(2013, 12, 31), dt.date(2015, 1, 1))
    assert (w1.selected, w1.first_selected, w1.last_selected) == (3, dt.date(2014, 1, 10), dt.date(2014, 5, 20))
    assert (w1.days_before_first, w1.days_after_last) == (9, 12)
    assert (w2.records, w2.selected, w2.first_start, w2.days_before_first) == (0, 0, None, None)


def test_version_changes_lists_added_removed_and_changed_rows(spark):
    schema = "event_id string, reason string, days int, note string"
    before = spark.createDataFrame(
        [("1", "a", 5, "x"), ("2", "b", 6, "x"), ("3", None, None, "x"), ("4", "d", 8, "x"), ("5", "e", 9, "x")], schema
    )
    after = spark.createDataFrame(
        [("1", "a", 5, "changed note"), ("2", "B", 6, "x"), ("3", None, None, "x"), ("4", "d2", 80, "x"), ("6", "f", 1, "x")],
        schema,
    )
    out = version_changes(before, after, "event_id", [("reason", "reason"), ("days", "days")], shown=["note"])
    got = {r.event_id: r.change for r in out.collect()}
    assert got == {"2": "reason", "4": "reason and days", "5": "removed", "6": "added"}
    assert out.columns == [
        "event_id", "change", "reason_before", "reason_after", "days_before", "days_after", "note_before", "note_after"
    ]
    row4 = out.where(F.col("event_id") == "4").first()
    assert (row4.reason_before, row4.reason_after, row4.days_before, row4.days_after) == ("d", "d2", 8, 80)


def test_firm_name_variants_merge_case_and_blank_variants_only(spark):
    # Made-up firm names with case, blank and accent variants.
    names = ["Acme Foods", "ACME  FOODS", " acme foods  ", "Acme Foods", "Café Uno", "Cafe Uno", None, "   ", "Solo Inc"]
    df = spark.createDataFrame([(n,) for n in names], "recalling_firm string")
    got = {r.proper: r for r in case_collisions(df, "recalling_firm", spelling_key, min_spellings=2).collect()}
    assert set(got) == {"acme foods"}
    acme = got["acme foods"]
    # Trailing blanks are trimmed before comparing spellings; leading ones stay.
    assert acme.variants == sorted([" acme foods", "ACME  FOODS", "Acme Foods"])
    assert (acme.spellings, acme.rows) == (3, 4)
