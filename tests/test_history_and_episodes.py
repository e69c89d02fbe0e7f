"""Record versions, backlogs, bar codes, episodes, levels, sketches and similar names against plain versions."""

import itertools
import random
import re
from collections import defaultdict

import pytest
from recallkit.plans import episodes, record_history
from recallkit.plans.current_records import latest_table, tracked_recalls
from recallkit.plans.events import event_table


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/odd"


def test_backlog_of_each_month(spark, root):
    recalls, found = tracked_recalls(spark, root).collect(), record_history.open_recalls_by_month(spark, root).collect()
    assert sum(r.opened for r in found) == len(recalls) and len({(r.classification, r.month) for r in found}) == len(found)
    month = lambda day: (day.year, day.month)
    for r in random.Random(1).sample(found, 60):
        own, now = [x for x in recalls if x.classification == r.classification], month(r.month)
        assert r.opened == sum(month(x.start) == now for x in own)
        assert r.closed == sum(x.ended and month(x.until) == now for x in own)
        assert r.open_at_end == sum(month(x.start) <= now and not (x.ended and month(x.until) <= now) for x in own)


def test_bar_codes_are_found_as_printed(spark, root):
    code = re.compile(record_history.BAR_CODE)
    for text, want in {"UPC 0 12345-67890 5.": 1, "012345678905": 1, "0123456789051": 0, "1 0 12345 67890 5": 1, "0  12345 67890 5": 0, "0 12345 67890 55": 0}.items():
        assert len(code.findall(text)) == want, text
    index = defaultdict(list)
    for r in latest_table(spark, root).collect():
        for found in {re.sub("[ -]", "", c) for t in (r.product_description, r.code_info, r.more_code_info) for c in code.findall(t or "")}:
            index[found].append(r)
    got = record_history.product_code_index(spark, root).collect()
    assert {r.code for r in got} == set(index) and len(got) == len(index)
    for r in got:
        own = index[r.code]
        assert (r.records, r.events) == (len(own), sorted({x.event_id for x in own if x.event_id}))
        assert r.classes == sorted({x.classification for x in own if x.classification})
        assert r.open == any(x.status not in (None, "Terminated") for x in own)


@pytest.mark.parametrize("seed", range(6))
def test_level_runs_cost_least(seed):
    rng, shortest = random.Random(seed), 3
    counts = [rng.choice([0, 1, 2]) + (6 if k > 7 else 0) for k in range(14)] if seed else [4] * 14
    price = sum((a - b) ** 2 for a, b in itertools.pairwise(counts)) / 13 * episodes.log(14)

    def cost(cuts):
        parts = [counts[a:b] for a, b in itertools.pairwise([0, *cuts, 14])]
        return round(sum((y - sum(p) / len(p)) ** 2 for p in parts for y in p) + len(cuts) * price, 9), len(cuts), cuts

    choices = [c for n in range(5) for c in itertools.combinations(range(1, 14), n) if all(b - a >= shortest for a, b in itertools.pairwise([0, *c, 14]))]
    assert episodes.level_runs(counts, shortest) == list(min(map(cost, choices))[2])
    assert episodes.level_runs([1, 2, 9, 9, 9], 3) == episodes.level_runs([5], 3) == []


def test_region_levels_account_for_every_event(spark, root):
    rows = sorted(episodes.region_level_shifts(spark, root).collect(), key=lambda r: (r.usda_region, r.run))
    assert sum(r.events for r in rows) == event_table(spark, root).count()
    for a, b in itertools.pairwise(rows):
        if a.usda_region == b.usda_region:
            assert (b.first_month - a.last_month).days in (28, 29, 30, 31) and b.change == pytest.approx(b.monthly_mean - a.monthly_mean)


def test_quartiles_of_any_span_come_from_monthly_summaries(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    events = [(r.date1.year * 12 + r.date1.month, r.days) for r in event_table(spark, root).collect()]
    found = episodes.trailing_year_days_quartiles(spark, root).collect()
    assert len(found) == max(m for m, _ in events) - min(m for m, _ in events) + 1
    for r in found:
        now = r.month.year * 12 + r.month.month
        days = [d for m, d in events if now - 12 < m <= now and d is not None]
        assert r.n == len(days)
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert q in days and sum(d <= q for d in days) >= (p - 0.01) * r.n and sum(d < q for d in days) <= (p + 0.01) * r.n
    spans = spark.sql("select 'none' as span, date'1990-01-01' as first_month, date'1990-03-01' as last_month")
    assert [tuple(r) for r in episodes.span_quartiles(episodes.monthly_durations(spark, root), spans).collect()] == [("none", 0, None, None, None)]


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_names_within_two_edits(spark):
    rng = random.Random(3)
    names = {"".join(rng.choice("abé ") for _ in range(rng.randrange(1, 7))) for _ in range(150)} | {"café", "cafe", "acme foods", "acme fodos", "acmé food", "🦊x"}
    got = episodes.names_within_two_edits(spark.createDataFrame([(n,) for n in names], "firm string"), "firm").collect()
    want = {(a, b, d) for a, b in itertools.combinations(sorted(names), 2) if (d := edits(a, b)) <= 2}
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_similar_firms_carry_their_records(spark, root):
    firms = {r.firm: r for r in episodes.link_firm_names_by_address(spark, root).collect()}
    rows = episodes.similar_firm_names(spark, root).collect()
    assert rows
    for r in rows:
        a, b = firms[r.firm_a], firms[r.firm_b]
        assert (r.records_a, r.records_b, r.same_group) == (a.records, b.records, a.firm_group == b.firm_group)
