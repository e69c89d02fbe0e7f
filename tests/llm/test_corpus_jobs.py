"""Each corpus job against a brute-force version, on odd rows and on empty tables."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from recallkit.llm import contained_items, licenses, main_text, mixture, nearest_codes, quality, repeated_lines, repeated_units, shards, similar_sets


def shingles(text, width):
    words = (text or "").lower().split()
    return {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()


def rows_of(df):
    return [r.asDict() for r in df.select("doc_id", "text").collect()]


@pytest.mark.parametrize("block", [1, None])
def test_similar_groups_equal_brute_force(odd_documents, monkeypatch, block):
    if block:  # every list and every group of candidates is dealt out in several blocks
        monkeypatch.setattr(similar_sets, "LIST_BLOCK", block)
        monkeypatch.setattr(similar_sets, "BLOCK", block)
    docs = {r["doc_id"]: shingles(r["text"], 4) for r in rows_of(odd_documents) if r["doc_id"] is not None}
    group = {i: i for i in docs}
    for _ in docs:
        for a in docs:
            for b in docs:
                if docs[a] and docs[b] and 100 * len(docs[a] & docs[b]) >= 85 * len(docs[a] | docs[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = similar_sets.similar_groups(odd_documents, width=4, percent=85).collect()
    assert len(found) == odd_documents.count()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == {i: (len(docs[i]), group[i]) for i in docs}
    assert [r.component_id for r in found if r.doc_id is None] == [None]


def test_text_under_a_repeated_id_is_not_lost(spark):
    first, own = (" ".join(f"{w}{k}" for k in range(30)) for w in "ab")
    docs = spark.createDataFrame([(1, first), (2, first), (2, own), (3, first), (None, first), (4, None)], "doc_id long, text string")
    assert sorted(r.doc_id or 0 for r in similar_sets.drop_similar(docs).collect()) == [0, 1, 2, 2, 4]


def test_search_in_inverted_lists_equals_brute_force():
    rng = np.random.default_rng(3)
    pool = rng.integers(0, 2**63, 400, dtype=np.uint64)
    sets = [np.unique(rng.choice(pool[: 60 + k % 40], 50)) for k in range(120)]
    index = similar_sets.InvertedLists(sets)
    for s in sets:
        want = [k for k, t in enumerate(sets) if 100 * len(np.intersect1d(s, t)) >= 60 * len(np.union1d(s, t))]
        assert index.similar(s, 60).tolist() == want


def test_repeated_units_are_cut_where_they_repeat(odd_documents):
    texts = {r["doc_id"]: r["text"] for r in rows_of(odd_documents)}
    for r in repeated_units.remove_repeated_units(odd_documents, stretch_words=5).collect():
        if r.doc_id is None:
            assert r.text == texts[None]
            continue
        whole, at, kept = texts[r.doc_id], 0, ""
        for span in r.removed:
            kept, at = kept + whole[at : span.start], span.end
            assert " ".join(whole[span.start : span.end].lower().split()) in " ".join(texts[span.kept_in].lower().split())
        assert r.text == (None if whole is None else kept + whole[at:])
    result = {r.doc_id: r.text for r in repeated_units.remove_repeated_units(odd_documents, stretch_words=5).collect()}
    assert result[1] == texts[1] and result[2] == "" and result[12] == "" and result[8] is None
    assert sum((t or "").count("A shared sentence") for t in result.values()) == 2  # its first place, and one inside another unit


@pytest.mark.parametrize("sentence", ["这句话在几篇文章里都出现过。", "この文はいくつかの文書に出てきます。", "ประโยคนี้มีอยู่ในหลายเอกสาร\n"])
def test_units_of_scripts_without_blanks(sentence):
    def units(text):
        batch = pa.record_batch([pa.array([1]), pa.array([1]), pa.array([text])], ["doc_id", "text_key", "text"])
        return {x for found in repeated_units._units(5)([batch]) for x in found["unit"].to_pylist()}

    own = units(sentence)
    assert len(own) == 1 and own < units(f"我们今天去公园散步了。{sentence}他们明天再来这里看看。")
    assert not units("是。")


@pytest.mark.parametrize("min_bytes", [1, 2, 4])
def test_repeated_lines_equal_brute_force(spark, min_bytes):
    rng = np.random.default_rng(1)
    texts = [(i, "\n".join(rng.choice(["a", "b", "c", "dd", " ", "\ta", "b\r"], int(rng.integers(0, 9))))) for i in range(40)]
    docs = spark.createDataFrame([*texts, texts[3], (None, "a\nb"), (99, None)], "doc_id long, text string")
    seen, want = set(), {}
    for i, text in texts:
        filled, runs = [(k, x.strip()) for k, x in enumerate(text.split("\n")) if x.strip()], []
        for at in range(len(filled)):
            words = [tuple(x for _, x in filled[at:end]) for end in range(at + 1, len(filled) + 1)]
            n = sum(run in seen for run in words)  # what begins a run that occurred before did so too
            seen.update(words)
            if n and runs and at < runs[-1][1]:
                runs[-1][1] = max(runs[-1][1], at + n)
            elif n:
                runs.append([at, at + n])
        gone = {k for a, b in runs if sum(len(x) for _, x in filled[a:b]) >= min_bytes for k in range(filled[a][0], filled[b - 1][0] + 1)}
        want[i] = "\n".join(x for k, x in enumerate(text.split("\n")) if k not in gone)
    found = repeated_lines.remove_repeated_lines(docs, min_bytes).collect()
    assert len(found) == docs.count()
    assert {r.doc_id: r.text for r in found} == want | {None: "a\nb", 99: None}


def test_blank_lines_end_no_run(spark):
    text = "One paragraph.\n\nAnother one.\n \n\nThe last."
    docs = spark.createDataFrame([(1, text), (2, text), (3, f"\nnew\n{text}\n\nalso new")], "doc_id long, text string")
    found = {r.doc_id: (r.text, [tuple(x) for x in r.removed]) for r in repeated_lines.remove_repeated_lines(docs, 30).collect()}
    assert found == {1: (text, []), 2: ("", [(0, 5, 1)]), 3: ("\nnew\n\nalso new", [(2, 7, 1)])}


def test_a_repeated_paragraph_is_removed_and_a_short_line_stays(spark):
    line = "A paragraph that two of the texts have in common. " * 5
    docs = spark.createDataFrame([(1, f"{line}\nTo."), (2, line), (3, f"new\n{line}\nalso new\nTo.")], "doc_id long, text string")
    assert {r.doc_id: r.text for r in repeated_lines.remove_repeated_lines(docs).collect()} == {1: f"{line}\nTo.", 2: "", 3: "new\nalso new\nTo."}


def test_common_sentences_stay_unless_several_stand_together(spark):
    common = [f"This common sentence number {k} stands in several of the texts." for k in range(3)]
    own = [f"Only text {k} has this sentence of its own, which is a long one." for k in range(6)]
    texts = [" ".join(common), f"{own[1]} {common[0]} {own[2]} {common[1]}", f"{own[3]} {common[1]}\nShort.\n{common[2]} {own[4]}"]
    texts[2] = texts[2].replace(" This common sentence number 1", "\nThis common sentence number 1")
    docs = spark.createDataFrame([(1, texts[0].replace(". T", ".\nT")), (2, texts[1].replace(". ", ".\n")), (3, texts[2].replace(". O", ".\nO"))], "doc_id long, text string")
    found = {r.doc_id: r.text for r in repeated_units.remove_repeated_units(docs).collect()}
    assert found[2] == texts[1].replace(". ", ".\n")
    assert found[3] == f"{own[3]}\nShort.\n{own[4]}"


def test_every_short_item_in_a_long_document_is_found(spark):
    rng = np.random.default_rng(8)
    texts = [" ".join(f"w{x}" for x in rng.integers(0, 10**6, 4000)) for _ in range(15)]
    items = [(100 * d + k, " ".join(text.split()[37 * k : 37 * k + 5])) for d, text in enumerate(texts) for k in range(100)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = contained_items.contained_items(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i // 100, i) for i, _ in items}


def test_contained_items_equal_brute_force(spark, odd_documents):
    items = {1: " ".join(f"WORD{k}" for k in range(20, 40)), 2: " ".join(f"w{k}" for k in range(4990, 5000)), 3: "short text", 4: "", 5: None, 6: "not in any of these texts at all"}
    table = spark.createDataFrame([(i, t, 1) for i, t in items.items()] + [(None, "short text", 1), (3, "short text", 2)], "item_id long, text string, doc_id int")
    docs = {}
    for r in rows_of(odd_documents):
        docs.setdefault(r["doc_id"], set()).update(shingles(r["text"], 5))
    want = {(d, i) for d in docs if d is not None for i, t in items.items() if (s := shingles(t, 5)) and 100 * len(s & docs[d]) >= 80 * len(s)}
    found = contained_items.contained_items(odd_documents, table)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == want and len(want) >= 5


def test_shards_are_gapless_and_only_the_new_one_gains(odd_documents):
    found = shards.assign_shards(odd_documents, [1.0, 2.0, 1.0]).collect()
    texts = {r["doc_id"]: (r["text"] or "").encode() for r in rows_of(odd_documents)}
    assert all((r["size"], r.text_crc32) == (len(texts[r.doc_id]) + 1, zlib.crc32(texts[r.doc_id])) for r in found)
    assert all(r.grown_shard in (r.shard, 3) for r in found)
    for s in range(3):
        slots = sorted(r.slot for r in found if r.shard == s)
        assert slots == list(range(len(slots)))
    assert len(found) == odd_documents.count()


def test_shards_follow_their_weights(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"))
    counts = dict(docs.groupBy(shards.rendezvous_shard(F.col("doc_id"), [1.0, 3.0]).alias("s")).count().collect())
    assert abs(counts[1] / 20_000 - 0.75) < 0.02


def test_budget_goes_to_siblings_first(spark):
    leaves = spark.createDataFrame([("a", "x", 10), ("a", "y", 1000), ("b", "z", 1000)], "d string, s string, tokens long")
    got = mixture.leaf_budgets(leaves, ["d", "s"], {("b",): 3.0}, F.lit(400), 1).collect()
    assert {r.s: round(r.budget) for r in got} == {"x": 10, "y": 90, "z": 300}


def test_mixture_keeps_to_the_budget(odd_documents):
    kept = mixture.sample_to_weights(odd_documents, 1.0)
    assert kept.columns == odd_documents.columns
    assert kept.count() == odd_documents.where(F.col("text").rlike(r"\S")).count()
    assert mixture.sample_to_weights(odd_documents, 0.5).count() < kept.count()


def test_filters_pass_columns_through_whatever_their_names(spark, odd_documents):
    docs = odd_documents.selectExpr("*", "'a' epochs", "'b' cutoff", "'c' _lang", "'d' Score", "'e' row")
    labels = spark.createDataFrame([(1, 1)], "doc_id long, quality int")  # labels of one kind: every text scores 1
    for kept in (mixture.sample_to_weights(docs, 1.0), quality.drop_low_quality(docs, labels)):
        assert kept.columns == docs.columns
        assert {tuple(r) for r in kept.select("epochs", "cutoff", "_lang", "Score", "row").collect()} == {tuple("abcde")}


@pytest.mark.parametrize("indexed, queries", [(1 << 20, 1 << 20), (70, 4)])
def test_nearest_codes_equal_brute_force(spark, monkeypatch, indexed, queries):
    monkeypatch.setattr(nearest_codes, "INDEXED_CODES", indexed)
    monkeypatch.setattr(nearest_codes, "QUERIES", queries)
    rng = np.random.default_rng(2)
    codes = rng.integers(-(2**63), 2**63 - 1, 300)
    codes[50:90] = codes[0]  # many copies of one code
    codes[100:200] = codes[0] ^ (1 << rng.integers(0, 60, 100))
    table = spark.createDataFrame([(i, int(c)) for i, c in enumerate(codes)], "vec_id long, code long")
    found = nearest_codes.nearest_codes(table, table.where("vec_id % 50 = 0"), k=7).collect()
    for q in range(0, 300, 50):
        order = sorted((bin((int(codes[q]) ^ int(c)) & (2**64 - 1)).count("1"), i) for i, c in enumerate(codes) if i != q)[:7]
        assert [(r.distance, r.vec_id) for r in sorted(found, key=lambda r: r.rank) if r.query_id == q] == order


def test_vectors_are_searched_among_those_of_their_length(spark):
    rng = np.random.default_rng(6)
    sizes = {i: 5 if i in (7, 8) else 6 if i == 9 else 4 for i in range(12)}  # three made-up vectors are too long
    vectors = spark.createDataFrame([(i, rng.normal(size=n).tolist()) for i, n in sizes.items()] + [(12, []), (13, None)], "vec_id long, embedding array<double>")
    codes = nearest_codes.binary_codes(vectors)
    found = {(r.query_id, r.vec_id) for r in nearest_codes.nearest_codes(codes, codes, k=20).collect()}
    assert found == {(a, b) for a in sizes for b in sizes if a != b and sizes[a] == sizes[b]}


def test_main_text_of_a_made_up_page():
    page = (
        '<body class="has-sidebar"><header><h1>Site</h1></header><div class="cookie-notice">We use cookies</div><article><h1>Title</h1>'
        '<p>First <b>bo</b>ld &amp; good.<p>Ok.<div class="ad">Buy</div><ul><li>one<li>two</ul><script>var x = "</p>";</script><form>Name</form>'
        '</article><section id="comments"><p>A long and friendly comment of a reader who liked the page.</p></section><footer>c'
    )
    assert main_text.main_text(page) == "Title First bold & good. Ok. one two"
    assert [main_text.main_text(x) for x in (None, "", "plain  text", "<p>a</p><")] == ["", "", "plain text", "a <"]


@pytest.mark.parametrize(
    "start",
    [
        "<head><title>T</title><body>", "<head><meta charset=utf-8><style>p {}</style><title>T</title>", "<head><title>T</title></head><body>",
        '<body><svg class="icon" aria-label="a > b"/>', "<body><svg/><svg><text>Unseen</text></svg>",
    ],
)
def test_unseen_elements_end_where_they_should(start):
    assert main_text.main_text(f"<html>{start}<article><p>The text of the page.</p></article>") == "The text of the page."


@pytest.mark.parametrize("name", ["post-share", "site-search-page", "modal-open-wrapper", "has-sidebar layout"])
def test_names_of_layout_do_not_hide_the_article(name):
    article = "<p>The text of the article, which is long enough to be read.</p><div class='comment-list'><article class='comment'><p>A reader's view.</p></article></div>"
    for page in (f'<article class="{name}">{article}</article>', f'<div class="{name}"><main>{article}</main></div>'):
        assert main_text.main_text(f"{page}<div class='{name}'>Menu</div>") == "The text of the article, which is long enough to be read."


@pytest.mark.parametrize("control", ["<button>Buy", "<select><option>One<option>Two", "<button>Buy <span>now</span></button>"])
def test_open_controls_end_at_the_next_block(control):
    assert main_text.main_text(f"<article><p>First part.</p>{control}<p>Second part.</p></article>") == "First part. Second part."


def test_extraction_takes_odd_pages(spark):
    pages = spark.createDataFrame([(1, "u", None, 1), (1, None, "", 2), (None, "u", "<p>Some text.", 3)], "page_id long, url string, html string, text int")
    found = sorted(map(str, map(tuple, main_text.extract_main_text(pages).collect())))
    assert found == ["(1, 'u', '', 0)", "(1, None, '', 0)", "(None, 'u', 'Some text.', 10)"]
    assert main_text.extract_main_text(pages.limit(0)).isEmpty()


def test_main_text_of_a_deeply_nested_page():
    page = "<article>" + "".join(f"<div><p>Paragraph {k}." for k in range(5000))
    assert main_text.main_text(page) == " ".join(f"Paragraph {k}." for k in range(5000))


def test_cut_is_the_cheapest_labelling():
    rng = np.random.default_rng(4)
    for _ in range(30):
        scores = rng.normal(0, 2, 7).tolist()
        edges = [(a, b, float(rng.random())) for a in range(7) for b in range(a) if rng.random() < 0.5]

        def cost(labels):
            return sum(-x for x, c in zip(scores, labels) if c) + sum(p for a, b, p in edges if labels[a] != labels[b])

        best = min(cost([bool(n >> k & 1) for k in range(7)]) for n in range(128))
        assert cost(main_text.content_cut(scores, edges)) == pytest.approx(best)


def test_licenses_are_found_with_small_changes():
    scanner = licenses.Scanner(licenses.TEMPLATES, 80)
    notice = licenses.TEMPLATES["MIT permission notice"].replace("free of charge", "without charge")
    text = f"Some words. {notice} More.\nReleased under the MIT license. Released under the MIT License.\nThe rights of others are reserved."
    assert [x[0] for x in scanner.scan(text)] == ["MIT permission notice", "MIT", "MIT"]
    assert scanner.scan("") == []


@pytest.mark.parametrize(
    "text, found",
    [
        ("Released under the BSD License", ["BSD"]),
        ("Released under the Sample License", []),
        ("This work is licensed under the GNU General Public License, version 2", ["GPL-2.0"]),
        ("This work is licensed under the GNU Lesser General Public License, version 3.0", ["LGPL-3.0"]),
        ("Licensed under the Apache License, Version 1.1", ["Apache-1.1"]),
        ("Licensed under the Apache License v2", ["Apache-2.0"]),
        ("Licensed under CC BY-ND 4.0", ["CC-BY-ND-4.0"]),
        ("Licensed under CC BY 4.0. Licensed under CC BY-SA 4.0", ["CC-BY-4.0", "CC-BY-SA-4.0"]),
        ("This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License", ["Creative Commons BY-NC 4.0"]),
        (licenses.TEMPLATES["GPL notice"].replace("version 3", "version 2"), ["GPL-2.0 notice"]),
        ("Released under the MIT-0 License", ["MIT-0"]),
        ("Licensed under the Apache License, Version 2.0 or the MIT License", ["Apache-2.0", "MIT named"]),
        ("Free under the GNU GPL v3", ["GPL-3.0 named"]),
        ("Dedicated to all under CC0 1.0", ["CC0-1.0"]),
        ("Made available under the Eclipse Public License v2.0", ["EPL-2.0"]),
        ("Distributed under the Boost Software License, Version 1.0", ["BSL-1.0"]),
        ("The license that came mit the box", []),
    ],
)
def test_licenses_are_told_by_name_and_version(text, found):
    assert [x[0] for x in licenses.Scanner(licenses.TEMPLATES, 80).scan(f"Some words. {text}. More words follow.")] == found


def test_long_templates_are_told_by_the_words_they_differ_in():
    terms = [f"term{k}" for k in range(40)]
    made_up = {name: " ".join([*terms[:20], name, *terms[20:]]) for name in ("alpha", "beta")}
    scanner = licenses.Scanner(made_up, 80)
    assert [[x[0] for x in scanner.scan(made_up["alpha"].replace("alpha", name))] for name in ("alpha", "beta", "gamma")] == [["alpha"], ["beta"], []]


def test_large_gaps_are_aligned_inside(monkeypatch):
    rng = np.random.default_rng(7)
    a, b = (["x", *rng.choice(list("abcd"), 200).tolist(), "y"][k:][: 201] for k in (0, 1))
    found = licenses.patience_alignment(a, b)
    monkeypatch.setattr(licenses, "PAIRS", 10**6)  # the same in one table
    assert len(found) == len(licenses.patience_alignment(a, b)) > 100
    assert all(a[i] == b[j] for i, j in found) and all(i < k and j < m for (i, j), (k, m) in zip(found, found[1:]))


def test_every_template_finds_itself():
    scanner = licenses.Scanner(licenses.TEMPLATES, 80)
    assert {name: [x[0] for x in scanner.scan(text)] for name, text in licenses.TEMPLATES.items()} == {name: [name] for name in licenses.TEMPLATES}


def test_quality_on_held_out_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    found = quality.document_quality(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").toPandas()
    assert (found.predicted == found.quality).mean() > 0.95


def test_every_job_takes_empty_tables(spark, odd_documents):
    none = odd_documents.limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    items = spark.createDataFrame([], "item_id long, text string")
    vectors = nearest_codes.binary_codes(spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>"))
    jobs = [
        similar_sets.drop_similar(none), repeated_units.remove_repeated_units(none), repeated_lines.remove_repeated_lines(none),
        contained_items.contained_items(none, items), shards.assign_shards(none, [1.0]), mixture.sample_to_weights(none, 0.5),
        licenses.find_licenses(none), quality.drop_low_quality(none, labels), nearest_codes.nearest_codes(vectors, vectors),
    ]
    assert all(job.isEmpty() for job in jobs)
    assert contained_items.drop_contaminated(odd_documents, items).count() == odd_documents.count()
