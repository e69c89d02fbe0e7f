import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from recallkit.operators import word_sets
from recallkit.operators.word_sets import closed_word_sets, text_words

KINDS = "kind string, words array<string>"


def plain_search(rows, min_rows, min_percent):
    """Every set of words in turn, largest common set of its rows compared with itself."""
    held = [(kind, {w for w in words or [] if w is not None}) for kind, words in rows]
    vocabulary = sorted(set().union(*(words for _, words in held)))
    out = set()
    for kind in {k for k, _ in held}:
        own = [words for k, words in held if k == kind]
        for size in range(1, len(vocabulary) + 1):
            for some in map(set, combinations(vocabulary, size)):
                having = [words for words in own if some <= words]
                if len(having) >= min_rows and 100 * len(having) >= min_percent * len(own) and set.intersection(*having) == some:
                    out.add((kind, tuple(sorted(some)), len(having), len(own), sum(some <= words for _, words in held)))
    return out


@pytest.mark.parametrize("min_rows, min_percent, block", [(1, 1, 1024), (2, 10, 7), (5, 30, 1024)])
def test_closed_sets_equal_a_plain_search(spark, monkeypatch, min_rows, min_percent, block):
    monkeypatch.setattr(word_sets, "SETS", block)
    rng = random.Random(min_rows)
    rows = [(rng.choice(["a", "b", None]), rng.choices("stuvwxyz", k=rng.randint(0, 7))) for _ in range(60)]
    rows += [("a", None), ("b", ["s", None, "s"]), ("few", ["t", "u"]), *[("b", list("stuvwxyz"))] * 3]
    found = closed_word_sets(spark.createDataFrame(rows, KINDS), "kind", F.col("words"), min_rows, min_percent).collect()
    result = [(r["kind"], tuple(r["words"]), r["rows"], r["group_rows"], r["all_rows"]) for r in found]
    assert len(result) == len(set(result))
    assert set(result) == plain_search(rows, min_rows, min_percent)


def test_a_long_common_sentence_is_one_set(spark):
    words = [f"w{k}" for k in range(60)]
    found = closed_word_sets(spark.createDataFrame([("a", words)] * 6 + [("a", [])] * 6, KINDS), "kind", F.col("words")).collect()
    assert [(r["words"], r["rows"], r["group_rows"]) for r in found] == [(sorted(words), 6, 12)]


@pytest.mark.parametrize("rows", [[], [("a", None)], [(None, [])]])
def test_nothing_to_find(spark, rows):
    assert closed_word_sets(spark.createDataFrame(rows, KINDS), "kind", F.col("words")).collect() == []


def test_words_of_a_text(spark):
    texts = spark.createDataFrame([("Café-milk, MILK 3x_y",), ("--",), (None,)], "text string")
    assert [r[0] for r in texts.select(text_words("text")).collect()] == [["café", "milk", "3x", "y"], [], None]
