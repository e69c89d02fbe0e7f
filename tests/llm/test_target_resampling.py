"""The draw against a plain loop over words, and the hash table against a dictionary."""

import math
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from recallkit.llm import target_resampling
from recallkit.llm.target_resampling import GramTable, resampled

WORDS = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def grams(text, width):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = WORDS.findall(lower)
    return words, [" ".join(words[k : k + w]) for w in range(1, width + 1) for k in range(len(words) - w + 1)]


def expected(docs, target, percent, min_words, width, buckets):
    bucket = lambda gram: zlib.crc32(gram.encode()) % buckets
    s, t = (Counter(bucket(g) for text in texts for g in grams(text, width)[1]) for texts in ([x for _, x in docs], target))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
    rows, enough = [], []
    for key, text in docs:
        words, features = grams(text, width)
        weight = sum(gain(bucket(g)) for g in features)
        h = int(sha256(f"2024:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((key, len(features), weight, score))
        if len(words) >= min_words:
            enough.append((-score, -1 if key is None else key, len(features)))
    drawn = sorted(enough)[: percent * len(enough) // 100]
    return sorted((*r, drawn.index(k) + 1 if (k := (-r[3], -1 if r[0] is None else r[0], r[1])) in drawn and len(grams(dict(docs)[r[0]], 1)[0]) >= min_words else None) for r in rows if r[0] is not None)


@pytest.mark.parametrize("width", [1, 3])
def test_draw_equals_a_plain_loop(spark, odd_documents, width, monkeypatch):
    monkeypatch.setattr("recallkit.llm.words.SLICE_BYTES", 200)
    rng = np.random.default_rng(2)
    docs = [(r["doc_id"], r["text"]) for r in odd_documents.dropDuplicates(["doc_id"]).collect() if r["doc_id"] is not None]
    docs += [(100 + k, " ".join(rng.choice(["Über", "the", "A-b", "naïve", "x1", "東京"], int(rng.integers(0, 40))))) for k in range(60)]
    target = ["the naïve X1 the", None, "", "word1 word2, word3!"]
    found = resampled(
        spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, weight int").repartition(3),
        spark.createDataFrame([(t,) for t in target], "text string"), percent=25, min_words=5, max_width=width, buckets=97,
    )
    assert sorted(map(tuple, found.collect())) == expected(docs, target, 25, 5, width, 97)


def test_rows_without_or_with_equal_ids_stay(spark, odd_documents):
    found = resampled(odd_documents, odd_documents.select("text"), percent=50).collect()
    assert len(found) == odd_documents.count()
    ranks = [r["rank"] for r in found if r["rank"]]
    assert sorted(ranks) == list(range(1, len(ranks) + 1)) and ranks


def test_interned_strings_equal_a_dictionary(monkeypatch):
    rng = np.random.default_rng(4)
    texts = [bytes(rng.integers(97, 100, int(rng.integers(1, 6))).astype(np.uint8)) for _ in range(3000)]
    for constant in (False, True):  # with one hash for all, only the bytes tell them apart
        if constant:
            texts = texts[:300]
            monkeypatch.setattr(target_resampling.xxhash, "xxh64_intdigest", lambda _: 7)
        table = GramTable(texts, 1000)
        assert len(set(table.slots.tolist())) == len(set(texts)) == len(set(zip(table.slots.tolist(), texts)))
        assert [int(table.counts[s]) for s in table.slots] == [Counter(texts)[x] for x in texts]
        assert [int(table.buckets[s]) for s in table.slots] == [zlib.crc32(x) % 1000 for x in texts]


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert resampled(none, none).isEmpty()
    assert [r["rank"] for r in resampled(spark.createDataFrame([(1, "a b")], "doc_id long, text string"), none, 100, 1).collect()] == [1]
