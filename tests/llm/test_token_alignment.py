"""Aligned tokens against a plain loop over all pairs of tokens, with the public tokenizers."""

import os
from collections import Counter
from hashlib import sha256

import pytest
from tokenizers import Tokenizer

from recallkit.llm.token_alignment import align_tokens, vocabularies

TEXTS = {
    1: "The quick brown fox, naïve café — 12,345 tokens.\n\n  Indented\ttext",
    2: "The quick brown fox jumps over it.",
    3: "",
    4: None,
    5: " ",
    6: "這是一個句子 🦊 <|endoftext|> <s> aaaa aaaaaaa",
    7: "a ▁ in the text comes back as a blank",  # no tokens
    8: "Wiederholung Wiederholung Donaudampfschifffahrt " * 30,
}


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def spans(ids, texts):
    at, out = 0, []
    for i in ids:
        out.append((int(i), at, at + len(texts[i])))
        at = out[-1][2]
    return out


def expected(files, docs):
    v, found, corpus = vocabularies(*files), {}, Counter()
    first = Tokenizer.from_file(files[0])
    first.encode_special_tokens = True
    for key, text in docs:
        if not text:
            continue
        a, b = first.encode(f" {text}", add_special_tokens=False).ids, v.second([text])[0]
        whole = f" {text}".encode()
        if b"".join(v.first_bytes[i] for i in a) != whole or b"".join(v.second_bytes[i] for i in b) != whole:
            continue
        a, b = spans(a, v.first_bytes), spans(b, v.second_bytes)
        links = [(i, j) for i, p, q in a for j, r, s in b if max(p, r) < min(q, s)]
        cuts = sorted({q for *_, q in a} & {s for *_, s in b})
        inside = lambda tokens, lo, hi: ",".join(str(i) for i, _, end in tokens if lo < end <= hi)
        groups = ";".join(f"{inside(a, lo, hi)}|{inside(b, lo, hi)}" for lo, hi in zip([0, *cuts], cuts))
        found[key] = (len(a), len(b), len(cuts), links, sha256(groups.encode()).hexdigest())
        corpus.update(links)
    highest = Counter()
    for (_, b), n in corpus.items():
        highest[b] = max(highest[b], n)
    best = lambda link: corpus[link] == highest[link[1]]
    rows = {
        key: (n_a, n_b, n_groups, len(links), sum(map(best, links)), sum(corpus[x] for x in links), text)
        for key, (n_a, n_b, n_groups, links, text) in found.items()
    }
    return rows, {(*link, n, best(link)) for link, n in corpus.items()}


def test_alignment_equals_a_plain_loop(spark, files):
    docs = [*TEXTS.items(), (None, TEXTS[2])]
    per_text, pairs = align_tokens(spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, pair string").repartition(3), *files)
    want, links = expected(files, docs)
    assert {1, 2, 6, 8, None} <= set(want) and 7 not in want
    rows = per_text.collect()
    assert len(rows) == len(docs)
    assert {r[0]: tuple(r)[1:] for r in rows} == {key: want.get(key, (0, 0, 0, 0, 0, 0, "")) for key, _ in docs}
    assert {tuple(r) for r in pairs.collect()} == links


@pytest.mark.parametrize("text", ["many" + " " * 200_000 + "blanks", "\t" * 9_999 + "x" * 5_000, "\x85\u00a0\u2028\u3000 a1's \r\n \x0b1st"])
def test_encoder_equals_the_tokenizer_of_the_file(files, text):
    first = Tokenizer.from_file(files[0])
    assert vocabularies(*files).first(text).tolist() == first.encode(text, add_special_tokens=False).ids


def test_repeated_ids_are_texts_of_their_own(spark, files):
    docs = spark.createDataFrame([(1, "one text"), (1, "one text"), (1, "another text of this id")], "doc_id long, text string")
    assert sorted(r.n_a for r in align_tokens(docs, *files)[0].collect()) == [2, 2, 5]


def test_empty_table(spark, files):
    per_text, pairs = align_tokens(spark.createDataFrame([], "doc_id long, text string"), *files)
    assert per_text.isEmpty() and pairs.isEmpty()
