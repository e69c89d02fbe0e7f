"""Aligning the tokens of two tokenizers over a corpus.

Both tokenizers cut the same bytes. Where two of their tokens end together, the text falls
into groups, and two tokens are linked where their bytes overlap. How often two ids are
linked in the whole corpus tells which token of one vocabulary stands for which of the other.

Most groups are one token on either side. For these a table made beforehand leads from an
id of the first tokenizer to the id of the second with the same bytes, and counts are kept
in a vector as long as the vocabulary. Only the links of other groups are counted by pair.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recallkit.llm.tables import broadcast_if_small, documents, written

#: Characters of text that are tokenized at a time.
SLICE = 500_000
#: How byte-level vocabularies of this kind split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Blanks in a row from which the faster encoder runs out of stack.
_MANY_BLANKS = re.compile(r"\s{10000}")
#: What follows a token in the text form of the groups: more of its side, the other side, the next group, nothing.
_MARKS = (",", "|", ";", "")


def _byte_characters() -> dict[str, int]:
    """Byte-level vocabularies write bytes as characters: printable Latin-1 ones stand for
    themselves, and the others, in order, for the characters from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


@dataclass
class Vocabularies:
    """Two tokenizers, the bytes of their tokens, and for each id of the first the one with the same bytes, or -1."""

    first: Callable[[str], np.ndarray]
    second: Callable[[list[str]], list[list[int]]]
    first_bytes: np.ndarray
    second_bytes: np.ndarray
    same: np.ndarray

    def __post_init__(self):
        self.lengths = [np.array([len(text) for text in texts]) for texts in (self.first_bytes, self.second_bytes)]


def _as_objects(items: list) -> np.ndarray:
    out = np.empty(len(items), object)
    out[:] = items
    return out


def _byte_level(file: str) -> tuple[Callable[[str], np.ndarray], list[bytes]]:
    """The encoder of a byte-level vocabulary file, and the bytes of each token."""
    import tiktoken
    from tokenizers import Tokenizer

    slow = Tokenizer.from_file(file)
    slow.encode_special_tokens = True
    encode = lambda text: np.array(slow.encode(text, add_special_tokens=False).ids, np.int64)
    characters, vocabulary = _byte_characters(), slow.get_vocab()
    tokens = [b""] * (max(vocabulary.values()) + 1)
    for token, number in vocabulary.items():
        tokens[number] = bytes(characters[c] for c in token) if all(c in characters for c in token) else token.encode()
    with open(file, encoding="utf-8") as source:
        definition = json.load(source)
    merges = [vocabulary["".join(m) if isinstance(m, list) else m.replace(" ", "", 1)] for m in definition["model"]["merges"]]
    if merges != sorted(merges) or definition["normalizer"] or definition["pre_tokenizer"].get("type") != "ByteLevel" or definition["pre_tokenizer"]["add_prefix_space"]:
        return encode, tokens
    # If later merges have higher ids, the ids alone say what merges first. An encoder that works so is four times as fast.
    added = {token["id"] for token in definition["added_tokens"]}
    ranks = {text: k for k, text in enumerate(tokens) if k not in added}
    fast = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return lambda text: encode(text) if _MANY_BLANKS.search(text) else np.array(fast.encode_ordinary(text), np.int64), tokens


@lru_cache(2)
def vocabularies(byte_level_file: str, piece_file: str) -> Vocabularies:
    """Loads both tokenizers, once in each Python process."""
    from sentencepiece import SentencePieceProcessor

    first, first_bytes = _byte_level(byte_level_file)
    second = SentencePieceProcessor(model_file=piece_file)
    pieces = (second.id_to_piece(k) for k in range(second.get_piece_size()))
    second_bytes = [bytes([int(p[3:5], 16)]) if second.is_byte(k) else p.replace("▁", " ").encode() for k, p in enumerate(pieces)]
    numbers = {text: k for k, text in enumerate(second_bytes)}  # a piece comes after the byte that it equals
    same = np.array([numbers.get(text, -1) for text in first_bytes])
    return Vocabularies(first, lambda texts: second.encode(texts, num_threads=1), _as_objects(first_bytes), _as_objects(second_bytes), same)


def _tokens(v: Vocabularies, texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(row, ids of the first, ids of the second) for texts that both tokenizers give back byte for byte."""
    rows = [k for k, text in enumerate(texts) if text]
    for k, second in zip(rows, v.second([texts[k] for k in rows]) if rows else []):
        whole = f" {texts[k]}"
        first, second = v.first(whole), np.array(second, np.int64)
        if b"".join(v.first_bytes[first].tolist()) == whole.encode() == b"".join(v.second_bytes[second].tolist()):
            yield k, first, second


@lru_cache(2)
def _written_ids(size: int) -> np.ndarray:
    return _as_objects([f"{k}{mark}" for mark in _MARKS for k in range(size)])


def _lists(rows: np.ndarray, values: np.ndarray, n: int, kind: pa.DataType) -> pa.Array:
    """A list for each of `n` rows, of the values whose row it is, in their order."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(rows, np.arange(n + 1)), pa.int32()), pa.array(values, kind))


def aligned(v: Vocabularies, texts: list[str | None]) -> list[pa.Array]:
    """The columns of `_ALIGNED` after the id, for some texts."""
    tokens, n = list(_tokens(v, texts)), len(texts)
    n_first, n_second, n_groups, n_links = (np.zeros(n, np.int64) for _ in range(4))
    hashes = np.full(n, "", object)
    plain = links = np.zeros((2, 0), np.int64)
    plain_rows = link_rows = np.zeros(0, np.int64)
    if tokens:
        rows, firsts, seconds = np.array([t[0] for t in tokens]), [t[1] for t in tokens], [t[2] for t in tokens]
        first, second = np.concatenate(firsts), np.concatenate(seconds)
        ends = [np.cumsum(lengths[ids]) for lengths, ids in zip(v.lengths, (first, second))]
        n_first[rows], n_second[rows] = [len(x) for x in firsts], [len(x) for x in seconds]
        text_ends = ends[0][np.cumsum(n_first[rows]) - 1]
        pieces = np.sort(np.concatenate(ends), kind="stable")
        shared = np.r_[pieces[1:] == pieces[:-1], False]
        cuts, pieces = pieces[shared], pieces[~shared]
        n_groups[rows] = np.bincount(np.searchsorted(text_ends, cuts), minlength=len(rows))

        # Between two neighbouring ends of any token lies a piece of exactly one link.
        a, b = first[np.searchsorted(ends[0], pieces)], second[np.searchsorted(ends[1], pieces)]
        owner, group = np.searchsorted(text_ends, pieces), np.searchsorted(cuts, pieces)
        n_links[rows] = np.bincount(owner, minlength=len(rows))
        known = (np.bincount(group)[group] == 1) & (v.same[a] == b)
        # A known pair is given by its first id alone; a number above all second ids marks it.
        size = len(v.second_bytes)
        width = len(v.first_bytes) * (size + 1)
        keys, counts = np.unique(owner * width + a * (size + 1) + np.where(known, size, b), return_counts=True)
        owner, (a, b) = rows[keys // width], np.divmod(keys % width, size + 1)
        known = b == size
        plain, plain_rows = np.stack([a[known], counts[known]]), owner[known]
        links, link_rows = np.stack([a * size + b, counts])[:, ~known], owner[~known]

        # All tokens by group, those of the first tokenizer before those of the second.
        place = np.concatenate([2 * np.searchsorted(cuts, ends[0]), 2 * np.searchsorted(cuts, ends[1]) + 1])
        order = np.argsort(place, kind="stable")
        place, ids = place[order], np.concatenate([first, second])[order]
        last = np.r_[place[1:] != place[:-1], True]
        mark = np.where(last, 1 + place % 2, 0)
        stops = np.cumsum(n_first[rows] + n_second[rows])
        mark[stops - 1] = 3
        size = max(len(v.first_bytes), len(v.second_bytes))
        names = _written_ids(size)[ids + mark * size].tolist()
        hashes[rows] = [sha256("".join(names[x:y]).encode()).hexdigest() for x, y in zip([0, *stops[:-1].tolist()], stops.tolist())]
    return [
        *map(pa.array, (n_first, n_second, n_groups, n_links)),
        pa.array(hashes, pa.string()),
        *(_lists(plain_rows, x, n, pa.int32()) for x in plain),
        _lists(link_rows, links[0], n, pa.int64()),
        _lists(link_rows, links[1], n, pa.int32()),
    ]


_ALIGNED = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "plain array<int>, plain_n array<int>, pairs array<long>, pairs_n array<int>"
)
_NAMES = [column.split()[0] for column in _ALIGNED.split(", ")]


def _align(files: tuple[str, str]):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1).to_pylist()
            start = size = 0
            for k, text in enumerate(texts):
                size += len(text or "")
                if size >= SLICE or k + 1 == len(texts):
                    yield pa.record_batch([ids.slice(start, k + 1 - start), *aligned(vocabularies(*files), texts[start : k + 1])], _NAMES)
                    start, size = k + 1, 0

    return run


def _count_plain(size: int):
    """How often each id of the first tokenizer is alone with its equal."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), batch.column(1).flatten().to_numpy(), minlength=size).astype(np.int64)
        seen = np.flatnonzero(total)
        yield pa.record_batch([pa.array(seen, pa.int32()), pa.array(total[seen])], ["a", "n"])

    return run


def _sum_plain(counts: np.ndarray, best: np.ndarray):
    """For each row, the corpus counts of its plain links summed, and how many of them are the best of their second id."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, n = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("plain", "plain_n"))
            ends = np.r_[0, np.cumsum(batch.column("plain").value_lengths().to_numpy())]
            sums = [pa.array(np.diff(np.r_[0, np.cumsum(n * x[ids])][ends])) for x in (counts, best)]
            kept = [c for c in batch.schema.names if c not in ("plain", "plain_n")]
            yield pa.record_batch([*(batch.column(c) for c in kept), *sums], [*kept, "plain_sum", "plain_best"])

    return run


def align_tokens(docs: DataFrame, byte_level_file: str, piece_file: str) -> tuple[DataFrame, DataFrame]:
    """Two tables. For each row of `docs` (doc_id, text): doc_id, the numbers of tokens (n_a,
    n_b), of groups and of links; n_best, the links whose pair is the most frequent of its second id,
    ties included; count_sum, the corpus counts of all its links; and a hash of its groups.
    For each linked pair of ids: a, b, n, and whether it is `best` for b.

    The files are a byte-level vocabulary and a model of pieces; every executor must have
    them at these paths. The first one gets the text after a space, as the second one adds it.
    A text that is null or empty, or that a tokenizer doesn't give back byte for byte, has no
    tokens: its numbers are 0 and its hash is empty. Rows with equal ids are texts of their own;
    a null id stays null. Other columns are ignored.
    """
    v = vocabularies(byte_level_file, piece_file)
    n_first, n_second = len(v.first_bytes), len(v.second_bytes)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_align((byte_level_file, piece_file)), _ALIGNED)
    rows = written(rows.withColumn("row", F.monotonically_increasing_id()), "aligned")

    plain = rows.select("plain", "plain_n").mapInArrow(_count_plain(n_first), "a int, n long").groupBy("a").agg(F.sum("n").alias("n"))
    same = docs.sparkSession.createDataFrame([(a, a * n_second + b) for a, b in enumerate(v.same.tolist()) if b >= 0], "a int, pair long")
    plain = plain.join(F.broadcast(same), "a").select("pair", "n", F.lit(True).alias("plain"))
    others = rows.select(F.inline(F.arrays_zip("pairs", "pairs_n"))).groupBy(F.col("pairs").alias("pair")).agg(F.sum("pairs_n").alias("n"))
    counts = plain.unionByName(others.withColumn("plain", F.lit(False))).groupBy("pair").agg(F.sum("n").alias("n"), F.max("plain").alias("plain"))
    counts = written(counts.withColumn("b", F.pmod("pair", F.lit(n_second)).cast("int")), "pair-counts")
    highest = counts.groupBy("b").agg(F.max("n").alias("highest"))  # at most as many rows as the second vocabulary has
    counts = written(counts.join(F.broadcast(highest), "b").select("pair", "b", "n", "plain", (F.col("n") == F.col("highest")).alias("best")), "pairs")

    known = counts.where("plain").toPandas()  # at most as many rows as the first vocabulary has
    vectors = np.zeros((2, n_first), np.int64)
    vectors[:, known["pair"].to_numpy(np.int64) // n_second] = known["n"], known["best"]
    base = rows.select("row", *_NAMES[:6], "plain", "plain_n")
    kinds = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, plain_sum long, plain_best long"
    base = base.mapInArrow(_sum_plain(*vectors), kinds)
    links = rows.select("row", F.inline(F.arrays_zip("pairs", "pairs_n"))).withColumnRenamed("pairs", "pair")
    links = links.join(broadcast_if_small(counts.select("pair", "n", "best")), "pair")
    sums = links.groupBy("row").agg(F.sum(F.col("pairs_n") * F.col("n")).alias("sum"), F.sum(F.when(F.col("best"), F.col("pairs_n")).otherwise(0)).alias("links_best"))
    total = lambda *columns: sum((F.coalesce(F.col(c), F.lit(0)) for c in columns), F.lit(0)).cast("long")
    per_text = base.join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", total("plain_best", "links_best").alias("n_best"), total("plain_sum", "sum").alias("count_sum"), "groups_sha256"
    )
    first = ((F.col("pair") - F.col("b")) / n_second).cast("int")
    return per_text, counts.select(first.alias("a"), "b", "n", "best")


def document_token_alignment(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of two public tokenizers match in each document. `tokenizers` is the
    folder of their files, by default the one that TOKENIZER_DIR names."""
    files = tokenizers or os.environ["TOKENIZER_DIR"]
    return align_tokens(documents(spark, folder), f"{files}/byte_bpe_50k.json", f"{files}/piece_bpe_32k.model")[0]
