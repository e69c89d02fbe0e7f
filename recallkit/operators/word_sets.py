"""Sets of words that typically occur together in the rows of a group.

Only closed sets are of interest: those to which no word can be added without losing rows.
A sentence of twenty words that many rows share is one such set, while it has a million
subsets. They are found by prefix-preserving extension: each closed set is reached once, by
adding a word to a smaller one and then all words that every row holding the result has.

Spark counts, for a block of sets at a time, how often each word occurs in the rows that hold
a set. Rows are first reduced to distinct sets of frequent words with their number. The
driver holds the sets found and the frequent words, never rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recallkit.sources.tables import stored

#: Sets that are counted in one pass over the rows, and rows that are compared with them at a time.
SETS = 1024
ROWS = 4096


def text_words(text: str | Column) -> Column:
    """The distinct words of a text in lower case: unbroken runs of letters and digits."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(r"([\p{L}0-9]+)"), 1), F.lower))


def _count(groups: list, vocabulary: list[str], owners: np.ndarray, sets: np.ndarray):
    """Per set and word: rows of the set's group that hold both. In place of a word,
    `len(vocabulary)` stands for rows of the group that hold the set, and the number after it for those of any group."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width, sizes = len(vocabulary), sets.sum(axis=1)
        found = np.zeros((len(sets), width + 2), np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                words = part.column("words")
                held = np.zeros((len(part), width), np.float32)
                held[pc.list_parent_indices(words).to_numpy(), pc.index_in(words.flatten(), pa.array(vocabulary, pa.string())).to_numpy()] = 1
                group = pc.index_in(part.column("group"), pa.array(groups, part.column("group").type)).to_numpy()
                weight = (held @ sets.T == sizes) * part.column("n").to_numpy()[:, None].astype(np.float64)
                found[:, -1] += weight.sum(axis=0).astype(np.int64)
                weight *= group[:, None] == owners
                found[:, -2] += weight.sum(axis=0).astype(np.int64)
                found[:, :-2] += (weight.T @ held).astype(np.int64)
        which, word = np.nonzero(found)
        yield pa.record_batch([pa.array(which), pa.array(word), pa.array(found[which, word])], ["set", "word", "n"])

    return run


def closed_word_sets(df: DataFrame, group: str, words: Column, min_rows: int = 5, min_percent: int = 5) -> DataFrame:
    """(group, words, rows, group_rows, all_rows): every set of one or more words that at least
    `min_rows` rows and `min_percent` % of the rows of a group hold, unless all of these rows
    have a further word in common. `all_rows` counts rows of any group that hold the set.

    `words` is an array of text; order, repeats and nulls in it don't matter, and a null
    array is an empty one. A null group is a group. Sets may have any size."""
    words = F.array_sort(F.array_distinct(F.array_compact(F.coalesce(words, F.array().cast("array<string>")))))
    rows = stored(df.select(F.col(group).alias("group"), words.alias("words")).groupBy("group", "words").agg(F.count("*").alias("n")))
    totals = {r["group"]: r["n"] for r in rows.groupBy("group").agg(F.sum("n").alias("n")).collect()}
    groups = list(totals)
    least = [max(min_rows, -(-min_percent * n // 100)) for n in totals.values()]
    spark, kind = df.sparkSession, df.schema[group].dataType.simpleString()
    needed = F.broadcast(spark.createDataFrame(list(zip(groups, least)), f"of {kind}, least bigint"))
    frequent = rows.select("group", F.explode("words").alias("word"), "n").groupBy("group", "word").agg(F.sum("n").alias("n"))
    frequent = frequent.join(needed, F.col("group").eqNullSafe(F.col("of"))).where("n >= least")
    vocabulary = sorted(r["word"] for r in frequent.select("word").distinct().collect())
    known = F.array_intersect("words", F.array(*map(F.lit, vocabulary)).cast("array<string>"))
    rows = stored(rows.groupBy("group", known.alias("words")).agg(F.sum("n").alias("n")))

    def counts(owners: list[int], sets: np.ndarray) -> Iterator[np.ndarray]:
        for at in range(0, len(sets), SETS):
            some = sets[at : at + SETS]
            parts = rows.mapInArrow(_count(groups, vocabulary, np.array(owners[at : at + SETS]), some), "set bigint, word bigint, n bigint")
            total = parts.groupBy("set", "word").agg(F.sum("n").alias("n")).toArrow()
            found = np.zeros((len(some), len(vocabulary) + 2), np.int64)
            found[total["set"].to_numpy(), total["word"].to_numpy()] = total["n"].to_numpy()
            yield from found

    closed: list[tuple[int, np.ndarray, int]] = []
    nothing = np.zeros(len(vocabulary), np.float32)
    waiting = [(g, nothing, -1) for g in range(len(groups))] if vocabulary else []
    while waiting:  # (group, closed set, word to add)
        tried = np.array([s for _, s, _ in waiting])
        added = np.array([word for _, _, word in waiting])
        tried[added >= 0, added[added >= 0]] = 1
        longer = []
        for (g, before, word), n in zip(waiting, counts([g for g, _, _ in waiting], tried)):
            closure = (n[:-2] == n[-2]).astype(np.float32)
            if n[-2] < least[g] or (word > 0 and (closure[:word] != before[:word]).any()):
                continue  # a small group, or a set that is reached from another one
            if closure.any():
                closed.append((g, closure, int(n[-2])))
            more = np.flatnonzero((n[:-2] >= least[g]) & (closure == 0))
            longer += [(g, closure, int(k)) for k in more[more > word]]
        waiting = longer

    held = counts([g for g, _, _ in closed], np.array([s for _, s, _ in closed]))
    found = [
        (groups[g], [vocabulary[k] for k in np.flatnonzero(s)], n, totals[groups[g]], int(every[-1]))
        for (g, s, n), every in zip(closed, held)
    ]
    return spark.createDataFrame(found, f"`{group}` {kind}, words array<string>, rows bigint, group_rows bigint, all_rows bigint")
