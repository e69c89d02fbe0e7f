"""Removing text that other documents already have, by hashes of its units.

A unit is a run of sentences inside a line that ends with a sentence of some length,
so that a passage pasted into other text still falls into the same units. White
space and case don't count. The earliest occurrence of each unit in the corpus
stays, by document id and position, and all others are cut out. What is cut is
reported with its place in the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recallkit.llm.tables import broadcast_if_small, documents, written

#: Words of the shortest unit that is removed, and of the shortest sentence that ends one.
#: Shorter lines, such as headings and list marks, may repeat by chance and stay.
MIN_WORDS = 5
#: Words of the shortest stretch of repeated units that is cut out. Common sentences repeat by chance, but hardly several in a row.
STRETCH_WORDS = 20

#: Characters of scripts that put no blanks between words (Thai, Lao, Burmese, Khmer, Japanese, Chinese); so many count as a word.
UNSPACED = re.compile(r"[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
CHARACTERS = 2

_END = re.compile(r"[.!?]+[^\S\n]+|[。！？｡။]+[」』）”’]*[^\S\n]*|\n")


def _is_long(words: list[str], min_words: int) -> bool:
    return len(words) >= min_words or sum(max(1, len(UNSPACED.findall(w)) // CHARACTERS) for w in words) >= min_words


def text_units(text: str, min_words: int) -> Iterator[tuple[int, int, list[str]]]:
    """(start, end, words) of each unit; together they make up the whole text."""
    start = at = 0
    words: list[str] = []
    for found in _END.finditer(text):
        sentence = text[at : found.end()].lower().split()
        words += sentence
        at = found.end()
        if _is_long(sentence, min_words) or found[0] == "\n":
            yield start, at, words
            start, words = at, []
    if start < len(text):
        yield start, len(text), words + text[at:].lower().split()


def _units(min_words: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, units, starts, ends = [], [], [], []
            for k, text in enumerate(batch.column("text").to_pylist()):
                for start, end, words in text_units(text, min_words):
                    if _is_long(words, min_words):
                        rows.append(k)
                        units.append(xxhash.xxh3_64_intdigest(" ".join(words)) - 2**63)
                        starts.append(start)
                        ends.append(end)
            own = batch.select(["doc_id", "text_key"]).take(pa.array(rows, pa.int64()))
            yield pa.record_batch(
                [*own.columns, pa.array(units, pa.int64()), pa.array(starts, pa.int32()), pa.array(ends, pa.int32())],
                ["doc_id", "text_key", "unit", "start", "end"],
            )

    return run


def long_stretches(text: str, spans: list[dict], min_words: int, stretch_words: int) -> list[dict]:
    """Those spans of repeated units that stand together with at least `stretch_words` words.
    Between them may be less than a unit, such as a short heading, which stays."""
    kept: list[dict] = []
    stretch: list[dict] = []
    for span in [*spans, None]:
        if stretch and (span is None or _is_long(text[stretch[-1]["end"] : span["start"]].split(), min_words)):
            if _is_long([word for s in stretch for word in text[s["start"] : s["end"]].split()], stretch_words):
                kept += stretch
            stretch = []
        stretch.append(span)
    return kept


def _cut(min_words: int, stretch_words: int):
    """Takes the long stretches of `removed` out of each text, and leaves these in `removed`."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, cut = [], []
            for text, removed in zip(batch.column("text").to_pylist(), batch.column("removed").to_pylist()):
                if removed and (removed := long_stretches(text, removed, min_words, stretch_words)):
                    edges = [0, *(x for span in removed for x in (span["start"], span["end"])), len(text)]
                    text = "".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
                texts.append(text)
                cut.append(removed)
            kind = batch.schema.field("removed").type
            yield pa.record_batch([batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(cut, kind)], ["doc_id", "text", "removed"])

    return run


def remove_repeated_units(docs: DataFrame, min_words: int = MIN_WORDS, stretch_words: int = STRETCH_WORDS) -> DataFrame:
    """Per row of `docs` (doc_id, text): doc_id, the text without units that occur
    earlier, and `removed`, the spans (start, end, kept_in) that were cut out, in order.
    Offsets count code points of the original text; kept_in is the document that has
    the unit first. Repeated units are only cut out where they make up a stretch of at
    least `stretch_words` words.

    Earlier means a smaller doc_id, then a smaller offset. A null text stays null.
    Rows without id stay as they are, and nothing is removed because of them. Equal
    rows are one document and stay equal. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_key"))
    kinds = "doc_id long, text_key long, unit long, start int, end int"
    units = written(docs.where("doc_id is not null and text is not null").mapInArrow(_units(min_words), kinds), "units")
    place = F.struct("doc_id", "start", "text_key")
    repeated = units.groupBy("unit").agg(F.min(place).alias("kept"), F.count("*").alias("n")).where("n > 1").drop("n")
    later = units.join(repeated, "unit").where(place != F.col("kept"))
    span = F.struct("start", "end", F.col("kept.doc_id").alias("kept_in"))
    spans = written(later.groupBy("doc_id", "text_key").agg(F.array_sort(F.collect_set(span)).alias("removed")), "spans")
    cut = docs.join(broadcast_if_small(spans), ["doc_id", "text_key"], "left")
    nothing = F.array().cast("array<struct<start:int,end:int,kept_in:long>>")
    cut = cut.select("doc_id", "text", F.coalesce("removed", nothing).alias("removed"))
    return cut.mapInArrow(_cut(min_words, stretch_words), cut.schema)


def documents_without_repeated_units(spark: SparkSession, folder: str) -> DataFrame:
    return remove_repeated_units(documents(spark, folder))
