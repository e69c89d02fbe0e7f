"""License notices inside texts, found by patience alignment with templates.

Near each word that a notice can't do without, the text is aligned with the
template: words that occur once in both are anchors, the longest run of anchors
in the same order holds, and the gaps between them are aligned in the same way.
The share of the template's words that find their place is its coverage. The words
that tell a license from others, such as its name and version, must all find theirs.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recallkit.llm.tables import documents

#: Wording of common license notices.
TEMPLATES = {
    "MIT": "Released under the MIT License.",
    "MIT permission notice": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, "
    "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished "
    "to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or "
    "substantial portions of the Software.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL notice": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as "
    "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "BSD redistribution": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met:",
    "Creative Commons": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "All rights reserved": "All rights reserved.",
    "BSD": "Released under the BSD License.",
    "ISC": "Released under the ISC License.",
}
TEMPLATES |= {f"Apache-{v}": f"Licensed under the Apache License, Version {v}." for v in ("1.0", "1.1")}
TEMPLATES |= {f"MPL-{v}": f"Licensed under the Mozilla Public License, Version {v}." for v in ("1.0", "1.1", "2.0")}
for _name, _kind, _version in [
    ("GPL-1.0", "", "1"), ("GPL-2.0", "", "2"), ("LGPL-2.0", "Library ", "2"), ("LGPL-2.1", "Lesser ", "2.1"), ("LGPL-3.0", "Lesser ", "3"), ("AGPL-3.0", "Affero ", "3"),
]:
    for _from, _to in (("GPL-3.0", _name), ("GPL notice", f"{_name} notice")):
        TEMPLATES[_to] = TEMPLATES[_from].replace("GNU ", f"GNU {_kind}").replace("version 3", f"version {_version}")
for _kind, _terms in {
    "BY": "", "BY-SA": "-ShareAlike", "BY-ND": "-NoDerivatives", "BY-NC": "-NonCommercial", "BY-NC-SA": "-NonCommercial-ShareAlike", "BY-NC-ND": "-NonCommercial-NoDerivatives",
}.items():
    for _version, _scope in {"1.0": "Generic", "2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}.items():
        TEMPLATES[f"CC-{_kind}-{_version}"] = f"Licensed under CC {_kind} {_version}."
        if (_kind, _version) != ("BY", "4.0"):
            TEMPLATES[f"Creative Commons {_kind} {_version}"] = f"This work is licensed under a Creative Commons Attribution{_terms} {_version} {_scope} License."
#: The shortest ways to name a license, as in a list of several.
TEMPLATES |= {
    "MIT named": "MIT License",
    "MIT-0": "Released under the MIT-0 License.",
    "MIT-0 named": "MIT-0",
    "MIT No Attribution": "MIT No Attribution",
    "Apache-2.0 named": "Apache License, Version 2.0",
    "CC0-1.0": "CC0 1.0",
    "CC0": "Released under CC0.",
    "BSL-1.0": "Boost Software License, Version 1.0",
    "Unlicense": "Released under the Unlicense.",
    "Zlib": "Released under the zlib License.",
}
TEMPLATES |= {f"EPL-{v}": f"Eclipse Public License, Version {v}" for v in ("1.0", "2.0")}
TEMPLATES |= {f"{k}-{v}.0 named": f"GNU {k} v{v}" for k in ("GPL", "LGPL", "AGPL") for v in ("2", "3") if (k, v) != ("AGPL", "2")}
#: Function words, which say nothing about where a notice stands.
COMMON = set("a all an and any are as at be by for from in is it no of on or so that the this to under use version with you".split())
#: Words that make another license of a notice when they are added to it; so do versions.
NAMES = set(
    "affero agpl alike apache attribution boost bsd cc cc0 commercial creative derivatives derivs documentation eclipse gnu gpl isc lesser lgpl library mit mozilla nc nd noncommercial "
    "noderivatives noderivs sa share sharealike unlicense zlib".split()
)
#: Gaps without anchors are aligned in one table up to this many pairs of words; larger ones are halved first.
PAIRS = 20_000

_WORD = re.compile(r"\w+(?:\.\d+)*")
_VERSION = re.compile(r"v?(\d{1,2}(?:\.\d+)*?)(?:\.0)*")


def _plain(word: str) -> str:
    """A word with versions written in one way: 3 for v3 and 3.0."""
    version = _VERSION.fullmatch(word)
    return version[1] if version else word


def telling_places(words: list[str], others: list[list[str]], percent: int) -> set[int]:
    """Places of a template's words that tell its license from others: names, versions, and
    all words that are missing in another template which has `percent` % of the rest."""
    telling = {k for k, w in enumerate(words) if w in NAMES or _VERSION.fullmatch(w) or (w == "by" and words[k - 1 : k] == ["cc"])}
    for other in others:
        known = set(other)
        if 100 * sum(w in known for w in words) >= percent * len(words):
            pairs = patience_alignment(words, other)
            if 100 * len(pairs) >= percent * len(words):
                telling |= set(range(len(words))) - {i for i, _ in pairs}
    return telling


def _increasing(places: list[int]) -> list[int]:
    """Positions in `places` of its longest increasing subsequence (patience sorting)."""
    tops: list[int] = []
    piles: list[int] = []
    below = [-1] * len(places)
    for k, x in enumerate(places):
        pile = bisect_left(tops, x)
        below[k] = piles[pile - 1] if pile else -1
        tops[pile : pile + 1] = [x]
        piles[pile : pile + 1] = [k]
    k, out = piles[-1] if piles else -1, []
    while k >= 0:
        out.append(k)
        k = below[k]
    return out[::-1]


def _common_lengths(a: list[str], b: list[str]) -> list[int]:
    """Length of the longest common subsequence of `a` and each beginning of `b`."""
    row = [0] * (len(b) + 1)
    for x in a:
        before = 0
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], before + 1 if x == y else max(row[j], row[j - 1])
    return row


def _pairwise(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """The longest common subsequence of two gaps. Large ones are cut in two where the
    halves have most in common (Hirschberg), so memory grows with their length only."""
    if len(a) > 1 and len(a) * len(b) > PAIRS:
        half = len(a) // 2
        left, right = _common_lengths(a[:half], b), _common_lengths(a[half:][::-1], b[::-1])[::-1]
        cut = max(range(len(b) + 1), key=lambda j: left[j] + right[j])
        return _pairwise(a[:half], b[:cut]) + [(i + half, j + cut) for i, j in _pairwise(a[half:], b[cut:])]
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(len(a) - 1, -1, -1):
        for j in range(len(b) - 1, -1, -1):
            best[i][j] = best[i + 1][j + 1] + 1 if a[i] == b[j] else max(best[i + 1][j], best[i][j + 1])
    i = j = 0
    pairs = []
    while i < len(a) and j < len(b):
        if a[i] == b[j]:
            pairs.append((i, j))
            i, j = i + 1, j + 1
        elif best[i + 1][j] >= best[i][j + 1]:
            i += 1
        else:
            j += 1
    return pairs


def patience_alignment(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """Pairs (place in a, place in b) of equal words, increasing in both."""
    pairs, gaps = [], [(0, len(a), 0, len(b))]
    while gaps:
        a0, a1, b0, b1 = gaps.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            pairs.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        while a0 < a1 and b0 < b1 and a[a1 - 1] == b[b1 - 1]:
            a1, b1 = a1 - 1, b1 - 1
            pairs.append((a1, b1))
        if a0 == a1 or b0 == b1:
            continue
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        place = {w: k for k, w in enumerate(b[b0:b1], b0) if in_b[w] == 1}
        unique = [(k, place[w]) for k, w in enumerate(a[a0:a1], a0) if in_a[w] == 1 and w in place]
        anchors = [unique[k] for k in _increasing([j for _, j in unique])]
        if anchors:
            pairs += anchors
            edges = [(a0 - 1, b0 - 1), *anchors, (a1, b1)]
            gaps += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:]) if k - i > 1 and m - j > 1]
        else:
            pairs += [(a0 + i, b0 + j) for i, j in _pairwise(a[a0:a1], b[b0:b1])]
    return sorted(pairs)


def key_words(words: list[str], percent: int) -> set[str]:
    """Words of a template of which every text that covers `percent` % has one:
    its longest words that aren't common, one more than may be missing."""
    missing = len(words) - -(-percent * len(words) // 100)
    ranked = sorted(range(len(words)), key=lambda k: (words[k] in COMMON, -len(words[k]), k))
    return {words[k] for k in ranked[: missing + 1]}


class Scanner:
    """Looks for every template in a text."""

    def __init__(self, templates: dict[str, str], percent: int):
        self.percent = percent
        self.templates = {name: _WORD.findall(text.lower()) for name, text in templates.items()}
        self.keys = {name: key_words(words, percent) for name, words in self.templates.items() if words}
        self.plain = {name: [_plain(w) for w in words] for name, words in self.templates.items()}
        self.telling = {name: telling_places(words, list(self.plain.values()), percent) for name, words in self.plain.items()}
        self.every = sorted(set().union(*self.keys.values()), key=len, reverse=True)
        self.any_key = re.compile(rf"\b(?:{'|'.join(map(re.escape, self.every))})\b", re.IGNORECASE)

    def scan(self, text: str) -> list[tuple[str, int, int, float]]:
        """(template, start, end, coverage) in order; of notices that overlap, the one with most words."""
        lower = text.lower()
        if not any(word in lower for word in self.every):
            return []
        found = []
        words = [(m.start(), m.end(), _plain(m[0].lower())) for m in _WORD.finditer(text)]
        starts = [x[0] for x in words]
        seen: dict[str, int] = {}
        for hit in self.any_key.finditer(text):
            word, at = hit[0].lower(), bisect_left(starts, hit.start())
            for name, keys in self.keys.items():
                if word in keys and hit.start() >= seen.get(name, 0):
                    if match := self._match(name, words, at, word):
                        found.append(match)
                        seen[name] = match[2][1]
        out: list[tuple[str, int, int, float]] = []
        for n, coverage, (start, end), name in sorted(found, key=lambda x: (-x[0], -x[1], x[2], x[3])):
            if all(end <= a or start >= b for _, a, b, _ in out):
                out.append((name, start, end, coverage))
        return sorted(out, key=lambda x: x[1:3])

    def _match(self, name: str, words: list[tuple[int, int, str]], at: int, word: str) -> tuple[int, float, tuple[int, int], str] | None:
        template, telling = self.plain[name], self.telling[name]
        own = {template[k] for k in telling}
        best = None
        for k in [k for k, w in enumerate(self.templates[name]) if w == word]:
            # Without slack, a second notice close by can't draw words to itself; a mere name has no words inside.
            for slack in (2 + len(template) // 4, 0) if len(template) > 3 else (0,):
                near = words[max(0, at - k - slack) : at + len(template) - k + slack]
                if not own <= {x[2] for x in near}:
                    break
                pairs = patience_alignment([x[2] for x in near], template)
                if 100 * len(pairs) >= self.percent * len(template) and self._tells(near, pairs, telling, own):
                    if best is None or len(pairs) > best[0]:
                        best = (len(pairs), len(pairs) / len(template), (near[pairs[0][0]][0], near[pairs[-1][0]][1]), name)
                    break
        return best

    @staticmethod
    def _tells(near: list[tuple[int, int, str]], pairs: list[tuple[int, int]], telling: set[int], own: set[str]) -> bool:
        """Whether all telling words are aligned, and none of another license stands between them."""
        places = [i for i, j in pairs if j in telling]
        if len(places) < len(telling):
            return False
        between = {x[2] for x in near[places[0] : places[-1]]} - own if places else set()
        return not any(w in NAMES or _VERSION.fullmatch(w) for w in between)


def _scan(scanner: Scanner):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(i, *x) for i, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()) if text for x in scanner.scan(text)]
            ids, names, starts, ends, coverage = zip(*rows) if rows else ((),) * 5
            yield pa.record_batch(
                [pa.array(ids, pa.int64()), pa.array(names, pa.string()), pa.array(starts, pa.int32()), pa.array(ends, pa.int32()), pa.array(coverage, pa.float64())],
                ["doc_id", "license", "start", "end", "coverage"],
            )

    return run


def find_licenses(docs: DataFrame, templates: dict[str, str] = TEMPLATES, percent: int = 80) -> DataFrame:
    """(doc_id, license, start, end, coverage) for each place in a text (doc_id, text)
    that has at least `percent` % of a template's words in their order, among them all
    that tell its license from others.

    Offsets count code points. A text may hold several notices; a null or empty one
    holds none. Rows stand alone, so equal or null ids are no matter; other columns
    are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return docs.mapInArrow(_scan(Scanner(templates, percent)), "doc_id long, license string, start int, end int, coverage double")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    return find_licenses(documents(spark, folder))
