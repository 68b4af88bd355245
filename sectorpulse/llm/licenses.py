"""License notices in documents, found by patience alignment with templates.

Words that occur once in both the template and the text region are anchors.
The longest increasing subsequence of the anchors is kept, and the gaps
between them are aligned in the same way.  The share of template words that
find their place is the coverage.

A region surrounds each occurrence of one of the template's rarest words in
the text.  Enough of these words are tried that a notice can't miss them all
and still reach the coverage asked for, so whole texts are searched and
repeated notices are found apart.

Licenses differ from their relatives in a word or a number only, so a template
can mark the words that name it.  These have to stand in the text without a
gap, and are then the first anchor.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from importlib import resources
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .text import ALPHANUMERIC, LOWER, blocks, span_hashes, word_spans

#: Short notices by which texts declare their license, with its name in double brackets.
NOTICES = {
    "Apache-2.0": "Licensed under the [[Apache License, Version 2.0]]",
    "MIT": "Released under the [[MIT License]]",
    "GPL-3.0": "This work is licensed under the [[GNU General Public License, version 3]]",
    "GPL-2.0": "This work is licensed under the [[GNU General Public License, version 2]]",
    "CC-BY-NC-4.0": "Licensed under [[CC BY-NC 4.0]]",
    "CC-BY-4.0": "Licensed under [[CC BY 4.0]]",
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "MPL-2.0": "This Source Code Form is subject to the terms of the [[Mozilla Public License, v. 2.0]]",
    "All-rights-reserved": "[[All rights reserved]]",
}
#: The GNU licenses share most of their text, so each must show its title.
TITLE = r"GNU (?:\w+ )?GENERAL PUBLIC LICENSE\s+Version \d(?:\.\d)?"
SCHEMA = "doc_id bigint, license string, coverage double, first_word bigint, last_word bigint"


def align(left: list[int], right: list[int]) -> list[tuple[int, int]]:
    """Pairs of positions of equal words, increasing on both sides."""
    pairs, gaps = [], [(0, len(left), 0, len(right))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and left[a] == right[c]:
            pairs.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and left[b - 1] == right[d - 1]:
            b, d = b - 1, d - 1
            pairs.append((b, d))
        ours, theirs = Counter(left[a:b]), Counter(right[c:d])
        at = {w: k for k, w in enumerate(right[c:d], c) if theirs[w] == 1}
        anchors = _longest_increasing([(k, at[w]) for k, w in enumerate(left[a:b], a) if ours[w] == 1 and w in at])
        if anchors:
            pairs += anchors
            edges = [(a - 1, c - 1), *anchors, (b, d)]
            gaps += [(p + 1, r, q + 1, s) for (p, q), (r, s) in zip(edges[:-1], edges[1:]) if p + 1 < r and q + 1 < s]
    return sorted(pairs)


def _longest_increasing(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of pairs, given in order of the first number, in which the second grows too."""
    tops: list[int] = []
    ends: list[int] = []
    back: list[int] = []
    for k, (_, y) in enumerate(pairs):
        pile = bisect_left(tops, y)
        back.append(ends[pile - 1] if pile else -1)
        tops[pile : pile + 1], ends[pile : pile + 1] = [y], [k]
    run, k = [], ends[-1] if ends else -1
    while k >= 0:
        run.append(pairs[k])
        k = back[k]
    return run[::-1]


def _words(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for first, end, data, bounds in blocks(column):
        data = LOWER[data]
        starts, ends, rows = word_spans(data, bounds, ALPHANUMERIC)
        yield first, span_hashes(data, starts, ends), np.searchsorted(rows, np.arange(end - first + 1))


def full_texts() -> dict[str, str]:
    """The licenses' own texts as templates, by name."""
    files = (resources.files(__package__) / "license_texts").iterdir()
    return {f.name.removesuffix(".txt"): re.sub(TITLE, r"[[\g<0>]]", f.read_text("utf-8"), count=1) for f in files if f.name.endswith(".txt")}


class Template(NamedTuple):
    """A template's words; those from ``start`` to ``stop`` name the license (none if equal)."""

    license: str
    words: np.ndarray
    start: int
    stop: int

    @classmethod
    def parse(cls, license: str, text: str) -> Template:
        before, _, rest = text.partition("[[")
        name, _, after = rest.partition("]]")
        _, words, edges = next(_words(pa.array([before, name, after])))
        return cls(license, words, int(edges[1]), int(edges[2]))


@lru_cache(maxsize=4)
def _templates(notices: tuple[tuple[str, str], ...]) -> tuple[list[Template], np.ndarray, np.ndarray]:
    """The templates, their vocabulary, and how often each template (column) has each word (row).

    The last row stands for all words that no template has.
    """
    templates = [Template.parse(name, text) for name, text in notices]
    vocabulary = np.unique(np.concatenate([t.words for t in templates]))
    counts = [np.bincount(np.searchsorted(vocabulary, t.words), minlength=len(vocabulary) + 1) for t in templates]
    return templates, vocabulary, np.stack(counts, axis=1)


def _named(template: Template, words: np.ndarray) -> Iterator[list[tuple[int, int]]]:
    """Alignments around each place where the license's name stands; words near the name are preferred."""
    size, (a, b) = len(template.words), (template.start, template.stop)
    ahead, behind = template.words[:a][::-1].tolist(), template.words[b:].tolist()
    places = np.flatnonzero(words[: max(0, len(words) - (b - a) + 1)] == template.words[a])
    for k in range(1, b - a):
        places = places[words[places + k] == template.words[a + k]]
    for at in places.tolist():
        end = at + b - a
        left = align(ahead, words[max(0, at - 2 * size) : at][::-1].tolist())
        right = align(behind, words[end : end + 2 * size].tolist())
        name = [(a + k, at + k) for k in range(b - a)]
        yield [(a - 1 - p, at - 1 - q) for p, q in reversed(left)] + name + [(b + p, end + q) for p, q in right]


def find(template: Template, words: np.ndarray, least: float) -> Iterator[tuple[float, int, int]]:
    """Coverage, first and last word of each region of ``words`` that covers ``least`` of the template or more."""
    wanted, size = Counter(template.words.tolist()), len(template.words)
    at = np.flatnonzero(np.isin(words, template.words))
    held = Counter(words[at].tolist())
    if sum(min(n, held[w]) for w, n in wanted.items()) < least * size:
        return
    if template.stop > template.start:
        for pairs in _named(template, words):
            if len(pairs) >= least * size and pairs[-1][1] - pairs[0][1] < 2 * size:
                yield len(pairs) / size, pairs[0][1], pairs[-1][1]
        return
    rare, missed = [], 0
    for word in sorted(wanted, key=lambda w: held[w]):
        rare.append(word)
        missed += wanted[word]
        if missed > (1 - least) * size:
            break
    free, needed = 0, template.words.tolist()
    for seed in at[np.isin(words[at], np.array(rare, np.uint64))].tolist():
        if seed >= free:
            start = max(free, seed - 2 * size)
            pairs = align(needed, words[start : seed + 2 * size].tolist())
            if len(pairs) >= least * size and pairs[-1][1] - pairs[0][1] < 2 * size:
                free = start + pairs[-1][1] + 1
                yield len(pairs) / size, start + pairs[0][1], free - 1


def scan(docs: DataFrame, notices: dict[str, str] = NOTICES, texts: dict[str, str] | None = None, least: float = 0.8) -> DataFrame:
    """One row per notice found: doc_id, license, coverage, first_word and last_word (counted from 0).

    Both the short ``notices`` and the licenses' own ``texts``, :func:`full_texts`
    unless given, are looked for.  Words in double brackets name the license
    and have to stand in the text as they are, with nothing between them.
    Words are runs of ASCII letters, digits and non-ASCII characters with A-Z
    lower-cased.  Of notices that overlap in a text, only the one that covers
    most words is kept, the first by name among equals.  Null and empty texts
    have none, repeated rows each have theirs, and other columns are ignored.
    """
    key = tuple(sorted([*notices.items(), *(full_texts() if texts is None else texts).items()]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates, vocabulary, counts = _templates(key)
        needed = least * counts.sum(axis=0)
        for batch in batches:
            ids, rows = batch["doc_id"].to_pylist(), []
            for first, words, edges in _words(batch["text"]):
                at = np.searchsorted(vocabulary, words)
                at[vocabulary[np.minimum(at, len(vocabulary) - 1)] != words] = len(vocabulary)
                for k, (a, b) in enumerate(zip(edges[:-1].tolist(), edges[1:].tolist()), first):
                    # Aligned are only templates of which the text has enough words anywhere.
                    likely = [templates[t] for t in np.flatnonzero(counts[np.unique(at[a:b])].sum(axis=0) >= needed).tolist()]
                    found = [(c * len(t.words), t.license, c, i, j) for t in likely for c, i, j in find(t, words[a:b], least)]
                    taken: list[tuple[int, int]] = []
                    for _, name, coverage, i, j in sorted(found, key=lambda x: (-x[0], x[1], x[3])):
                        if all(j < p or i > q for p, q in taken):
                            taken.append((i, j))
                            rows.append((ids[k], name, coverage, i, j))
            columns = list(zip(*rows)) or [()] * 5
            kinds = (pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], [x.split()[0] for x in SCHEMA.split(", ")])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(run, SCHEMA)
