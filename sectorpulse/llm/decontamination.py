"""Benchmark passages in training documents, found through a positional inverted index.

The index is a table of segments.  A segment covers about 256 KB of
neighbouring documents and stores, for each word, the sorted positions at
which it occurs, in as few bytes as the segment's length allows.  Building it
needs no shuffle, and one index serves any number of benchmarks.

A search takes a phrase's words from the rarest of the segment to the most
frequent.  The rarest word's positions, less its place in the phrase, are
the possible starts; each further list, less that word's place, leaves the
starts it holds too.  With a slop, a word may stand up to so many words off
its place, which finds passages in close proximity.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import run_folder
from .shared import parquet_parts, read_part
from .text import ALPHANUMERIC, LOWER, blocks, span_hashes, word_spans

SEGMENT_SCHEMA = "doc_ids binary, present binary, edges binary, terms binary, counts binary, positions binary"
#: Benchmark text that a task searches for at once; a longer benchmark takes several turns.
QUERY_BYTES = 8 << 20
#: Segments that a task holds while the parts of a long benchmark pass by, in bytes of the index.
HELD_BYTES = 16 << 20


def _narrow(numbers: np.ndarray) -> np.ndarray:
    """The numbers, none below zero, in the fewest bytes that hold the largest."""
    return numbers.astype(np.min_scalar_type(int(numbers.max(initial=0))))


def _widen(data: bytes, count: int) -> np.ndarray:
    """What :func:`_narrow` was given: ``count`` numbers."""
    return np.frombuffer(data, f"u{len(data) // count}" if count else np.uint8).astype(np.int32)


def _words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and the row bounds among them."""
    data = LOWER[data]
    starts, ends, rows = word_spans(data, bounds, ALPHANUMERIC)
    return span_hashes(data, starts, ends), np.searchsorted(rows, np.arange(len(bounds)))


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch["doc_id"]
        for first, end, data, bounds in blocks(batch["text"]):
            words, edges = _words(data, bounds)
            order = np.argsort(words, kind="stable")
            ordered = words[order]
            heads = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(words) else order
            own = ids.slice(first, end - first)
            columns = (
                np.array(own.fill_null(0), dtype=np.int64),
                np.array(own.is_valid()),
                edges.astype(np.int32),
                ordered[heads],
                _narrow(np.diff(np.append(heads, len(words)))),
                _narrow(order),
            )
            yield pa.RecordBatch.from_arrays([pa.array([c.tobytes()], pa.binary()) for c in columns], [x.split()[0] for x in SEGMENT_SCHEMA.split(", ")])


def build_index(spark: SparkSession, docs: DataFrame) -> str:
    """Write the positional index of ``docs`` (doc_id, text); returns its folder."""
    folder = f"{run_folder(spark, 'positions')}/segments"
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    docs.mapInArrow(_segments, SEGMENT_SCHEMA).write.parquet(folder)
    return folder


class Segment:
    def __init__(self, row: dict[str, bytes]):
        self.doc_ids, self.edges = np.frombuffer(row["doc_ids"], np.int64), np.frombuffer(row["edges"], np.int32)
        self.present = np.frombuffer(row["present"], bool)
        self.terms, self.positions = np.frombuffer(row["terms"], np.uint64), _widen(row["positions"], int(self.edges[-1]))
        self.ends = np.cumsum(_widen(row["counts"], len(self.terms)), dtype=np.int64)
        self.hit = np.zeros(len(self.positions), bool)
        self.found: list[set[str]] = [set() for _ in self.doc_ids]

    def find(self, terms: np.ndarray) -> np.ndarray:
        """Each word's number in the segment, -1 for words it doesn't have."""
        if not len(self.terms):
            return np.full(terms.shape, -1)
        at = np.minimum(np.searchsorted(self.terms, terms), len(self.terms) - 1)
        return np.where(self.terms[at] == terms, at, -1)

    def postings(self, term: int) -> np.ndarray:
        return self.positions[self.ends[term - 1] if term else 0 : self.ends[term]]

    def matches(self, phrase: np.ndarray, slop: int) -> np.ndarray:
        """Where the phrase, given by word numbers, starts inside one document."""
        lists = [self.postings(t) for t in phrase.tolist()]
        places = sorted(range(len(lists)), key=lambda k: len(lists[k]))
        starts = lists[places[0]] - places[0]
        for k in places[1:]:
            wanted, held = starts + k, lists[k]
            at = np.searchsorted(held, wanted - slop)
            starts = starts[(at < len(held)) & (held[np.minimum(at, len(held) - 1)] <= wanted + slop)]
        first = np.searchsorted(self.edges, starts, "right")
        inside = (starts >= 0) & (starts + len(phrase) <= self.edges[np.minimum(first, len(self.edges) - 1)])
        return starts[inside]


@lru_cache(maxsize=1)
def _phrases(folder: str, part: str, window: int) -> list[tuple[np.ndarray, np.ndarray, list[str]]]:
    """Distinct windows of benchmark items by length: word hashes, item numbers, and the items' ids."""
    table = read_part(folder, part)
    by_length: dict[int, tuple[list, list]] = {}
    for first, end, data, bounds in blocks(table["text"]):
        words, edges = _words(data, bounds)
        for item, (a, b) in enumerate(zip(edges[:-1].tolist(), edges[1:].tolist()), first):
            if b > a:
                size = min(window, b - a)
                rows, items = by_length.setdefault(size, ([], []))
                rows.append(np.lib.stride_tricks.sliding_window_view(words[a:b], size))
                items.append(np.full(b - a - size + 1, item))
    ids = table["item_id"].to_pylist()
    return [(np.concatenate(rows), np.concatenate(items), ids) for rows, items in by_length.values()]


def _stretches(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[list[Segment]]:
    """Segments in runs of ``least`` bytes or a little more."""
    held, size = [], 0
    for batch in batches:
        for k in range(batch.num_rows):
            row = {c: batch[c][k].as_py() for c in batch.schema.names}
            held.append(Segment(row))
            size += sum(map(len, row.values()))
            if size >= least:
                yield held
                held, size = [], 0
    yield held


def _mark(segment: Segment, phrases: np.ndarray, items: np.ndarray, ids: list[str], slop: int) -> None:
    """Note in the segment which of its words lie in a phrase, and the items found in each document."""
    numbers = segment.find(phrases)
    for row in np.flatnonzero((numbers >= 0).all(axis=1)).tolist():
        starts = segment.matches(numbers[row], slop)
        for start in starts.tolist():
            segment.hit[start : start + phrases.shape[1]] = True
        for doc in np.unique(np.searchsorted(segment.edges, starts, "right") - 1).tolist():
            segment.found[doc].add(ids[items[row]])


def _search(folder: str, window: int, slop: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = parquet_parts(folder)
        for segments in _stretches(batches, HELD_BYTES if len(parts) > 1 else 0):
            for part in parts:
                for phrases, items, ids in _phrases(folder, part, window):
                    for segment in segments:
                        _mark(segment, phrases, items, ids, slop)
            for segment in segments:
                hits = np.concatenate([[0], np.cumsum(segment.hit)])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(segment.doc_ids, mask=~segment.present),
                        pa.array(np.diff(segment.edges).astype(np.int64)),
                        pa.array(np.diff(hits[segment.edges])),
                        pa.array([sorted(x) for x in segment.found], pa.list_(pa.string())),
                    ],
                    ["doc_id", "n_words", "n_hit", "items"],
                )

    return run


def find_benchmark(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0, index: str | None = None) -> DataFrame:
    """Per document: n_words, n_hit (words inside an occurrence of a window), items (ids of the items found, as text, sorted).

    A window is ``window`` consecutive words of an item; a shorter item is one
    window.  Words are runs of ASCII letters, digits and non-ASCII characters,
    with A-Z lower-cased, compared by 64-bit hash.  Documents and items
    without words, null texts included, match nothing; an item without id is
    left out.  Repeated rows each get a row.  Other columns are ignored.
    Empty tables are allowed.  Pass an ``index`` to search it again.
    """
    index = index or build_index(spark, docs)
    folder = f"{run_folder(spark, 'phrases')}/items"
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    items = items.where("item_id is not null and text is not null")
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    items.repartition(size // QUERY_BYTES + 1).write.parquet(folder)
    return spark.read.parquet(index).mapInArrow(
        _search(folder, window, slop), "doc_id bigint, n_words bigint, n_hit bigint, items array<string>"
    )
