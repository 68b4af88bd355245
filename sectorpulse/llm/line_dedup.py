"""Removal of lines that many documents repeat, by probing a minimal perfect hash.

1. Each document's distinct long lines are counted by hash.  Spark combines
   the counts before it shuffles them, so a line found everywhere costs one
   row per task.
2. The lines found in enough documents are dealt into shards.  Per shard, a
   minimal perfect hash maps the n lines to the slots 0 to n - 1 of compact
   arrays: a fingerprint, the number of documents, and the document that
   keeps the line.  The shards are files in the shared folder.
3. Documents probe these arrays where they lie; no line is joined or moved.
   A line that isn't indexed meets a foreign fingerprint and stays.  With more
   shards than a task holds, long stretches of text probe one shard after
   another, so that each is read once a stretch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import run_folder
from .shared import parquet_parts, read_part, without
from .text import mix

SPACE = b" \t\n\v\f\r"
#: Lines in a shard: at 24 bytes a line, a shard takes about 12 MB.
SHARD_LINES = 1 << 19
#: Shards that a worker keeps in memory.
SHARDS_HELD = 8
#: Text that probes the shards together where there are more of them than a worker keeps.
STRETCH_BYTES = 64 << 20


@dataclass(frozen=True)
class RepeatedLines:
    """Lines of ``min_chars`` characters, without outer space, found in ``min_docs`` documents or more."""

    min_chars: int = 40
    min_docs: int = 5

    def hashes(self, lines: list[bytes]) -> tuple[list[int], list[int]]:
        """Positions and 128-bit hashes of the lines that are long enough."""
        places, found = [], []
        for k, line in enumerate(lines):
            if len(line) >= self.min_chars:
                key = line.strip(SPACE).lower()
                if len(key) >= self.min_chars and (key.isascii() or len(key.decode()) >= self.min_chars):
                    places.append(k)
                    found.append(xxhash.xxh3_128_intdigest(key))
        return places, found


def _halves(hashes: list[int]) -> tuple[np.ndarray, np.ndarray]:
    raw = np.frombuffer(b"".join(x.to_bytes(16, "little") for x in hashes), np.uint64).reshape(-1, 2)
    return np.ascontiguousarray(raw[:, 0]), np.ascontiguousarray(raw[:, 1])


class PerfectHash:
    """Maps n distinct keys to 0 .. n - 1; any other key to any of them or to -1.

    Each level is a row of bits in which every key has one place.  Keys alone
    in their place set its bit, the others go on to the next level.  A key's
    slot is the number of bits set before its own.
    """

    def __init__(self, seed: int, sizes: np.ndarray, words: np.ndarray):
        self.seed, self.sizes, self.words = np.uint64(seed), sizes, words
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])

    @staticmethod
    def _keys(high: np.ndarray, low: np.ndarray, seed: np.uint64) -> np.ndarray:
        return mix(mix(high + seed) ^ low)

    @classmethod
    def build(cls, high: np.ndarray, low: np.ndarray) -> "PerfectHash":
        seed = next(s for s in count() if len(np.unique(cls._keys(high, low, np.uint64(s)))) == len(high))
        left, sizes, words = cls._keys(high, low, np.uint64(seed)), [], []
        while len(left):
            size = 64 * (len(left) * 3 // 128 + 1)
            place = (mix(left + np.uint64(len(sizes))) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(place, minlength=size) == 1
            sizes.append(size)
            words.append(np.packbits(alone, bitorder="little").view(np.uint64))
            left = left[~alone[place]]
        return cls(seed, np.array(sizes, np.int64), np.concatenate(words))

    def slots(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        keys, found = self._keys(high, low, self.seed), np.full(len(high), -1)
        left, offset = np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes.tolist()):
            place = (mix(keys[left] + np.uint64(level)) % np.uint64(size)).astype(np.int64) + offset
            word, bit = self.words[place >> 6], (place & 63).astype(np.uint64)
            hit = (word >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            found[left[hit]] = (self.before[place >> 6] + below)[hit]
            left, offset = left[~hit], offset + size
        return found


SHARD_SCHEMA = "shard int, seed bigint, sizes binary, words binary, fingerprints binary, n_docs binary, keepers binary"


def _build_shard(table: pa.Table) -> pa.Table:
    high, low = (np.array(table[c]).view(np.uint64) for c in ("high", "low"))
    index = PerfectHash.build(high, low)
    order = np.argsort(index.slots(high, low))
    columns = {
        "shard": pa.array([table["shard"][0].as_py()], pa.int32()),
        "seed": pa.array([int(index.seed)], pa.int64()),
        "sizes": index.sizes,
        "words": index.words,
        "fingerprints": low[order],
        "n_docs": np.array(table["n_docs"])[order],
        "keepers": np.array(table["keeper"])[order],
    }
    return pa.table({k: v if isinstance(v, pa.Array) else pa.array([v.tobytes()], pa.binary()) for k, v in columns.items()})


@lru_cache(maxsize=SHARDS_HELD)
def _shard(folder: str, shard: int) -> tuple[PerfectHash, np.ndarray, np.ndarray, np.ndarray] | None:
    parts = parquet_parts(f"{folder}/shard={shard}") if shard in _shards(folder) else []
    if not parts:
        return None
    row = read_part(folder, parts[0]).to_pylist()[0]
    index = PerfectHash(row["seed"], np.frombuffer(row["sizes"], np.int64), np.frombuffer(row["words"], np.uint64))
    return index, np.frombuffer(row["fingerprints"], np.uint64), np.frombuffer(row["n_docs"], np.int64), np.frombuffer(row["keepers"], np.int64)


@lru_cache(maxsize=4)
def _shards(folder: str) -> frozenset[int]:
    return frozenset(int(p.split("/shard=")[1].split("/")[0]) for p in parquet_parts(folder))


@dataclass(frozen=True)
class LineIndex:
    """A folder with the perfect hashes of repeated lines, and the number of shards they are dealt into."""

    folder: str
    shards: int

    def keepers(self, hashes: list[int], min_docs: int) -> np.ndarray:
        """For each line hash the document that keeps the line, or None where every document does."""
        high, low = _halves(hashes)
        keeper = np.full(len(high), None, object)
        if not self.shards:
            return keeper
        shard = high.view(np.int64) % self.shards
        for k in np.unique(shard).tolist():
            if loaded := _shard(self.folder, k):
                index, fingerprints, n_docs, keepers = loaded
                own = np.flatnonzero(shard == k)
                slots = index.slots(high[own], low[own])
                real = (slots >= 0) & (fingerprints[slots] == low[own]) & (n_docs[slots] >= min_docs)
                keeper[own[real]] = keepers[slots[real]]
        return keeper


def _count_lines(rule: RepeatedLines):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, docs = [], []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.large_binary()).to_pylist()):
                own = set(rule.hashes((text or b"").split(b"\n"))[1])
                hashes += own
                docs += [doc_id] * len(own)
            if hashes:
                high, low = _halves(hashes)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(high.view(np.int64)), pa.array(low.view(np.int64)), pa.array(docs, pa.int64())], ["high", "low", "doc_id"]
                )

    return run


def _stretches(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[list[pa.RecordBatch]]:
    """Batches in runs of ``size`` bytes or a little more."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(x.nbytes for x in held) >= size:
            yield held
            held = []
    yield held


def _lines(batch: pa.RecordBatch) -> Iterator[list[bytes]]:
    """Each text's lines, one text at a time."""
    return ((text.as_py() or b"").split(b"\n") for text in batch["text"].cast(pa.large_binary()))


def _drop_lines(rule: RepeatedLines, index: LineIndex):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for stretch in _stretches(batches, STRETCH_BYTES if index.shards > SHARDS_HELD else 0):
            places, hashes = [], []
            for batch in stretch:
                for lines in _lines(batch):
                    own, found = rule.hashes(lines)
                    places.append(own)
                    hashes += found
            long_lines, keepers = iter(places), iter(index.keepers(hashes, rule.min_docs))
            for batch in stretch:
                texts, n_lines, n_dropped = [], [], []
                for doc_id, lines, own in zip(batch["doc_id"].to_pylist(), _lines(batch), long_lines):
                    gone = {p for p in own if (k := next(keepers)) is not None and k != doc_id}
                    n_lines.append(len(lines))
                    n_dropped.append(len(gone))
                    texts.append(b"\n".join(x for k, x in enumerate(lines) if k not in gone).decode())
                kept = pa.array(texts, pa.string())
                if batch["text"].null_count:
                    kept = pc.if_else(pc.is_null(batch["text"]), None, kept)
                rest = [(c, batch[c]) for c in batch.schema.names if c != "text"]
                columns = [*rest, ("text", kept), ("n_lines", pa.array(n_lines, pa.int64())), ("n_dropped", pa.array(n_dropped, pa.int64()))]
                yield pa.RecordBatch.from_arrays([v for _, v in columns], [k for k, _ in columns])

    return run


def build_index(spark: SparkSession, docs: DataFrame, rule: RepeatedLines = RepeatedLines()) -> LineIndex:
    """Index the lines that ``docs`` (doc_id, text) repeat as often as ``rule`` says."""
    folder = run_folder(spark, "lines")
    (
        docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
        .mapInArrow(_count_lines(rule), "high bigint, low bigint, doc_id bigint")
        .groupBy("high", "low")
        .agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper"))
        .where((F.col("n_docs") >= rule.min_docs) & F.col("keeper").isNotNull())
        .write.parquet(f"{folder}/repeated")
    )
    repeated = spark.read.parquet(f"{folder}/repeated")
    shards = -(-repeated.count() // SHARD_LINES)
    if shards:
        (
            repeated.withColumn("shard", F.pmod("high", F.lit(shards)).cast("int"))
            .groupBy("shard")
            .applyInArrow(_build_shard, SHARD_SCHEMA)
            .write.partitionBy("shard")
            .parquet(f"{folder}/index")
        )
    return LineIndex(f"{folder}/index", shards)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, rule: RepeatedLines = RepeatedLines(), index: LineIndex | None = None) -> DataFrame:
    """All rows of ``docs`` with repeated lines gone from ``text``, and how many: n_lines before, n_dropped.

    Lines are compared without outer ASCII space and with A-Z lower-cased.  A
    repeated line stays only in the document with the largest doc_id that has
    it, there as often as it occurs.  An empty text is one empty line; a null
    text counts as one too and stays null.  A row without doc_id keeps no
    repeated line.  Rows that repeat a doc_id each count as a document and are
    treated alike.  Input columns named n_lines or n_dropped are replaced.

    Pass an ``index`` to use it again, also with a larger ``min_docs``.
    """
    docs = without(docs, "n_lines", "n_dropped")
    docs = docs.withColumns({"doc_id": F.col("doc_id").cast("bigint"), "text": F.col("text").cast("string")})
    index = index or build_index(spark, docs, rule)
    order = [c for c in docs.columns if c != "text"]
    types = {f.name: f.dataType.simpleString() for f in docs.schema.fields}
    schema = ", ".join(f"`{c}` {types[c]}" for c in order) + ", text string, n_lines bigint, n_dropped bigint"
    result = docs.select(*(F.col(f"`{c}`") for c in [*order, "text"])).mapInArrow(_drop_lines(rule, index), schema)
    return result.select(*(F.col(f"`{c}`") for c in docs.columns), "n_lines", "n_dropped")
