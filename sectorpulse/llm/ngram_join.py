"""Exact similarity join of documents on their word shingles, by parity sketches.

Two documents link when the Jaccard similarity of their shingle sets
reaches a threshold.  Every shingle toggles one bit of its document's
sketch, so the number of differing bits never exceeds the number of
differing shingles.

1. Sizes fall into bands such that partners lie in the same or in adjacent
   bands.  A band bounds the shingles in which two partners can differ, D.
   The sketch has at least D + 1 blocks, so partners agree in at least one.
   A block has 2^64 bits, so that only equal shingles toggle the same one and
   unrelated documents don't meet; it is held as the XOR of the numbers of
   its set bits.
2. A block in which no bit is set says nothing.  A document therefore repeats
   the sketch with new seeds until it has no more such blocks than the
   partners' agreeing blocks can spare.  Partners share every seed up to the
   first at which either stops, so no link is lost.
3. Documents with an equal block meet under the smallest of them.  Narrow
   sketches of the whole sets, folded to one width, rule out all pairs that
   differ in too many bits.
4. What remains forms small groups, to which the texts are sent once.  There
   the shingle sets decide.  Large groups are cut into pieces, and the group's
   first document visits each of them.  Whatever joins it needs no further
   comparison among itself; only the rest meets all other pieces.
5. Tasks return stars, not pairs, and components join them up.

Documents with equal sets are one node throughout.  Sets and shingles are
compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from math import exp, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import run_folder
from .components import components
from .shared import names_of, small_side
from .text import mix, shingle_sets, signed

#: Rows, and shingles in all, that one piece of a large group holds on average.
PIECE = 2048
PIECE_SHINGLES = 2_000_000
KEYS_AT_ONCE = 200_000


@dataclass(frozen=True)
class Similarity:
    """Shingles of ``words`` words; linked if 100 * intersection >= ``percent`` * union.

    Below 80 percent a sketch's blocks would hold too few shingles, and most would be blank.
    """

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if not 80 <= self.percent <= 100:
            raise ValueError("percent must be from 80 to 100")

    def links(self, common: int, left: int, right: int) -> bool:
        return 100 * common >= self.percent * (left + right - common)

    def differing(self, size):
        """The most shingles in which a set of ``size`` can differ from a partner no smaller than it."""
        return size * (100 - self.percent) // self.percent


@lru_cache(maxsize=8)
def _bands(rule: Similarity, largest: int) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """Lower bounds of the size bands; per band the number of blocks and of blank ones allowed."""
    lows, shape = [1], []
    while lows[-1] <= largest:
        low = lows[-1]
        lows.append(low * 100 // rule.percent + 1)
        apart = rule.differing(lows[-1] - 1)
        blocks = apart + 1
        while apart and blocks - apart - 1 < (blank := blocks * exp(-low / blocks)) + sqrt(blank) and blank >= 0.5:
            blocks += 1
        shape.append((blocks if apart else 0, blocks - apart - 1))
    return np.array(lows), shape


def _toggled(shingles: np.ndarray, blocks: int, salt: int, wide: bool) -> np.ndarray:
    """Blocks in which each shingle has toggled one bit: of 64 bits each, or ``wide`` ones by their set bits' numbers."""
    drawn = mix(shingles ^ np.uint64(salt * 0x9E3779B97F4A7C15 % 2**64))
    sketch = np.zeros(blocks, np.uint64)
    block = ((drawn >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)
    np.bitwise_xor.at(sketch, block.astype(np.int64), drawn if wide else np.uint64(1) << (drawn & np.uint64(63)))
    return sketch


def block_keys(shingles: np.ndarray, rule: Similarity) -> np.ndarray:
    """Keys of which two linked, unequal sets share at least one."""
    size = len(shingles)
    lows, shape = _bands(rule, 1 << max(size, 1).bit_length())
    own = int(np.searchsorted(lows, size, "right")) - 1
    keys = []
    for band in (own - 1, own):
        if band < 0 or not shape[band][0]:
            continue
        blocks, spare = shape[band]
        for seed in range(1000):
            salt = band * 1000 + seed + 1
            sketch = _toggled(shingles, blocks, salt, wide=True)
            told = np.flatnonzero(sketch)
            keys.append(mix(mix(sketch[told] + np.uint64(salt)) + told.astype(np.uint64)))
            if blocks - len(told) <= spare:
                break
        else:
            raise ValueError("no seed leaves enough blocks with a bit set")
    return np.concatenate(keys) if keys else shingles[:0]


def _set_id(shingles: np.ndarray) -> int:
    return int(mix(np.sum(shingles, keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def _whole_sketch(shingles: np.ndarray, rule: Similarity) -> bytes:
    """Parity bits of a set, a power of two.

    Unrelated sets differ in about half of the bits, so 8/3 as many bits as
    partners may have differing shingles tell the two apart.
    """
    bits = max(128, 1 << (rule.differing(len(shingles)) * 8 // 3).bit_length())
    return _toggled(shingles, bits // 64, 0, wide=False).tobytes()


def _fold(sketch: bytes, blocks: int) -> np.ndarray:
    """The sketch as it would have been made with fewer blocks."""
    return np.bitwise_xor.reduce(np.frombuffer(sketch, np.uint64).reshape(blocks, -1), axis=1)


def _sets(rule: Similarity):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(s), _set_id(s), _whole_sketch(s, rule)) for s in shingle_sets(batch["text"], rule.words)]
            sizes, ids, sketches = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), pa.array(sketches, pa.binary())],
                ["doc_id", "n_shingles", "set_id", "sketch"],
            )

    return run


def _key_batch(keys: list[np.ndarray], ids: list[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)), pa.array(np.concatenate(ids))], ["key", "set_id"])


def _keys(rule: Similarity):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen, keys, ids, held = set(), [], [], 0
            for shingles in shingle_sets(batch["text"], rule.words):
                if len(shingles) and (own := _set_id(shingles)) not in seen:
                    seen.add(own)
                    keys.append(signed(block_keys(shingles, rule)))
                    ids.append(np.full(len(keys[-1]), own))
                    held += len(keys[-1])
                if held >= KEYS_AT_ONCE:
                    yield _key_batch(keys, ids)
                    keys, ids, held = [], [], 0
            if keys:
                yield _key_batch(keys, ids)

    return run


def _stars(ids: np.ndarray, sizes: np.ndarray, sketches: np.ndarray, sides: np.ndarray, rule: Similarity, linked, folded: np.ndarray) -> list[tuple[int, int]]:
    """Join what ``linked`` accepts of the pairs whose sizes and sketches allow a link; (id, smallest id joined to it).

    Two documents that are both ``folded`` are not compared here, nor are two of
    the same side where there are two.
    """
    root = np.arange(len(ids))
    within = sides.min() == sides.max()
    for i in range(len(ids) - 1):
        small, large = np.minimum(sizes[i], sizes[i + 1 :]), np.maximum(sizes[i], sizes[i + 1 :])
        fits = (root[i + 1 :] != root[i]) & (100 * small >= rule.percent * large)
        if not within:
            fits &= sides[i + 1 :] != sides[i]
        if folded[i]:
            fits &= ~folded[i + 1 :]
        rest = np.flatnonzero(fits) + i + 1
        apart = np.bitwise_count(sketches[rest] ^ sketches[i]).sum(axis=1, dtype=np.int64)
        for j in rest[apart <= rule.differing(small[rest - i - 1])].tolist():
            if root[i] != root[j] and linked(i, j):
                root[root == root[j]] = root[i]
    lowest: dict[int, int] = {}
    for own, r in zip(ids.tolist(), root.tolist()):
        lowest[r] = min(lowest.get(r, own), own)
    return [(own, lowest[r]) for own, r in zip(ids.tolist(), root.tolist()) if own != lowest[r]]


def _stars_by_width(ids: np.ndarray, sizes: np.ndarray, sketches: list[bytes], sides: np.ndarray, rule: Similarity, linked=lambda i, j: True) -> list[tuple[int, int]]:
    """The stars of documents with sketches of several widths, so that a long one does not widen all others.

    Each pair is compared at the width of the narrower sketch; partners'
    widths differ by a factor of two at most.
    """
    widths, stars = np.array([len(x) // 8 for x in sketches]), []
    for width in np.unique(widths).tolist():
        own = np.flatnonzero((widths == width) | (widths == 2 * width))
        if len(own) > 1:
            folded = np.stack([_fold(sketches[k], width) for k in own.tolist()])
            stars += _stars(ids[own], sizes[own], folded, sides[own], rule, lambda i, j, own=own: linked(own[i], own[j]), widths[own] > width)
    return stars


def _apart(members: np.ndarray, ids: np.ndarray, stars: list[tuple[int, int]], meet: int) -> list[int]:
    """The members that no star joins to the one named as the group; all of them where that one has no id."""
    if not (members == meet).any():
        return members.tolist()
    root = {k: k for k in ids.tolist()}

    def top(k: int) -> int:
        while root[k] != k:
            root[k] = k = root[root[k]]
        return k

    for a, b in stars:
        root[top(a)] = top(b)
    first = top(int(ids[members == meet][0]))
    return [m for m, k in zip(members.tolist(), ids.tolist()) if top(k) != first]


LINKS = "a bigint, b bigint, meet bigint, member bigint"


def _links(found: list[tuple[int | None, int | None, int, int | None]]) -> pa.Table:
    """Links (a, b), and the members of a group in pieces that are still to meet the other pieces."""
    columns = zip(*found) if found else ((), (), (), ())
    return pa.table({name: pa.array(c, pa.int64()) for name, c in zip(names_of(LINKS), columns)})


def _compared(table: pa.Table, rule: Similarity, sketches: list[bytes], linked=lambda i, j: True) -> list[tuple]:
    """Rows of :func:`_links` for the rows of one place."""
    ids, members, sizes, sides = (np.array(table[c]) for c in ("doc_id", "member", "n_shingles", "side"))
    meet = table["meet"][0].as_py()
    stars = _stars_by_width(ids, sizes, sketches, sides, rule, linked)
    left = _apart(members, ids, stars, meet) if table["pieces"][0].as_py() > 1 else []
    return [(a, b, meet, None) for a, b in stars] + [(None, None, meet, m) for m in left]


def _sift(rule: Similarity):
    """Of the documents that met, those whose sketches allow a link."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("meet", "ascending"), ("low", "ascending"), ("high", "ascending")])
        places = np.stack([np.array(table[c]) for c in ("meet", "low", "high")])
        cuts = [0, *(np.flatnonzero((places[:, 1:] != places[:, :-1]).any(axis=0)) + 1).tolist(), table.num_rows]
        sketches, found = table["sketch"].to_pylist(), []
        for a, b in zip(cuts[:-1], cuts[1:]):
            found += _compared(table.slice(a, b - a), rule, sketches[a:b])
        return _links(found)

    return run


def _verify(rule: Similarity):
    """Of the documents that may link, those that do."""

    def run(table: pa.Table) -> pa.Table:
        sets = list(shingle_sets(table["text"], rule.words))

        def linked(i: int, j: int) -> bool:
            return rule.links(len(np.intersect1d(sets[i], sets[j], assume_unique=True)), len(sets[i]), len(sets[j]))

        table = table.append_column("n_shingles", pa.array([len(s) for s in sets], pa.int64()))
        return _links(_compared(table, rule, [_whole_sketch(s, rule) for s in sets], linked))

    return run


PLACE = ("member", "meet", "pieces", "low", "high", "side")


def _pieces() -> Column:
    """The number of bounded pieces for a group of ``members`` rows with ``shingles``."""
    return F.ceil(F.greatest(F.count("*") / PIECE, F.sum("shingles") / PIECE_SHINGLES)).cast("int")


def _first_places(cut: DataFrame) -> DataFrame:
    """Each member in its own piece, and the one that the group is named for in all of them."""
    every = F.sequence(F.lit(0), F.col("pieces") - 1)
    low = F.explode(F.when(F.col("member") == F.col("meet"), every).otherwise(F.array("piece")))
    return cut.withColumns({"low": low, "high": F.lit(0), "side": F.lit(0)}).select(*PLACE)


def _later_places(cut: DataFrame, left: DataFrame) -> DataFrame:
    """Those ``left`` (meet, member) on one side, all members of their group on the other; both sides in pieces."""
    left = cut.join(left, ["meet", "member"])
    turns = left.groupBy("meet").agg(_pieces().alias("turns"))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    own = left.join(turns, "meet").withColumns({"low": every("pieces"), "high": F.pmod(F.xxhash64("member", F.lit(1)), "turns").cast("int"), "side": F.lit(0)})
    others = cut.join(turns, "meet").withColumns({"low": F.col("piece"), "high": every("turns"), "side": F.lit(1)})
    return own.unionByName(others).withColumn("pieces", F.lit(1)).select(*PLACE)


def _group_links(spark: SparkSession, members: DataFrame, compare: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Links (a, b) that join up what ``compare`` finds linked in the groups of ``members`` (member, meet, shingles)."""
    cut = members.join(members.groupBy("meet").agg(_pieces().alias("pieces")), "meet")
    cut = cut.withColumn("piece", F.pmod(F.xxhash64("member"), "pieces").cast("int"))
    path = f"{run_folder(spark, 'links')}/first"
    compare(_first_places(cut)).write.parquet(path)
    found = spark.read.parquet(path)
    left = found.where("member is not null").select("meet", "member").distinct()
    links = found.where("a is not null")
    return (links if left.isEmpty() else links.unionByName(compare(_later_places(cut, left)))).select("a", "b")


def similar_groups(spark: SparkSession, docs: DataFrame, rule: Similarity = Similarity()) -> DataFrame:
    """Per document: doc_id, n_shingles and component_id, the smallest doc_id reachable over links.

    Null, empty and blank texts have no shingles and link with nothing.
    Repeated rows count as one; a row without doc_id links with nothing.
    Other columns of ``docs`` are ignored, whatever their names.  An empty
    table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    folder = run_folder(spark, "similar")
    docs.mapInArrow(_sets(rule), "doc_id bigint, n_shingles bigint, set_id bigint, sketch binary").write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    nodes = sets.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("node"))

    lowest = F.min("set_id").over(Window.partitionBy("key"))
    docs.mapInArrow(_keys(rule), "key bigint, set_id bigint").select("set_id", lowest.alias("meet")).where(
        "set_id <> meet"
    ).distinct().write.parquet(f"{folder}/meeting")
    meeting = spark.read.parquet(f"{folder}/meeting")
    invited = meeting.unionByName(meeting.select(F.col("meet").alias("set_id"), "meet").distinct())
    sketched = sets.join(nodes.withColumnRenamed("node", "doc_id"), ["set_id", "doc_id"]).withColumnRenamed("set_id", "member")
    tasks = max(1, meeting.count() // 4000)

    def sift(places: DataFrame) -> DataFrame:
        task = F.pmod(F.xxhash64("meet", "low", "high"), F.lit(tasks))
        return places.join(sketched, "member").groupBy(task).applyInArrow(_sift(rule), LINKS)

    possible = _group_links(spark, invited.select(F.col("set_id").alias("member"), "meet", F.lit(0).alias("shingles")), sift)
    grouped = components(spark, possible).select(F.col("node").alias("doc_id"), F.col("component").alias("meet"))
    grouped = grouped.unionByName(grouped.select(F.col("meet").alias("doc_id"), "meet").distinct())
    lengths = sets.groupBy("doc_id").agg(F.max("n_shingles").alias("shingles"))

    def verify(places: DataFrame) -> DataFrame:
        # Few documents are left to compare, so they mostly go to the texts and not all texts to them.
        path = f"{run_folder(spark, 'places')}/rows"
        places.withColumn("doc_id", F.col("member")).write.parquet(path)
        gathered = docs.join(small_side(spark.read.parquet(path)), "doc_id")
        return gathered.groupBy("meet", "low", "high").applyInArrow(_verify(rule), LINKS)

    links = _group_links(spark, grouped.join(lengths, "doc_id").withColumnRenamed("doc_id", "member"), verify)
    joined = components(spark, links)
    return (
        sets.drop("sketch").distinct()
        .join(nodes, "set_id", "left")
        .join(joined, "node", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "node", "doc_id").alias("component_id"))
    )
