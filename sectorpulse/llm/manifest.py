"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each that it belongs to them.

The rows of a tree are its leaves, in order of their key.  Each run of eight
neighbouring nodes makes a parent, until one is left; the trees' roots, in
order of the trees' names, make one more tree in the same way.

The leaves are dealt in aligned spans of 4096, so that a span is a whole
subtree.  Its builder writes the nodes in the order in which they are
completed: a node right after the last of its children.  That is postorder, so
a node's position in the log follows from the sizes of the subtrees before it,
and a proof reads the siblings it needs by position, without stored links.
The spans' roots are the leaves of the next tier, until one span is left.
Proofs are handed down from the top tier, one per span, so no row is ever
joined with the nodes above its span.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import run_folder
from .shared import names_of, small_side

ARITY = 8
#: Levels that one builder adds above its leaves.
LEVELS = 4
SPAN = ARITY**LEVELS

SPANS = "tree bigint, span bigint, total bigint, root binary, log binary, keys array<bigint>, claims array<binary>"
PATHS = "tree bigint, span bigint, path array<binary>, subroot binary"
PROOFS = "key bigint, leaf string, subroot string, path array<string>, folded_root string"


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 of a row: every value as its UTF-8 byte count, a colon and itself, a null as a dash."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def _digest(text: bytes) -> bytes:
    return hashlib.sha256(text).hexdigest().encode()


class Span:
    """The shape of a subtree over up to 4096 leaves of a tree, of which ``total`` exist."""

    def __init__(self, leaves: int, total: int):
        self.widths = [leaves]
        while total > 1 and len(self.widths) <= LEVELS:
            self.widths.append(-(-self.widths[-1] // ARITY))
            total = -(-total // ARITY)

    def position(self, level: int, number: int) -> int:
        """Where the log holds a node: after all nodes completed before it, which its last leaf tells."""
        start, end = number * ARITY**level, min((number + 1) * ARITY**level, self.widths[0])
        below = sum(-(-end // ARITY**k) for k in range(level + 1))
        return below + sum(start // ARITY**k for k in range(level + 1, len(self.widths))) - 1


def postorder(leaves: list[bytes], total: int) -> list[bytes]:
    """All nodes of a span in the order in which they are completed; digests are hex text."""
    height = len(Span(len(leaves), total).widths) - 1
    log, open_runs = [], [[] for _ in range(height + 1)]
    for number, node in enumerate(leaves, 1):
        log.append(node)
        open_runs[0].append(node)
        for level in range(height):
            if number % ARITY ** (level + 1) and number < len(leaves):
                break
            log.append(_digest(b"".join(open_runs[level])))
            open_runs[level].clear()
            open_runs[level + 1].append(log[-1])
    return log


def siblings(log: list[bytes], span: Span) -> Iterator[list[bytes]]:
    """For each leaf and level upwards, the digests of the run's nodes before and after its own."""
    beside: list[list[tuple[bytes, bytes]]] = []
    for level, width in enumerate(span.widths[:-1]):
        nodes = [log[span.position(level, k)] for k in range(width)]
        runs = [nodes[k : k + ARITY] for k in range(0, width, ARITY)]
        beside.append([(b"".join(run[:k]), b"".join(run[k + 1 :])) for run in runs for k in range(len(run))])
    for leaf in range(span.widths[0]):
        yield [text for level, pairs in enumerate(beside) for text in pairs[leaf // ARITY**level]]


def fold(node: bytes, path: list[bytes]) -> bytes:
    """The root that follows from a node and the digests beside its path."""
    for before, after in zip(path[::2], path[1::2]):
        node = _digest(before + node + after)
    return node


def _build(group: pa.Table) -> pa.Table:
    rows = sorted(zip(*(group[c].to_pylist() for c in ("place", "leaf", "key", "claim"))), key=lambda r: r[0])
    total = group["total"][0].as_py()
    log = [bytes.fromhex(node.decode()) for node in postorder([r[1].hex().encode() for r in rows], total)]
    values = [group["tree"][0].as_py(), rows[0][0] // SPAN, total, log[-1], b"".join(log), [r[2] for r in rows], [r[3] for r in rows]]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.binary())]
    return pa.table([pa.array([v], kind) for v, kind in zip(values, kinds)], names_of(SPANS))


@dataclass(frozen=True)
class Manifest:
    """The digest of all rows, and the written log by tier: of the trees, and of the tree over their roots."""

    root: str | None
    trees: list[DataFrame]
    top: list[DataFrame]


def _tiers(spark: SparkSession, leaves: DataFrame, most: int, folder: str) -> list[DataFrame]:
    """Write the log, tier by tier, until every tree has one span; ``most`` is the size of the largest tree."""
    tiers: list[DataFrame] = []
    while not tiers or most > 1:
        path = f"{folder}-{len(tiers)}"
        spans = leaves.withColumn("span", F.floor(F.col("place") / SPAN)).groupBy("tree", "span")
        spans.applyInArrow(_build, SPANS).write.parquet(path)
        tiers.append(spark.read.parquet(path))
        leaves = _parents(tiers[-1], "tree", F.col("span"), F.ceil(F.col("total") / SPAN))
        most = -(-most // SPAN)
    return tiers


def _parents(spans: DataFrame, tree: Column | str, place: Column, total: Column) -> DataFrame:
    """The spans' roots as leaves of the next tier."""
    none = F.lit(None)
    return spans.select(
        (F.col(tree) if isinstance(tree, str) else tree).alias("tree"), place.alias("place"), total.cast("bigint").alias("total"),
        F.col("root").alias("leaf"), none.cast("bigint").alias("key"), none.cast("binary").alias("claim"),
    )


def build(spark: SparkSession, rows: DataFrame) -> Manifest:
    """The manifest of ``rows``: tree (a name), key (a whole number), leaf (a digest) and claim (a digest or null).

    Trees ascend by name and leaves by key, nulls first and equal keys by
    digest, so the order of the input doesn't matter and repeated rows each
    count.  A claim is the digest that someone else gives for the row, to be
    held against the root; null means the leaf itself.  Other columns are
    ignored.  An empty table has no root.
    """
    folder = run_folder(spark, "manifest")
    rows.select(
        F.col("tree").cast("string").alias("name"), F.col("key").cast("bigint").alias("key"), "leaf", "claim"
    ).write.parquet(f"{folder}/leaves")
    # Sorting the written digests reads no row's contents twice.
    ordered = spark.read.parquet(f"{folder}/leaves").repartitionByRange("name", "key", "leaf").sortWithinPartitions("name", "key", "leaf")
    ordered.withColumn("id", F.monotonically_increasing_id()).write.parquet(f"{folder}/ordered")
    ordered = spark.read.parquet(f"{folder}/ordered").withColumn("part", F.shiftright("id", 33))

    parts = ordered.groupBy("name", "part").agg(F.count("*").alias("n"), F.min("id").alias("first"))
    earlier = Window.partitionBy("name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    # One row per tree: trees are few, whatever the number of rows.
    trees = parts.groupBy(F.col("name").alias("own")).agg(F.sum("n").alias("total"))
    trees = trees.withColumn("tree", F.row_number().over(Window.orderBy("own")).cast("bigint") - 1)
    parts.join(trees, F.col("name").eqNullSafe(F.col("own"))).select("own", F.col("part").alias("in"), "first", "before", "tree", "total").write.parquet(f"{folder}/parts")
    parts = spark.read.parquet(f"{folder}/parts")
    most, count = parts.agg(F.max("total"), F.max("tree") + 1).first()
    if most is None:
        return Manifest(None, [], [])
    leaves = ordered.join(small_side(parts), F.col("name").eqNullSafe(F.col("own")) & (F.col("part") == F.col("in"))).select(
        "tree", (F.col("before") + F.col("id") - F.col("first")).alias("place"), "total", "leaf", "key", "claim"
    )
    tiers = _tiers(spark, leaves, most, f"{folder}/tier")
    top = _tiers(spark, _parents(tiers[-1], F.lit(0).cast("bigint"), F.col("tree"), F.lit(count)), count, f"{folder}/top")
    return Manifest(top[-1].first().root.hex(), tiers, top)


def _opened(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, list[bytes], Span]]:
    """Each span with its log as hex text and its shape."""
    for batch in batches:
        for k in range(batch.num_rows):
            row = {name: batch[name][k].as_py() for name in batch.schema.names}
            text = row["log"].hex().encode()
            yield row, [text[at : at + 64] for at in range(0, len(text), 64)], Span(len(row["keys"]), row["total"])


def _hand_down(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row, log, span in _opened(batches):
        paths = [[*path, *row["path"]] for path in siblings(log, span)]
        n, first = len(paths), row["span"] * SPAN
        columns = [[row["tree"]] * n, range(first, first + n), paths, [row["subroot"]] * n]
        kinds = [pa.int64(), pa.int64(), pa.list_(pa.binary()), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], names_of(PATHS))


def _prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row, log, span in _opened(batches):
        leaves = [log[span.position(0, k)] for k in range(span.widths[0])]
        paths = [[*path, *row["path"]] for path in siblings(log, span)]
        claims = [leaf if claim is None else claim.hex().encode() for leaf, claim in zip(leaves, row["claims"])]
        columns = [row["keys"], leaves, [row["subroot"].hex()] * len(leaves), paths, [fold(*x) for x in zip(claims, paths)]]
        kinds = [pa.int64(), pa.string(), pa.string(), pa.list_(pa.string()), pa.string()]
        yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], names_of(PROOFS))


def prove(spark: SparkSession, manifest: Manifest) -> DataFrame:
    """Per row of the manifest: key, leaf, subroot (its tree's), root, path, and folded_root, which follows from the claim and the path.

    A claim holds if folded_root equals root.  ``path`` has, for every level
    upwards, the joined digests before and those after the row's own node.
    """
    if manifest.root is None:
        return spark.createDataFrame([], PROOFS).withColumn("root", F.lit(None).cast("string"))
    above = spark.createDataFrame([(0, 0, [], None)], PATHS)
    for spans in reversed(manifest.top):
        above = spans.join(above, ["tree", "span"]).mapInArrow(_hand_down, PATHS)
    subroots = manifest.trees[-1].select("tree", F.col("root").alias("subroot"))
    above = above.select(F.col("span").alias("tree"), F.lit(0).cast("bigint").alias("span"), "path").join(subroots, "tree")
    for spans in reversed(manifest.trees[1:]):
        above = spans.join(above, ["tree", "span"]).mapInArrow(_hand_down, PATHS)
    proofs = manifest.trees[0].join(above, ["tree", "span"]).mapInArrow(_prove, PROOFS)
    return proofs.withColumn("root", F.lit(manifest.root))
