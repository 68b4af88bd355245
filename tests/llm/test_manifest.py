"""Proofs against a tree built plainly, on rows made up for the test."""

import hashlib

import pytest

from sectorpulse.llm import manifest

SCHEMA = "tree string, key bigint, leaf binary, claim binary, ROOT string, span string"


def plain(nodes):
    """The root, and for every node the digests beside its path."""
    paths, own = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, k in zip(paths, own):
            run = nodes[k // 8 * 8 : k // 8 * 8 + 8]
            path += ["".join(run[: k % 8]), "".join(run[k % 8 + 1 :])]
        nodes = [hashlib.sha256("".join(nodes[k : k + 8]).encode()).hexdigest() for k in range(0, len(nodes), 8)]
        own = [k // 8 for k in own]
    return nodes[0], paths


def digest(text):
    return hashlib.sha256(text.encode()).digest()


# One tree of several spans, one of a single row, one without a name, and equal rows.
TREES = {None: 3, "a": 1, "b": 4105, "é": 64}


def test_proofs(spark):
    rows = [(tree, None if k == 1 else k // 2 * 2, digest(f"{tree}{k // 2}"), digest("other") if k % 7 == 3 else None, "x", "x") for tree, n in TREES.items() for k in range(n)]
    leaves = {t: [r[2].hex() for r in sorted((r for r in rows if r[0] == t), key=lambda r: (r[1] is not None, r[1] or 0, r[2]))] for t in TREES}
    trees = {t: plain(nodes) for t, nodes in leaves.items()}
    root, upper = plain([trees[t][0] for t in TREES])
    expected = sorted(
        (leaf, trees[t][0], root, *path, *above) for t, above in zip(TREES, upper) for leaf, path in zip(leaves[t], trees[t][1])
    )
    built = manifest.build(spark, spark.createDataFrame(rows, SCHEMA).repartition(5))
    found = manifest.prove(spark, built).collect()
    assert built.root == root
    assert sorted((r.leaf, r.subroot, r.root, *r.path) for r in found) == expected
    assert sum(r.folded_root != root for r in found) == sum(r[3] is not None for r in rows)


def test_no_rows(spark):
    built = manifest.build(spark, spark.createDataFrame([], SCHEMA))
    assert built.root is None and manifest.prove(spark, built).count() == 0


@pytest.mark.parametrize("leaves, total", [(1, 1), (9, 9), (64, 64), (65, 65), (4096, 9000), (808, 9000), (1, 4097)])
def test_positions_follow_from_sizes(leaves, total):
    log = manifest.postorder([b"%d" % k for k in range(leaves)], total)
    span = manifest.Span(leaves, total)
    places = [span.position(level, k) for level, width in enumerate(span.widths) for k in range(width)]
    assert sorted(places) == list(range(len(log)))
    assert all(log[span.position(0, k)] == b"%d" % k for k in range(leaves))


def test_row_digest(spark):
    row = spark.createDataFrame([(1, None, "é:")], "a int, b string, c string").select(manifest.row_digest("a", "b", "c")).first()
    assert row[0] == digest("1:1-3:é:")
