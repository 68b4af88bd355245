"""The corpus pipeline on a few documents made up for the test."""

import numpy as np
import pytest

import corpus_pipeline
from sectorpulse.sources.tables import run_folder

LINE = "Subscribe to our newsletter for more stories like this one."


def text(seed, n=120):
    return " ".join(f"w{k}" for k in np.random.default_rng(seed).integers(0, 5000, n))


@pytest.fixture(scope="module")
def root(spark):
    passage = text(99, 30)
    copy = text(1).split()
    copy[60] = "changed"
    texts = {
        0: text(0), 1: text(1), 2: " ".join(copy), 3: f"{text(3)} {passage} {text(4)}", 4: None, 5: "", 6: "one phrase",
        **{k: f"{text(k)}\n{LINE}" for k in range(10, 16)},
    }
    rows = [(k, t, "en", "a" if k % 2 else None, 0) for k, t in texts.items()]
    rows += [rows[0], (None, text(50), "en", "a", 0), (None, text(50), "en", "a", 0), (None, f"{text(51)} {passage}", "en", "b", 0)]
    folder = run_folder(spark, "corpus_test")
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, 0)], "doc_id bigint, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("x", passage), ("y", "one phrase")], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_run(spark, root):
    kept = corpus_pipeline.run(spark, root).collect()
    ids = sorted((r.doc_id for r in kept), key=lambda k: (k is None, k))
    assert ids == [0, 1, 4, 5, 6, *range(10, 16), None]
    assert [r.doc_id for r in kept if LINE in (r.text or "")] == [15]
    assert all(r.n_chars == len(r.text) for r in kept if r.text is not None)


def test_stages_keep_the_columns_and_take_no_rows(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, root)
        assert result.columns == docs.columns and result.count() == 0
