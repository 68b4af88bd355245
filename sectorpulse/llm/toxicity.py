"""Toxicity scores from subword-bag embeddings.

A text is the bag of its words' character n-grams.  Each n-gram has a vector,
the vectors' average goes through a linear softmax, and both are trained
together.  A misspelt insult shares most n-grams with the known one, so it is
found without having been seen.

Training runs in numpy on a bounded sample of labelled texts.  Afterwards an
n-gram's vector only matters through its product with the softmax weights, so
scoring adds up one number per n-gram, in whole blocks of text at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .shared import without
from .text import LOWER, NOT_SPACE, blocks, mix

_RANDOM = np.random.default_rng(7)
_CODES = _RANDOM.integers(1, 2**64, (8, 256), dtype=np.uint64)


@dataclass(frozen=True)
class Training:
    """``per_label`` bounds the labelled texts of each label that are learnt from."""

    per_label: int = 2000
    sizes: tuple[int, int] = (3, 5)
    bucket_bits: int = 17
    dimensions: int = 4
    epochs: int = 5
    batch: int = 16
    rate: float = 5.0


def _ngrams(column: pa.Array, sizes: tuple[int, int], bits: int) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Per block of rows: buckets of all n-grams, their rows, and the number of rows.

    A word's n-grams take in one space on either side, so its start and end count.
    """
    for first, end, data, bounds in blocks(column):
        n = end - first
        spaced = np.full(len(data) + n + 1, 32, np.uint8)
        row = np.repeat(np.arange(n), np.diff(bounds))
        spaced[np.arange(len(data)) + row + 1] = LOWER[data]
        owner = np.append(np.repeat(np.arange(n), np.diff(bounds) + 1), max(n - 1, 0))
        solid = NOT_SPACE[spaced]
        spaced[~solid] = 32
        total, inner = np.zeros(len(spaced), np.uint64), np.ones(len(spaced), bool)
        buckets, rows = [], []
        for j in range(min(sizes[1], len(spaced))):
            left = len(spaced) - j
            total, inner = total[:left] + _CODES[j][spaced[j:]], inner[:left]
            if j >= 2:
                inner = inner & solid[j - 1 : len(spaced) - 1]
            if j + 1 >= sizes[0]:
                at = np.flatnonzero(inner)
                buckets.append((mix(total[at]) >> np.uint64(64 - bits)).astype(np.int32))
                rows.append(owner[at + 1])
        if buckets:
            yield np.concatenate(buckets), np.concatenate(rows), n
        else:
            yield np.zeros(0, np.int32), np.zeros(0, np.int64), n


@dataclass(frozen=True)
class Model:
    """``weights`` holds an n-gram bucket's share in the log-odds of label 1."""

    weights: np.ndarray
    bias: float
    training: Training

    def scores(self, column: pa.Array) -> np.ndarray:
        found = [np.zeros(0)]
        for buckets, rows, n in _ngrams(column, self.training.sizes, self.training.bucket_bits):
            total = np.bincount(rows, self.weights[buckets], n)
            found.append(total / np.maximum(np.bincount(rows, minlength=n), 1))
        return 1 / (1 + np.exp(-np.clip(np.concatenate(found) + self.bias, -50, 50)))


def fit(texts: pa.Array, labels: np.ndarray, training: Training = Training()) -> Model:
    """Train n-gram vectors and softmax weights together, by stochastic gradient steps with adaptive rates.

    Without texts of both labels nothing tells them apart, so every score is 0.5.
    """
    size = 1 << training.bucket_bits
    if len(np.unique(labels)) < 2:
        return Model(np.zeros(size), 0.0, training)
    bags: list[tuple[np.ndarray, np.ndarray]] = []
    for buckets, rows, n in _ngrams(texts, training.sizes, training.bucket_bits):
        keys, counts = np.unique(rows.astype(np.int64) * size + buckets, return_counts=True)
        edges = np.searchsorted(keys, np.arange(n + 1) * size)
        # A bag is a part of its block's arrays, in 8 bytes for each distinct n-gram.
        shares = (counts / np.bincount(rows, minlength=n)[keys // size]).astype(np.float32)
        distinct = (keys % size).astype(np.int32)
        bags += [(distinct[a:b], shares[a:b]) for a, b in zip(edges[:-1], edges[1:])]
    random = np.random.default_rng(1)
    vectors = random.normal(0, 0.1, (size, training.dimensions))
    softmax = random.normal(0, 1, (training.dimensions, 2))
    bias = np.log(np.bincount(labels, minlength=2) / len(labels))
    seen_v, seen_s, seen_b = np.full(size, 1e-8), np.full((training.dimensions, 2), 1e-8), np.full(2, 1e-8)
    for _ in range(training.epochs):
        order = random.permutation(len(bags))
        for at in range(0, len(order), training.batch):
            chosen = [k for k in order[at : at + training.batch].tolist() if len(bags[k][0])]
            if not chosen:
                continue
            buckets, shares = (np.concatenate([bags[k][i] for k in chosen]) for i in (0, 1))
            lengths = np.array([len(bags[k][0]) for k in chosen])
            means = np.add.reduceat(vectors[buckets] * shares[:, None], np.cumsum(lengths) - lengths)
            odds = means @ softmax + bias
            wrong = np.exp(odds - odds.max(axis=1, keepdims=True))
            wrong /= wrong.sum(axis=1, keepdims=True)
            wrong[np.arange(len(chosen)), labels[chosen]] -= 1
            pull = np.repeat(wrong @ softmax.T, lengths, axis=0) * shares[:, None]
            step = np.stack([np.bincount(buckets, pull[:, d], size) for d in range(training.dimensions)], axis=1)
            seen_v += (step**2).mean(axis=1)
            vectors -= training.rate * step / np.sqrt(seen_v)[:, None]
            for value, change, seen in ((softmax, means.T @ wrong, seen_s), (bias, wrong.sum(axis=0), seen_b)):
                seen += change**2
                value -= 0.1 * training.rate * change / np.sqrt(seen)
    return Model(vectors @ (softmax[:, 1] - softmax[:, 0]), float(bias[1] - bias[0]), training)


def train(docs: DataFrame, labels: DataFrame, training: Training = Training()) -> Model:
    """A model from the texts of ``docs`` (doc_id, text) and ``labels`` (doc_id, label 0 or 1).

    At most ``per_label`` documents of each label are learnt from, chosen by a
    hash of doc_id; only their texts are fetched.  That makes the frequent
    label rarer than it is, so the bias is corrected by the counts of all
    labels.  Rows with a null id, text or label are left out.  Unless both
    labels remain, every score is 0.5.
    """
    known = labels.select("doc_id", F.col("label").cast("int").alias("label")).where("doc_id is not null and label in (0, 1)")
    counts = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    chosen = [known.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(training.per_label) for k in (0, 1)]
    # The sample's size is bounded by ``training``, so it can go to every task, and its texts to the one that learns.
    sample = F.broadcast(chosen[0].unionByName(chosen[1]))
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text")).where("text is not null").join(sample, "doc_id")

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches, pa.schema([("text", pa.string()), ("label", pa.int32())]))
        model = fit(table["text"].combine_chunks(), np.array(table["label"], np.int64), training)
        yield pa.RecordBatch.from_arrays([pa.array([model.weights.tobytes()]), pa.array([model.bias])], ["weights", "bias"])

    ordered = rows.repartition(1).sortWithinPartitions("doc_id", "text").select("text", "label")
    learnt = ordered.mapInArrow(learn, "weights binary, bias double").first()
    model = Model(np.frombuffer(learnt.weights), learnt.bias, training) if learnt else fit(pa.array([], pa.string()), np.zeros(0, np.int64), training)
    if not model.weights.any():
        return model
    clean, toxic = (np.log(counts[k] / min(counts[k], training.per_label)) for k in (0, 1))
    return replace(model, bias=model.bias + float(toxic - clean))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """All rows of ``docs`` with ``score``, the probability of label 1 by the text alone.

    Null and empty texts get the score of a text without n-grams, and repeated
    rows the same score each.  An input column named score is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    # Only the texts go to Python, and only the scores come back.
    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.scores(texts))

    return without(docs, "score").withColumn("score", scores(F.col("text").cast("string")))
