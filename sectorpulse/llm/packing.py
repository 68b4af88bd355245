"""Token sequences of a fixed length, packed from whole documents with little waste.

Documents are tokenized and packed in one pass, without a shuffle: every task
keeps a bounded number of open sequences and gives each piece at once to the
fullest one that has room.  The open sequences stand in a bitset by free
space, so the right one is the lowest bit at or above the piece's length.  If
too many are open, the fullest is closed, as it is the least likely to take
another piece.  What a task holds never grows with its input.

Within a block of documents the longest pieces go first, which leaves the
short ones to fill the gaps.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .shared import names_of
from .text import blocks

PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids binary, sequence_id bigint, offset bigint"
#: Text tokenized and packed at a time.
BLOCK_BYTES = 4 << 20
#: Pieces sent to Spark at a time.
BATCH_PIECES = 2048
#: Distinct words whose ids a worker remembers, before it starts anew.
KNOWN_WORDS = 400_000
#: Punctuation after a word's last letter.  Cut off, it leaves fewer distinct words.
PUNCTUATED = r"(\pL)([!-/:-@\[-`{-~]+)(\s|$)"


@dataclass(frozen=True)
class Layout:
    """``end_id`` follows every document.  ``open_sequences`` bounds those a task still adds to.

    ``by_word`` tokenizes each distinct word once.  That is right for
    tokenizers that drop white space and part words from punctuation, and must
    be off for others.
    """

    tokens: int = 4096
    end_id: int = 1
    open_sequences: int = 1024
    by_word: bool = True


class Encoder:
    """Token ids of whole columns of text.  Special tokens' names in a text are ordinary text."""

    def __init__(self, file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        self.tokenizer = Tokenizer.from_file(file)
        self.tokenizer.encode_special_tokens = True
        self._forget()

    def _forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.ids, self.ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and each text's end among them."""
        found, lengths = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        for at in range(0, len(texts), 10_000):
            ids = [x.ids for x in self.tokenizer.encode_batch_fast(texts[at : at + 10_000], add_special_tokens=False)]
            lengths.append(np.fromiter(map(len, ids), np.int64, len(ids)))
            found.append(np.fromiter(chain.from_iterable(ids), np.uint32, int(lengths[-1].sum())))
        return np.concatenate(found), np.cumsum(np.concatenate(lengths))

    def _places(self, words: list[str]) -> np.ndarray:
        """Each word's number among the known ones; new words are tokenized first."""
        new = [w for w in words if w not in self.numbers]
        if new and len(self.numbers) + len(new) > KNOWN_WORDS:
            self._forget()
            new = words
        ids, ends = self._encode(new)
        self.numbers.update(zip(new, range(len(self.numbers), len(self.numbers) + len(new))))
        self.ids, self.ends = np.concatenate([self.ids, ids]), np.concatenate([self.ends, ends + self.ends[-1]])
        return np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))

    def encode(self, texts: pa.Array, by_word: bool) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and the bounds of each text among them."""
        if not by_word:
            ids, ends = self._encode(texts.to_pylist())
            return ids, np.concatenate([[0], ends])
        parted = pc.ascii_split_whitespace(pc.replace_substring_regex(texts, pattern=PUNCTUATED, replacement=r"\1 \2\3"))
        words = parted.flatten().dictionary_encode()
        numbers = self._places(words.dictionary.to_pylist())[words.indices.to_numpy()]
        lengths = self.ends[numbers + 1] - self.ends[numbers]
        bounds = np.concatenate([[0], np.cumsum(lengths)])
        sources = np.repeat(self.ends[numbers] - bounds[:-1], lengths) + np.arange(bounds[-1])
        offsets = parted.offsets.to_numpy()
        return self.ids[sources], bounds[offsets - offsets[0]]


@lru_cache(maxsize=1)
def _encoder(file: str) -> Encoder:
    return Encoder(os.path.join(os.environ.get("TOKENIZER_DIR", ""), file))


class OpenSequences:
    """The sequences that still take pieces, by free space."""

    def __init__(self, tokens: int, most: int, first_id: int):
        self.tokens, self.most, self.next_id = tokens, most, first_id
        self.free, self.count = 0, 0
        self.waiting: list[list[int]] = [[] for _ in range(tokens + 1)]

    def _take(self, free: int) -> int:
        sequence = self.waiting[free].pop()
        self.count -= 1
        if not self.waiting[free]:
            self.free ^= 1 << free
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The sequence that takes a piece, and the piece's offset in it."""
        if fitting := self.free >> length:
            room = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(room)
        else:
            if self.count >= self.most:
                self._take((self.free & -self.free).bit_length() - 1)
            room, sequence = self.tokens, self.next_id
            self.next_id += 1
        left = room - length
        if left:
            self.waiting[left].append(sequence)
            self.free |= 1 << left
            self.count += 1
        return sequence, self.tokens - room


def _pieces(ids: np.ndarray, bounds: np.ndarray, layout: Layout) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The ids with an end id after each document, and every piece's document, number and bounds."""
    ids = np.insert(ids, bounds[1:], layout.end_id)
    bounds = bounds + np.arange(len(bounds))
    lengths = np.diff(bounds)
    counts = -(-lengths // layout.tokens)
    owners = np.repeat(np.arange(len(lengths)), counts)
    numbers = np.arange(len(owners)) - np.repeat(np.cumsum(counts) - counts, counts)
    return ids, owners, numbers, np.append(bounds[owners] + numbers * layout.tokens, bounds[-1])


def _pack(file: str, layout: Layout):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = OpenSequences(layout.tokens, layout.open_sequences, TaskContext.get().partitionId() << 40)
        for batch in batches:
            for first, end, _, _ in blocks(batch["text"], BLOCK_BYTES):
                ids, bounds = _encoder(file).encode(batch["text"].slice(first, end - first).fill_null(""), layout.by_word)
                ids, owners, numbers, edges = _pieces(ids, bounds, layout)
                lengths = np.diff(edges)
                placed = np.zeros((len(lengths), 2), np.int64)
                for k in np.argsort(-lengths, kind="stable").tolist():
                    placed[k] = sequences.place(int(lengths[k]))
                docs = batch["doc_id"].slice(first, end - first).take(pa.array(owners))
                for a in range(0, len(lengths), BATCH_PIECES):
                    b = min(a + BATCH_PIECES, len(lengths))
                    body = ids[edges[a] : edges[b]].astype("<u4").tobytes()
                    cuts = ((edges[a : b + 1] - edges[a]) * 4).astype(np.int32)
                    columns = [
                        docs.slice(a, b - a), pa.array(numbers[a:b], pa.int32()), pa.array(numbers[a:b] * layout.tokens), pa.array(lengths[a:b]),
                        pa.Array.from_buffers(pa.binary(), b - a, [None, pa.py_buffer(cuts.tobytes()), pa.py_buffer(body)]),
                        pa.array(placed[a:b, 0]), pa.array(placed[a:b, 1]),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, names_of(PIECES))

    return run


def pack(docs: DataFrame, tokenizer: str, layout: Layout = Layout()) -> DataFrame:
    """Every document of ``docs`` (doc_id, text) as pieces with their places in sequences.

    ``tokenizer`` is a file of the tokenizers library; a relative path is
    taken from the folder that TOKENIZER_DIR names.  Only documents longer
    than a sequence are cut, and only after each full sequence.  ``start``
    counts the document's ids before the piece; ``ids`` holds the piece's own
    as little-endian unsigned 32-bit numbers.  A null or empty text is its end
    id alone.  Repeated rows and rows without doc_id are packed like any
    other.  Other columns are ignored, and an empty table gives none.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(_pack(tokenizer, layout), PIECES)


def sequences(pieces: DataFrame) -> DataFrame:
    """The packed sequences themselves: sequence_id, length in tokens, and ids."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    return pieces.groupBy("sequence_id").agg(F.sum("length").alias("length"), joined.alias("ids"))
