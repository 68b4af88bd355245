"""Repair of damaged conversations at the least cost, with an audit of every edit.

A sound conversation is an optional system turn and then user and assistant
turns in alternation, ending with the assistant.  Turns may be kept, given
another role, deleted, or added without text.

Only a turn's role and fault decide what an edit costs, so a conversation is
handled as runs of equal symbols.  What a turn does to the four states of the
pattern is a small matrix of costs in min-plus algebra; a run of any length is
crossed with the matrix's powers of two, which are computed once.  The costs
known at the ends of a run are then unrolled into its edits, halving the run
by the same powers.

The plan needs a few bytes per turn.  The texts are shuffled once more, to
meet their plan in order, and stream through: no conversation is ever held
whole.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources.tables import run_folder
from .shared import names_of

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
#: What leaving a truncated turn in adds.
TRUNCATED_COST = 1
SPACE = " \t\n\v\f\r"

#: What the conversation so far ends with, and where a user or an assistant turn leads from there.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
ROLES = {USER: "user", ASSISTANT: "assistant"}
KEPT = {("s", START): SYSTEM, ("u", START): USER, ("u", SYSTEM): USER, ("u", ASSISTANT): USER, ("a", USER): ASSISTANT}
#: The least cost of ending the conversation from each state.
ENDING = (0, 2 * COSTS[INSERT], COSTS[INSERT], 0)
NEVER = 1 << 60

PLAN = "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"
TURNS = "conv_id bigint, place bigint, role string, text string"

Matrix = tuple[tuple[int, ...], ...]
Vector = tuple[int, ...]


def _edits(symbol: str, state: int) -> Iterator[tuple[str, int, int]]:
    """What may be done with a turn: the edit, its cost, and the state after it."""
    role, fault = symbol
    yield DELETE, COSTS[DELETE], state
    if fault not in "bd":
        left_in = TRUNCATED_COST if fault == "t" else 0
        if (role, state) in KEPT:
            yield KEEP, COSTS[KEEP] + left_in, KEPT[role, state]
        yield REROLE, COSTS[REROLE] + left_in, NEXT[state]


@lru_cache(maxsize=None)
def _power(symbol: str, exponent: int) -> Matrix:
    """The least cost from state to state over ``2 ** exponent`` turns of one symbol."""
    if exponent:
        half = _power(symbol, exponent - 1)
        return tuple(tuple(min(a + half[k][q] for k, a in enumerate(row)) for q in range(4)) for row in half)
    costs = [[NEVER] * 4 for _ in range(4)]
    for first in range(4):
        state, added = first, 0
        for _ in range(3):  # more turns added before this one would only repeat a state
            for _, cost, after in _edits(symbol, state):
                costs[first][after] = min(costs[first][after], added + cost)
            state, added = NEXT[state], added + COSTS[INSERT]
    return tuple(map(tuple, costs))


def _cross(symbol: str, turns: int, after: Vector) -> Vector:
    """The least costs before a run, from those after it."""
    for exponent in range(turns.bit_length()):
        if turns >> exponent & 1:
            after = tuple(min(a + b for a, b in zip(row, after)) for row in _power(symbol, exponent))
    return after


def _unroll(symbol: str, turns: int, state: int, after: Vector) -> tuple[str, int]:
    """The cheapest edits of a run, least in ASCII order among equals, and the state they lead to."""
    if turns == 1:
        return _choose(symbol, state, _level(after))
    first = 1 << ((turns - 1).bit_length() - 1)
    edits, state = _unroll(symbol, first, state, _cross(symbol, turns - first, after))
    more, state = _unroll(symbol, turns - first, state, after)
    return edits + more, state


@lru_cache(maxsize=10_000)
def _choose(symbol: str, state: int, after: Vector) -> tuple[str, int]:
    """The same for a single turn, with the turns to add before it."""
    before, edits = _cross(symbol, 1, after), ""
    while True:
        choices = [(edit, target) for edit, cost, target in _edits(symbol, state) if cost + after[target] == before[state]]
        if COSTS[INSERT] + before[NEXT[state]] == before[state]:
            choices.append((INSERT, NEXT[state]))
        edit, state = min(choices)
        edits += edit
        if edit != INSERT:
            return edits, state


def _level(costs: Vector) -> Vector:
    """The costs less the smallest: only differences matter for a choice, and so they recur."""
    return tuple(c - min(costs) for c in costs)


def plan_edits(symbols: Iterator[str]) -> tuple[int, str]:
    """The least cost of repairing a conversation given by its turns' symbols, and the edits' initials."""
    runs = [(symbol, sum(1 for _ in run)) for symbol, run in groupby(symbols)]
    ends: list[Vector] = [ENDING]
    for symbol, turns in reversed(runs):
        ends.append(_cross(symbol, turns, ends[-1]))
    state, edits = START, []
    for (symbol, turns), after in zip(runs, reversed(ends[:-1])):
        part, state = _unroll(symbol, turns, state, after)
        edits.append(part)
    return ends[-1][START], "".join(edits) + INSERT * (ENDING[state] // COSTS[INSERT])


def _turns(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = []
    for conv_id, turns in groupby(_turns(batches), key=lambda t: t[0]):
        faults, numbers, first, last, illegal, initial = Counter(), 0, None, None, 0, None

        def symbols() -> Iterator[str]:
            nonlocal numbers, first, last, illegal, initial
            for _, turn, role, fault in turns:
                faults[fault] += 1
                illegal += initial is not None and initial + role not in ("su", "ua", "au")
                initial = role
                if turn is not None and turn != last:
                    numbers, first, last = numbers + 1, turn if first is None else first, turn
                yield (role if role in ("s", "u", "a") else "o") + fault

        cost, audit = plan_edits(symbols())
        gaps = last - first + 1 - numbers if numbers else 0
        rows.append((conv_id, gaps, faults["b"], faults["d"], faults["t"], illegal, cost, audit))
        if len(rows) == 1000:
            yield _batch(rows, PLAN)
            rows = []
    yield _batch(rows, PLAN)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = [pa.int64() if x.endswith("bigint") else pa.string() for x in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], names_of(schema))


def _prepared(turns: DataFrame) -> DataFrame:
    """Typed turns with ``same``, a 64-bit hash that repeated turns share."""
    rows = turns.select(
        F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    return rows.withColumn("head", F.left("text", F.lit(64))).withColumn("same", F.xxhash64("role", "text"))


#: Turns of one number follow each other by role and text.
ORDER = ["turn", "role", "head", "same"]


def plan(turns: DataFrame) -> DataFrame:
    """Per conversation: its faults, the least cost of repairing it, and the edits (columns of PLAN).

    ``turns`` holds conv_id, turn, role and text; nulls count as empty, and a
    null turn comes first.  A turn's first fault counts: blank; duplicate, if
    an earlier one has the same role and text; truncated, if it doesn't end
    with a full stop, an exclamation mark or a question mark.  Blank and
    duplicate turns are always deleted.  ``gaps`` counts the numbers missing
    between the first and the last turn, ``illegal`` the neighbours whose
    roles may not follow each other.  ``audit`` has one letter per edit.
    Turns without conv_id make one conversation.  Other columns are ignored.
    An empty table gives none.
    """
    body = F.rtrim("text", F.lit(SPACE))
    fault = F.when(body == "", "b").when(F.right(body, F.lit(1)).isin(".", "!", "?"), "-").otherwise("t")
    # Long texts stay behind: these rows are a few dozen bytes.
    rows = _prepared(turns).select("conv_id", "turn", "role", "head", "same", fault.alias("fault"))
    earlier = F.row_number().over(Window.partitionBy("conv_id", "same").orderBy("turn")) > 1
    rows = rows.withColumn("fault", F.when((F.col("fault") != "b") & earlier, "d").otherwise(F.col("fault")))
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", *ORDER)
    return ordered.select("conv_id", "turn", F.left("role", F.lit(1)).alias("role"), "fault").mapInArrow(_plan, PLAN)


def _repaired(audit: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """The role and text of every turn of the repaired conversation."""
    state = START
    for edit in audit:
        role, text = (None, "") if edit == INSERT else next(turns)
        if edit == DELETE:
            continue
        state = KEPT[role[:1], state] if edit == KEEP else NEXT[state]
        yield (role if edit == KEEP else ROLES[state]), text


def _apply(emit: Callable[[tuple, Iterator[tuple[str, str]]], Iterator[tuple]], schema: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for _, stream in groupby(_turns(batches), key=lambda t: t[0]):
            head = next(stream)
            for row in emit(head[3:], _repaired(head[-1], (t[1:3] for t in stream))):
                rows.append(row)
                held += 100 + len(row[-1])
                if held > 4 << 20:
                    yield _batch(rows, schema)
                    rows, held = [], 0
        yield _batch(rows, schema)

    return run


def _numbered(planned: tuple, turns: Iterator[tuple[str, str]]) -> Iterator[tuple]:
    for place, turn in enumerate(turns):
        yield planned[0], place, *turn


def _digested(planned: tuple, turns: Iterator[tuple[str, str]]) -> Iterator[tuple]:
    digest = hashlib.sha256()
    for place, (role, text) in enumerate(turns):
        digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
    yield *planned, digest.hexdigest()


def _with_texts(spark: SparkSession, turns: DataFrame) -> DataFrame:
    """Every conversation's plan, followed by its turns in order."""
    path = f"{run_folder(spark, 'repair')}/plan"
    plan(turns).write.parquet(path)
    plans = spark.read.parquet(path).withColumn("planned", F.lit(0)).withColumn("id", F.col("conv_id"))
    rows = plans.unionByName(_prepared(turns).withColumn("planned", F.lit(1)).withColumnRenamed("conv_id", "id"), allowMissingColumns=True)
    return rows.repartition("id").sortWithinPartitions("id", "planned", *ORDER).select("id", "role", "text", *names_of(PLAN))


def repair(spark: SparkSession, turns: DataFrame) -> DataFrame:
    """The repaired conversations: conv_id, place from 0, role and text.  See :func:`plan` for the rules."""
    return _with_texts(spark, turns).mapInArrow(_apply(_numbered, TURNS), TURNS)


def audit(spark: SparkSession, turns: DataFrame) -> DataFrame:
    """Each conversation's plan with ``repaired_sha256``, of its repaired turns as lines ``role:text``."""
    schema = f"{PLAN}, repaired_sha256 string"
    return _with_texts(spark, turns).mapInArrow(_apply(_digested, schema), schema)
