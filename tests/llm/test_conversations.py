"""Repairs against an exhaustive search, on chat turns made up for the test."""

import heapq
from itertools import groupby

import numpy as np

from sectorpulse.llm import conversations

SCHEMA = "conv_id bigint, turn bigint, role string, text string, AUDIT string"
AFTER = {"": "us", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}


def search(turns):
    """Cost, audit and result of the cheapest repair; (role, text, fault) each."""
    heap = [(0, "", 0, "", ())]
    while heap:
        cost, audit, k, last, out = heapq.heappop(heap)
        if k == len(turns) and last in ("", "a"):
            return cost, audit, list(out)
        new = AFTER[last].replace("s", "")
        heapq.heappush(heap, (cost + 2, audit + "I", k, new, out + ((ROLES[new], ""),)))
        if k < len(turns):
            role, text, fault = turns[k]
            heapq.heappush(heap, (cost + 3, audit + "D", k + 1, last, out))
            if fault not in "bd":
                more = cost + (fault == "t")
                heapq.heappush(heap, (more + 2, audit + "R", k + 1, new, out + ((ROLES[new], text),)))
                if role and role[0] in AFTER[last]:
                    heapq.heappush(heap, (more, audit + "K", k + 1, role[0], out + ((role, text),)))


def test_plans_are_cheapest_and_least():
    random = np.random.default_rng(3)
    for _ in range(300):
        turns = [(r, "", f) for r, f, n in zip(random.choice(["s", "u", "a", "o"], 4), random.choice(list("-btd"), 4), random.integers(0, 4, 4)) for _ in range(n)]
        assert conversations.plan_edits(r + f for r, _, f in turns) == search(turns)[:2], turns


def test_long_runs():
    cost, audit = conversations.plan_edits("u-" for _ in range(100_001))
    assert cost == 100_000 + 2 and sorted(set(audit)) == ["I", "K", "R"]


def test_repair(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi!"),
        (2, 5, "user", "Where?"), (2, 5, "user", "Where?"), (2, 8, "assistant", "Not here"), (2, None, "user", None),
        (3, 1, "tool", " \t"), (3, 2, None, None),
        (None, 1, "assistant", "Alone. "), (4, 1, "user", "long " * 100_000 + "."),
    ]
    turns = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    found = {r.conv_id: tuple(r)[1:8] for r in conversations.audit(spark, turns).collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (2, 1, 1, 1, 2, 7, "DKDK"),
        3: (0, 2, 0, 0, 1, 6, "DD"),
        4: (0, 0, 0, 0, 0, 2, "KI"),
        None: (0, 0, 0, 0, 0, 2, "IK"),
    }
    repaired = sorted(conversations.repair(spark, turns).collect(), key=lambda r: (r.conv_id or 0, r.place))
    texts = {k: [(r.role, r.text) for r in rows] for k, rows in groupby(repaired, key=lambda r: r.conv_id)}
    assert texts == {
        None: [("user", ""), ("assistant", "Alone. ")],
        1: [("system", "Be kind."), ("user", "Hello?"), ("assistant", "Hi!")],
        2: [("user", "Where?"), ("assistant", "Not here")],
        4: [("user", rows[-1][3]), ("assistant", "")],
    }
    assert conversations.audit(spark, turns.where("false")).count() == 0
