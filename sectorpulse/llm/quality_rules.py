"""A ledger of quality rules: measured once, judged by any policy later.

Each document gets its measurements and one bit per failed rule.  A policy
is a set of rules, thus a bit mask: applying another version, or asking what
a single rule costs, reads the ledger's bits and never the texts again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .shared import without

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WINDOW = 8

#: Rule name and the condition under which a document fails it, in the order of their bits.  Only append.
RULES = {
    "few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "n_lines >= 4 and 100 * n_dup_lines > 50 * n_lines",
    "capitals": "100 * n_capitals > 40 * word_chars",
    "word_length": "n_words > 0 and (word_chars < 2 * n_words or word_chars > 25 * n_words)",
}

MEASURES = ("n_words", "word_chars", "n_lines", "n_dup_lines", "n_symbols", "n_capitals", "n_repeat_words")


@dataclass(frozen=True)
class Policy:
    """A version's name and the rules a document must pass."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(r) for r in self.rules)


BASE = Policy("base", ("few_words", "repeated_passages"))
STANDARD = Policy("standard-1", tuple(RULES))


def _with(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _count_of(text: Column, characters: str) -> Column:
    return F.char_length(text) - F.char_length(F.translate(text, characters, ""))


def _repeated_words(words: Column) -> Column:
    """Words covered by windows that occur twice or more; windows are compared by 64-bit hash."""

    def from_windows(windows: Column) -> Column:
        placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))

        def covered(ordered: Column) -> Column:
            twins = F.zip_with(
                ordered,
                F.slice(ordered, 2, F.size(ordered)),
                lambda a, b: F.when(a["hash"] == b["hash"], F.array(a["at"], b["at"])),
            )
            starts = F.sort_array(F.array_distinct(F.flatten(F.filter(twins, lambda x: x.isNotNull()))))
            return F.aggregate(
                starts,
                F.struct(F.lit(0).alias("words"), F.lit(-WINDOW).alias("last")),
                lambda done, at: F.struct((done["words"] + F.least(F.lit(WINDOW), at - done["last"])).alias("words"), at.alias("last")),
                lambda done: done["words"],
            )

        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(_with(placed, covered))

    def from_hashes(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(hashes) - WINDOW)
        return _with(F.transform(starts, lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(WINDOW)))), from_windows)

    return F.when(F.size(words) <= WINDOW, 0).otherwise(_with(F.transform(words, lambda w: F.xxhash64(w)), from_hashes))


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` with the measurements MEASURES of each whole text (bigint); a null text counts as empty."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    squeezed = F.translate(text, SPACE, "")
    lines = F.split(text, "\n", -1)
    worded = F.filter(lines, lambda x: x.rlike(r"[^ \t-\r]"))
    measured = without(docs, *MEASURES).withColumn("_words", F.array_remove(F.split(text, r"[ \t-\r]+", -1), ""))
    found = {
        "n_words": F.size("_words"),
        "word_chars": F.char_length(squeezed),
        "n_lines": F.size(lines),
        "n_dup_lines": _with(worded, lambda x: F.size(x) - F.size(F.array_distinct(x))),
        "n_symbols": _count_of(text, SYMBOLS),
        "n_capitals": _count_of(text, CAPITALS),
        "n_repeat_words": _repeated_words(F.col("_words")),
    }
    return measured.withColumns({k: v.cast("bigint") for k, v in found.items()}).drop("_words")


def ledger(docs: DataFrame) -> DataFrame:
    """``docs`` with measurements and ``failed``, the bits of the rules it fails.

    Input columns with the names of results are replaced; repeated rows are
    judged alike, and an empty table gives an empty ledger.
    """
    bits = [F.when(F.expr(condition), 1 << k).otherwise(0) for k, condition in enumerate(RULES.values())]
    return measure(without(docs, "failed")).withColumn("failed", sum(bits[1:], bits[0]).cast("bigint"))


def passes(policy: Policy) -> Column:
    """Whether a ledger row passes a policy."""
    return F.col("failed").bitwiseAND(F.lit(policy.mask)) == 0


def ablations(entries: DataFrame, policy: Policy) -> DataFrame:
    """Per rule of the policy: documents failing it, and documents that only this rule removes.  One pass over the bits."""
    held = F.col("failed").bitwiseAND(F.lit(policy.mask))
    bits = {rule: 1 << list(RULES).index(rule) for rule in policy.rules}
    counts = [F.count_if(held.bitwiseAND(F.lit(b)) != 0).alias(f"{r}_all") for r, b in bits.items()]
    counts += [F.count_if(held == b).alias(f"{r}_only") for r, b in bits.items()]
    rows = F.array(*(F.struct(F.lit(r).alias("rule"), F.col(f"{r}_all").alias("n_failed"), F.col(f"{r}_only").alias("n_only")) for r in bits))
    return entries.agg(*counts).select(F.inline(rows)).withColumn("version", F.lit(policy.version))
