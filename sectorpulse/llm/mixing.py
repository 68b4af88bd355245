"""Interleaving sources so that every prefix of the training order follows target weights.

A source's documents form a stream that is cut into blocks of equal text
size.  In a period as long as the sum of the integer weights, block j of a
source with weight w is released at slot floor(j * period / w) and due by
slot ceil((j + 1) * period / w).  Earliest deadline first fills each slot,
which keeps every source within one block of its target at all times.

A source ends when its text does.  The others go on with their own weights
in a new period, so all documents have a place.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .shared import without

#: Documents that one task puts in order.
BUCKET_DOCS = 20_000
#: A schedule of at most so many slots, a few megabytes, goes to every task; a larger one is joined by shuffle.
BROADCAST_SLOTS = 1_000_000
SCHEDULE = "_source string, _from bigint, _to bigint, _base bigint, _period bigint, _slots array<int>"


def period(weights: dict[str, int]) -> dict[str, list[int]]:
    """The slots of each source in one period, earliest deadline first among the released blocks."""
    length, slots = sum(weights.values()), {s: [] for s in weights}
    for slot in range(length):
        released = [s for s, w in weights.items() if len(slots[s]) < w and len(slots[s]) * length // w <= slot]
        slots[min(released, key=lambda s: (-(-(len(slots[s]) + 1) * length // weights[s]), s))].append(slot)
    return slots


def schedule(weights: dict[str, int], blocks: dict[str, int]) -> list[tuple]:
    """Rows of SCHEDULE: from which slot on, and in which pattern, a run of a source's blocks is placed."""
    rows, done, base = [], dict.fromkeys(blocks, 0), 0
    while left := {s: n - done[s] for s, n in blocks.items() if n > done[s]}:
        active = {s: weights[s] for s in left}
        length, slots = sum(active.values()), period(active)
        end = min((n - 1) // active[s] * length + slots[s][(n - 1) % active[s]] + 1 for s, n in left.items())
        for s in left:
            placed = end // length * active[s] + sum(x < end % length for x in slots[s])
            rows.append((s, done[s], done[s] + placed, base, length, slots[s]))
            done[s] += placed
        base += end
    return rows


@dataclass(frozen=True)
class Mixture:
    """Integer target weight per source; by default the square root of its size, in about ``period`` parts.

    Sources without a given weight get 1.
    """

    weights: dict[str, int] | None = None
    block_chars: int = 100_000
    period: int = 500

    def of(self, sizes: dict[str, int]) -> dict[str, int]:
        if self.weights is not None:
            return {s: max(1, self.weights.get(s, 1)) for s in sizes}
        total = sum(n**0.5 for n in sizes.values())
        return {s: max(1, round(self.period * n**0.5 / total)) for s, n in sizes.items()}


def interleave(spark: SparkSession, docs: DataFrame, mixture: Mixture = Mixture()) -> DataFrame:
    """``docs`` with its training order: sort by ``slot``, then ``place``; ``block`` numbers the source's blocks.

    A source's own order is random but repeatable.  A text longer than a block
    takes the slots of all blocks it fills and stands in the first.  An empty
    or null text counts as one character; a null source is one of its own,
    together with the empty name.  Repeated rows follow one another.  Input columns with
    the names of results are replaced.  The number of sources must be modest,
    as each gets its own weight; their sizes are all that the driver reads.
    """
    docs = without(docs, "slot", "place", "block")
    size = F.greatest(F.char_length(F.coalesce(F.col("text").cast("string"), F.lit(""))), F.lit(1)).cast("bigint")
    keyed = docs.withColumns({"_source": F.coalesce(F.col("source").cast("string"), F.lit("")), "_size": size, "_draw": F.xxhash64("doc_id")})
    totals = keyed.groupBy("_source").agg(F.sum("_size").alias("size"), F.count("*").alias("n")).collect()
    sizes = {r._source: r["size"] for r in totals}
    buckets = max((r.n for r in totals), default=0) // BUCKET_DOCS + 1
    keyed = keyed.withColumn("_bucket", F.pmod("_draw", F.lit(buckets)))

    ahead = Window.partitionBy("_source").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = keyed.groupBy("_source", "_bucket").agg(F.sum("_size").alias("_sum"))
    offsets = offsets.select("_source", "_bucket", F.coalesce(F.sum("_sum").over(ahead), F.lit(0)).alias("_offset"))
    before = Window.partitionBy("_source", "_bucket").orderBy("_draw", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    started = keyed.join(offsets, ["_source", "_bucket"]).withColumn("_start", F.col("_offset") + F.coalesce(F.sum("_size").over(before), F.lit(0)))
    placed = started.withColumn("block", F.expr(f"_start div {mixture.block_chars}"))

    rows = schedule(mixture.of(sizes), {s: (n - 1) // mixture.block_chars + 1 for s, n in sizes.items()})
    plan = spark.createDataFrame(rows, SCHEDULE).withColumnRenamed("_source", "_planned")
    if sum(len(r[-1]) for r in rows) <= BROADCAST_SLOTS:
        plan = F.broadcast(plan)
    turn = F.col("block") - F.col("_from")
    slot = F.col("_base") + F.expr("(block - _from) div size(_slots)") * F.col("_period") + F.get("_slots", (turn % F.size("_slots")).cast("int"))
    return (
        placed.join(plan, (F.col("_source") == F.col("_planned")) & (F.col("block") >= F.col("_from")) & (F.col("block") < F.col("_to")))
        .withColumns({"slot": slot, "place": F.col("_start") % mixture.block_chars})
        .select(*(F.col(f"`{c}`") for c in docs.columns), "block", "slot", "place")
    )
