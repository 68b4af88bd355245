"""History logs: daily batches appended newest-first, first write wins.

A log is a table of rows tagged with the ``batch_id`` of the append that
added them.  Its published order is newest batch first and, inside a
batch, a fixed per-log order; ``position`` 1 is the top row.  An append
drops batch rows whose (date, sector) key the log already holds, puts the
rest on top and keeps the first ``max_rows`` rows.

Because each append only ever prepends and truncates, the capped log after
batch ``b`` is exactly the first ``max_rows`` rows of all *added* rows of
batches ``<= b`` in log order.  So the physical log can stay append-only
(rows are never rewritten); the cap is a view over it.  When no key occurs
in two batches -- the normal case, one batch per date -- nothing is ever
blocked and a whole history of appends is computed in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.cells import band_order

LOG_KEYS = ["trade_date", "sector"]
MAX_LOG_ROWS = 19_800


def sector_log_order() -> list[Column]:
    """Inside a batch: band rows by sector then band, then ``all`` rows by sector."""
    return [
        (F.col("cap_band") == "all").asc(),
        F.col("sector").asc_nulls_first(),
        band_order("cap_band").asc(),
    ]


def momentum_log_order() -> list[Column]:
    """Inside a batch: rows by sector."""
    return [F.col("sector").asc_nulls_first()]


def batches_by_date(rows: DataFrame) -> DataFrame:
    """Tag rows with ``batch_id`` = the rank of their trade date, oldest first."""
    dates = rows.select("trade_date").distinct()
    ids = dates.withColumn("batch_id", F.dense_rank().over(Window.orderBy("trade_date")).cast("long"))
    return rows.join(ids, "trade_date")


def number_log(rows: DataFrame, order: list[Column]) -> DataFrame:
    """Give every row its ``position`` in log order (newest batch first).

    Rows are numbered inside their batch (a window partitioned by batch),
    and each batch is offset by the sizes of all newer batches, computed
    on the one-row-per-batch count table.
    """
    within = Window.partitionBy("batch_id").orderBy(*order)
    ranked = rows.withColumn("_rn", F.row_number().over(within))
    counts = rows.groupBy("batch_id").agg(F.count("*").alias("_n"))
    newer = Window.orderBy(F.col("batch_id").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("batch_id", F.coalesce(F.sum("_n").over(newer), F.lit(0)).alias("_offset"))
    numbered = ranked.join(offsets, "batch_id")
    return numbered.withColumn("position", (F.col("_offset") + F.col("_rn")).cast("long")).drop("_rn", "_offset")


def cap_log(log: DataFrame, max_rows: int | None = MAX_LOG_ROWS) -> DataFrame:
    """Keep the first ``max_rows`` rows by position, even if that splits a day."""
    return log if max_rows is None else log.where(F.col("position") <= max_rows)


def has_repeated_keys(rows: DataFrame, keys: list[str] = LOG_KEYS) -> bool:
    """True when some key occurs in more than one batch."""
    batches = rows.groupBy(*keys).agg(F.min("batch_id").alias("_first"), F.max("batch_id").alias("_last"))
    return not batches.where("_first < _last").isEmpty()


def earliest_holders(rows: DataFrame, keys: list[str] = LOG_KEYS) -> DataFrame:
    """The rows of each key's earliest batch, which are all that a log without a cap ever takes."""
    first = F.min("batch_id").over(Window.partitionBy(*keys))
    return rows.withColumn("_first", first).where(F.col("batch_id") == F.col("_first")).drop("_first")


def admitted_rows(rows: DataFrame, order: list[Column], keys: list[str] = LOG_KEYS,
                  max_rows: int = MAX_LOG_ROWS, log: DataFrame | None = None) -> DataFrame:
    """The rows that a capped log takes when the batches in ``rows`` are appended in ``batch_id`` order.

    ``log`` is what it holds before, from earlier batches.  A row is refused
    if the log still holds its key then, so only keys of several batches are
    in doubt.  How far down an earlier row has moved is known within bounds:
    at least by the rows surely added since, at most by those in doubt too.
    Mostly the bounds settle every row at once.  If not, they are drawn again
    from what is settled, which settles at least the earliest batch in doubt.
    """
    first = F.min("batch_id").over(Window.partitionBy(*keys))
    unkeyed = F.array_contains(F.array(*(F.col(k).isNull() for k in keys)), True)
    every = rows.withColumn("_held", F.lit(False))
    if log is not None:
        every = every.unionByName(log.select(*rows.columns).withColumn("_held", F.lit(True)))
    number = F.row_number().over(Window.partitionBy("batch_id").orderBy(*order))
    taken = F.when(F.col("_held") | unkeyed | (F.col("batch_id") == first), F.lit(True))
    every = every.select("*", number.alias("_number"), taken.alias("_taken"))

    above = Window.partitionBy("batch_id").orderBy("_number").rowsBetween(Window.unboundedPreceding, -1)
    older = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*keys).orderBy("batch_id").rangeBetween(Window.unboundedPreceding, -1)
    sure, possible = F.coalesce("_taken", F.lit(False)), F.coalesce("_taken", F.lit(True))
    while True:
        sizes = every.groupBy("batch_id").agg(F.count_if(sure).alias("_sure"), F.count_if(possible).alias("_possible"))
        before = [F.coalesce(F.sum(c).over(older), F.lit(0)).alias(f"{c}_before") for c in ("_sure", "_possible")]
        placed = every.join(sizes.select("*", *before), "batch_id")
        # The rows of the log below a row when its batch has been added; what is added later moves it down.
        below_sure = F.col("_sure_before") + F.col("_sure") - F.count_if(sure).over(above) - 1
        below_possible = F.col("_possible_before") + F.col("_possible") - F.count_if(possible).over(above) - 1
        placed = placed.select("*", below_sure.alias("_below_sure"), below_possible.alias("_below_possible"))
        lowest = F.col("_possible_before") - F.max(F.when(sure, F.col("_below_possible"))).over(earlier)
        highest = F.col("_sure_before") - F.max(F.when(possible, F.col("_below_sure"))).over(earlier)
        settled = F.when(lowest <= max_rows, F.lit(False)).when(F.coalesce(highest > max_rows, F.lit(True)), F.lit(True))
        every = placed.select(*rows.columns, "_held", "_number", F.coalesce("_taken", settled).alias("_taken")).checkpoint()
        if every.where("_taken IS NULL").isEmpty():
            return every.where("_taken AND NOT _held").select(*rows.columns)


def append_batch(log: DataFrame, batch: DataFrame, order: list[Column], keys: list[str] = LOG_KEYS,
                 max_rows: int | None = MAX_LOG_ROWS) -> tuple[DataFrame, DataFrame]:
    """One append: the new capped log and the batch rows that were added.

    ``log`` carries ``position``; ``batch`` carries its ``batch_id``.  Batch
    rows whose key the log holds are dropped (repeats inside the batch
    stay), the rest go on top, and the result is capped.
    """
    added = batch.join(log.select(*keys).distinct(), keys, "left_anti")
    merged = added.unionByName(log.drop("position"))
    return cap_log(number_log(merged, order), max_rows), added


def fold_batches(rows: DataFrame, order: list[Column], keys: list[str] = LOG_KEYS,
                 max_rows: int | None = MAX_LOG_ROWS, one_date_per_batch: bool = False) -> tuple[DataFrame, DataFrame]:
    """Apply every batch in ``rows`` in ``batch_id`` order to an empty log.

    Returns the final log (with ``position``) and per-batch statistics:
    ``batch_rows``, ``added`` and ``held`` (log size after the append).

    * No key in two batches: nothing is blocked; one pass over all rows.
      With ``one_date_per_batch`` (batches made by :func:`batches_by_date`)
      and the date in the key, no key can repeat, so the check is skipped.
    * Repeated keys, no cap: the earliest batch holding a key wins.
    * Repeated keys with a cap: whether a key is still held depends on
      what the cap has dropped, see :func:`admitted_rows`.
    """
    batch_rows = rows.groupBy("batch_id").agg(
        F.min("trade_date").alias("trade_date"), F.count("*").alias("batch_rows")
    )
    if (one_date_per_batch and "trade_date" in keys) or not has_repeated_keys(rows, keys):
        added = batch_rows.select("batch_id", F.col("batch_rows").alias("added"))
        return cap_log(number_log(rows, order), max_rows), _stats(batch_rows, added, max_rows)
    if max_rows is None:
        kept = earliest_holders(rows, keys)
        added = kept.groupBy("batch_id").agg(F.count("*").alias("added"))
        return number_log(kept, order), _stats(batch_rows, added, None)
    kept = admitted_rows(rows, order, keys, max_rows)
    added = kept.groupBy("batch_id").agg(F.count("*").alias("added"))
    return cap_log(number_log(kept, order), max_rows), _stats(batch_rows, added, max_rows)


def _stats(batch_rows: DataFrame, added: DataFrame, max_rows: int | None) -> DataFrame:
    """Per-batch added and held counts from per-batch sizes (one row per batch)."""
    stats = batch_rows.join(added, "batch_id", "left").fillna(0, ["added"])
    running = F.sum("added").over(Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0))
    held = running if max_rows is None else F.least(running, F.lit(max_rows))
    return stats.select(
        "batch_id", "trade_date", "batch_rows", F.col("added").cast("long").alias("added"), held.cast("long").alias("held")
    )


def correct_returns(log: DataFrame, summary: DataFrame) -> DataFrame:
    """The log with each row's return and rank as in ``summary``, and whether either changed (``corrected``).

    Rows pair by date, sector and band; those without a partner stay as they
    are.  Row count, positions and all other columns stay too.
    """
    keys = ["trade_date", "sector", "cap_band"]
    known = summary.select(*keys, F.struct("return_pct", "return_rank").alias("_known"))
    paired = log.join(known, keys, "left")
    now = {c: F.when(F.col("_known").isNotNull(), F.col(f"_known.{c}")).otherwise(F.col(c)) for c in ("return_pct", "return_rank")}
    changed = [~value.eqNullSafe(F.col(c)) for c, value in now.items()]
    return paired.withColumn("corrected", changed[0] | changed[1]).withColumns(now).select(*log.columns, "corrected")
