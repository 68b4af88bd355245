"""Turnover momentum: daily sector turnover and its 3/5/10/20-snapshot means.

Time advances by snapshot, not by calendar day: every complete stock file
gets an ordinal ``day_no`` by its name date, and moving means look back 20
snapshots.  Inside that lookback a sector averages its own rows only;
missing days are not zero-filled.

The stock lines are aggregated once, per file, in-file date and sector
(:func:`file_turnover`).  That partial aggregate is tiny next to the
lines, and every momentum view below (all history, the daily run, the
as-of backtest) is derived from it without touching the lines again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.cells import INDEX_SECTOR, is_partial, name_date, round_half_even

WINDOWS = (3, 5, 10, 20)
LOOKBACK = 20
TURNOVER_MARK = "売買代金"  # a header column containing this word supplies turnover

MOMENTUM_COLUMNS = [
    "trade_date",
    "sector",
    "turnover",
    "ma_3",
    "ma_5",
    "ma_10",
    "ma_20",
    "ratio_5_20",
    "ratio_3_10",
]
MOMENTUM_SCHEMA = (
    "trade_date date, sector string, turnover double, ma_3 double, ma_5 double, ma_10 double, "
    "ma_20 double, ratio_5_20 double, ratio_3_10 double"
)


def stock_snapshots(landed_files: DataFrame) -> DataFrame:
    """Complete stock files numbered ``day_no`` 1, 2, ... by name date.

    A file name delivered twice is one snapshot.  ``has_turnover`` is false
    when the file's header has no column containing the turnover word; such
    a file keeps its number but contributes no turnover.  The numbering is a
    window over distinct file names, which grow with calendar days only.
    """
    files = (
        landed_files.where((F.col("feed") == "stock") & ~is_partial("file_name"))
        .groupBy("file_name")
        .agg(
            F.bool_or(F.col("header").contains(TURNOVER_MARK)).alias("has_turnover"),
            F.min("landed_at").alias("landed_at"),
        )
        .withColumn("name_date", name_date("file_name"))
    )
    return files.withColumn("day_no", F.dense_rank().over(Window.orderBy("name_date")).cast("long"))


def file_turnover(quotes: DataFrame) -> DataFrame:
    """Summed turnover per stock file, in-file date and sector.

    Lines with a null in-file date, a null sector or the index pseudo-sector
    do not count.  This is the one aggregation over stock lines that all
    momentum views share.
    """
    rows = quotes.where(
        F.col("quote_date").isNotNull() & F.col("sector").isNotNull() & (F.col("sector") != INDEX_SECTOR)
    )
    return rows.groupBy("file_name", "quote_date", "sector").agg(F.sum("turnover").alias("turnover"))


def numbered_file_turnover(per_file: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Attach each file's ``day_no``; files without a turnover column drop out."""
    snaps = snapshots.where("has_turnover").select("file_name", "day_no", "name_date")
    return per_file.join(snaps, "file_name")


def earliest_snapshot(numbered: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """Keep, for each in-file date, only the lowest-numbered snapshot carrying it.

    A stale copy saved under a later name thus never adds to a past day.
    Returns one row per (in-file date, sector) as ``trade_date``, with the
    snapshot's ``day_no``.
    """
    keys = (extra_keys or []) + ["quote_date"]
    first = F.min("day_no").over(Window.partitionBy(*keys))
    kept = numbered.withColumn("_first", first).where(F.col("day_no") == F.col("_first"))
    return kept.groupBy(*(extra_keys or []), F.col("quote_date").alias("trade_date"), "sector").agg(
        F.min("day_no").alias("day_no"), F.sum("turnover").alias("turnover")
    )


def daily_turnover(quotes: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Per in-file date and sector: turnover of the earliest snapshot carrying it."""
    numbered = numbered_file_turnover(file_turnover(quotes), stock_snapshots(landed_files))
    return earliest_snapshot(numbered).select("trade_date", "sector", "day_no", "turnover")


def _mean_of_newest(window_rows: Column, n: int) -> Column:
    """Mean turnover of the ``n`` rows with the largest ``day_no`` (all if fewer)."""
    newest = F.slice(window_rows, 1, n)
    total = F.aggregate(newest, F.lit(0.0), lambda acc, r: acc + r["turnover"])
    return total / F.size(newest)


def rolling_turnover(
    daily: DataFrame, partition: list[str] | None = None, lookback: int = LOOKBACK, series: str = "sector"
) -> DataFrame:
    """Moving means and ratios per sector (or other ``series``) over the last ``lookback`` snapshots.

    For a row at snapshot ``d`` the window holds the series' own rows with
    ``day_no`` in ``[d - lookback + 1, d]`` -- a range frame, so absent days
    shorten the window instead of pulling in older rows.  ``ma_n`` averages
    the ``n`` newest rows of it.  Ratios come from the unrounded means,
    rounded half to even to 3 places, and are null when the divisor is 0.
    """
    w = Window.partitionBy(*(partition or []), series).orderBy("day_no").rangeBetween(-(lookback - 1), 0)
    return _moving_means(daily.withColumn("_recent", F.collect_list(F.struct("day_no", "turnover")).over(w)))


def _moving_means(rows: DataFrame) -> DataFrame:
    """Means and ratios from ``_recent``, each row's ``day_no`` and turnover within the lookback."""
    out = rows.withColumn("_recent", F.sort_array("_recent", asc=False))
    for n in WINDOWS:
        out = out.withColumn(f"ma_{n}", _mean_of_newest(F.col("_recent"), n))
    out = out.withColumn("ratio_5_20", round_half_even(F.try_divide(F.col("ma_5"), F.col("ma_20"))))
    out = out.withColumn("ratio_3_10", round_half_even(F.try_divide(F.col("ma_3"), F.col("ma_10"))))
    return out.drop("_recent")


def turnover_momentum(quotes: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Moving turnover means and ratios for every date and sector of the history."""
    return rolling_turnover(daily_turnover(quotes, landed_files)).select(*MOMENTUM_COLUMNS)


def momentum_runs(numbered: DataFrame, runs: DataFrame) -> DataFrame:
    """The daily momentum output as each run in ``runs`` reported it.

    ``runs`` holds ``as_of`` and ``run_day``, the ``day_no`` of the newest
    snapshot that run sees.  A run sees the 20 snapshots ending at
    ``run_day``: the earliest-snapshot rule, the daily sums and the windows
    are all evaluated inside that set, and the run keeps the rows of the
    largest in-file date it produced.  Runs are evaluated together: each
    file's partial sums are replicated to the (at most 20) runs that see it
    and joined to them on the run number, so every step is keyed by
    ``as_of``.
    """
    seen = numbered.withColumn(
        "run_day", F.explode(F.sequence(F.col("day_no"), F.col("day_no") + F.lit(LOOKBACK - 1)))
    ).join(runs, "run_day")
    return reported_momentum(seen)


def reported_momentum(seen: DataFrame) -> DataFrame:
    """Each run's momentum output, from the file sums that it sees (``as_of`` names the run).

    All rows of a run meet once, and only its newest date gets a window of
    recent rows.
    """
    tasks = seen.sparkSession.sparkContext.defaultParallelism
    daily = earliest_snapshot(seen.repartition(tasks, "as_of"), extra_keys=["as_of"])
    newest = F.max("trade_date").over(Window.partitionBy("as_of"))
    reported = F.when(F.col("trade_date") == F.col("_newest"), F.struct("trade_date", "day_no", "turnover"))
    series = daily.withColumn("_newest", newest).groupBy("as_of", "sector").agg(
        F.max(reported).alias("_day"), F.collect_list(F.struct("day_no", "turnover")).alias("_rows")
    )
    recent = F.filter("_rows", lambda r: r["day_no"].between(F.col("_day.day_no") - (LOOKBACK - 1), F.col("_day.day_no")))
    rows = series.where(F.col("_day").isNotNull()).select("as_of", "sector", "_day.trade_date", "_day.turnover", recent.alias("_recent"))
    return _moving_means(rows).select("as_of", *MOMENTUM_COLUMNS)


def seen_in_order(files: DataFrame) -> DataFrame:
    """For every processed file, the newest 20 snapshots up to its own date among the files processed by then.

    ``files`` holds file_name, trade_date (the file's own) and batch_id, its
    place in the order of processing.  Returns as_of (that place), file_name and
    day_no, counted from the oldest of the 20.  A late file thus sees no newer
    date, and no file sees one that came after it.
    """
    known = files.agg(F.collect_list(F.struct("trade_date", "batch_id", "file_name")).alias("_known"))
    each = files.select(F.col("batch_id").alias("as_of"), F.col("trade_date").alias("_own")).join(F.broadcast(known))
    before = F.filter("_known", lambda f: (f["trade_date"] <= F.col("_own")) & (f["batch_id"] <= F.col("as_of")))
    newest = F.slice(F.sort_array(before, asc=False), 1, LOOKBACK)
    window = each.select("as_of", F.posexplode(newest).alias("_age", "_file"))
    return window.select("as_of", F.col("_file.file_name").alias("file_name"), (LOOKBACK - F.col("_age")).cast("long").alias("day_no"))


def momentum_backtest(quotes: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Re-run the daily momentum path as of every stock-file name date."""
    snapshots = stock_snapshots(landed_files)
    runs = snapshots.select(F.col("name_date").alias("as_of"), F.col("day_no").alias("run_day")).distinct()
    numbered = numbered_file_turnover(file_turnover(quotes), snapshots)
    return momentum_runs(numbered, runs)


def latest_momentum(quotes: DataFrame, landed_files: DataFrame, as_of=None) -> DataFrame:
    """The daily momentum output for one run (default: the newest stock file).

    Only the run's own 20 snapshot files are read: their names are resolved
    from the small file manifest first and pushed into the line scan.
    """
    snapshots = stock_snapshots(landed_files)
    if as_of is not None:
        snapshots_upto = snapshots.where(F.col("name_date") <= F.lit(as_of).cast("date"))
    else:
        snapshots_upto = snapshots
    run = snapshots_upto.agg(F.max("name_date").alias("as_of"), F.max("day_no").alias("run_day")).first()
    if run["run_day"] is None:
        return quotes.sparkSession.createDataFrame([], MOMENTUM_SCHEMA)
    window_files = snapshots.where(
        F.col("day_no").between(run["run_day"] - (LOOKBACK - 1), run["run_day"])
    ).select("file_name")
    names = [r["file_name"] for r in window_files.collect()]
    lines = quotes.where(F.col("file_name").isin(names))
    runs = quotes.sparkSession.range(1).select(
        F.lit(run["as_of"]).cast("date").alias("as_of"), F.lit(run["run_day"]).cast("long").alias("run_day")
    )
    numbered = numbered_file_turnover(file_turnover(lines), snapshots)
    return momentum_runs(numbered, runs).select(*MOMENTUM_COLUMNS)


def top_momentum(momentum: DataFrame, k: int = 5) -> DataFrame:
    """On the newest date, the ``k`` sectors with the highest 5/20 ratio."""
    newest = momentum.agg(F.max("trade_date").alias("trade_date"))
    latest = momentum.join(newest, "trade_date", "left_semi")
    w = Window.orderBy(F.col("ratio_5_20").desc_nulls_last(), F.col("sector").asc())
    top = latest.orderBy(F.col("ratio_5_20").desc_nulls_last(), F.col("sector").asc()).limit(k)
    return top.select(F.row_number().over(w).cast("int").alias("place"), "sector", "ratio_5_20")
