"""Single stocks over the whole history: clean daily rows, turnover momentum, best-fitting sector.

A stock has one row a day, so nothing here is grouped by more than the days
of one stock or the stocks of one day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.cells import INDEX_SECTOR, name_date, number_or_null, parse_date
from ..sources.feeds import complete_files
from .dims import bounded_broadcast, resolve_sector
from .momentum import MOMENTUM_COLUMNS, rolling_turnover

HISTORY_COLUMNS = [
    "trade_date", "code", "name", "sector", "price", "price_change", "change_pct", "turnover", "market_cap", "file_name",
]
#: What the stocks' momentum and the search for their sectors need of the history.
MOMENTUM_INPUT = ["trade_date", "code", "sector", "turnover", "file_name"]
FIT_INPUT = ["trade_date", "code", "sector", "change_pct"]
NUMBERS = ("price", "price_change", "change_pct", "turnover", "market_cap")

#: Lines that a task sorts at once, about 200 MB of them.
LINES_A_TASK = 1_000_000

#: Fewest common dates from which a correlation is computed.
MIN_COMMON_DATES = 20


def dated_lines(quote_rows: DataFrame) -> DataFrame:
    """Stock lines of complete files, without headline indices, with their in-file date as ``trade_date`` (null if unusable)."""
    lines = complete_files(quote_rows).where(~F.col("sector").eqNullSafe(INDEX_SECTOR))
    return lines.withColumn("trade_date", parse_date("quote_date"))


def undated_lines(quote_rows: DataFrame) -> DataFrame:
    """The stock lines that no day can take, exactly as they landed."""
    return dated_lines(quote_rows).where(F.col("trade_date").isNull()).drop("trade_date")


def stock_history(
    quote_rows: DataFrame, sectors: DataFrame, together: str = "code", columns: Sequence[str] = HISTORY_COLUMNS
) -> DataFrame:
    """One row per in-file date and code, from the file with the earliest name date that holds it.

    A stale copy under a later name thus changes nothing, and repeated lines
    count once; if lines of one code differ within that file, the lowest in
    column order wins.  A cell that isn't a number is null, never 0.  Lines
    without a code share one row a day.

    The lines cross the network once, to meet by ``together``: ``code`` for
    what follows a stock through its days, ``trade_date`` for what is kept by day.
    Cells that ``columns`` doesn't name stay behind; lines of one code in one
    file are copies, so the others are the same without them.  Tasks are
    numbered by lines, which shrink so much on the way that their bytes would
    put more into a task than its memory holds.
    """
    lines = resolve_sector(dated_lines(quote_rows).where(F.col("trade_date").isNotNull()), sectors)
    tasks = max(quote_rows.sparkSession.sparkContext.defaultParallelism, quote_rows.count() // LINES_A_TASK + 1)
    kept = [c for c in ("name", "sector", *NUMBERS) if c in columns]
    cells = [number_or_null(c, strip_commas=True).alias(c) if c in NUMBERS else c for c in kept]
    met = lines.select("trade_date", "code", "file_name", *cells).repartition(tasks, together)
    named = F.coalesce(name_date("file_name"), F.lit("9999-12-31").cast("date")).alias("name_date")
    first = F.min(F.struct(named, "file_name", *kept)).alias("first")
    return met.groupBy("trade_date", "code").agg(first).select("trade_date", "code", "first.*").select(*columns)


def stock_momentum(history: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Moving turnover means and ratios of every stock, over its own rows of the last 20 snapshots.

    Rows from files without a turnover column are left out; a turnover that
    isn't a number counts as 0.  A stock keeps its window when it changes
    its sector.  ``snapshots`` numbers the stock files (one row a day).
    """
    numbered = snapshots.where("has_turnover").select("file_name", "day_no")
    rows = history.select("trade_date", "code", "sector", "file_name", F.coalesce("turnover", F.lit(0.0)).alias("turnover"))
    rolled = rolling_turnover(rows.join(bounded_broadcast(numbered), "file_name"), series="code")
    return rolled.select("trade_date", "code", *MOMENTUM_COLUMNS[1:])


def stock_sector_fit(history: DataFrame, returns: DataFrame, sectors: DataFrame) -> DataFrame:
    """For each stock, the sector whose published returns its daily changes follow most closely.

    ``returns`` holds trade_date, sector and return_pct.  Each day's returns
    travel as one array, and are unfolded only after the stocks were
    shuffled by code, so the rows that 33 comparisons a line make never
    cross the network.  A pair with under 20 common dates, or with a constant series on
    them, has no correlation.
    """
    known = bounded_broadcast(sectors.select(F.col("sector").alias("known")).distinct())
    own_series = returns.join(known, F.col("sector") == F.col("known"), "left_semi")
    by_date = own_series.groupBy("trade_date").agg(F.collect_list(F.struct(F.col("sector").alias("index"), "return_pct")).alias("day"))
    rows = history.select("trade_date", "code", "sector", "change_pct").join(known, F.col("sector") == F.col("known"), "left")
    newest = F.max(F.when(F.col("known").isNotNull(), F.struct("trade_date", "known"))).over(Window.partitionBy("code"))
    placed = rows.withColumn("own", newest["known"]).join(bounded_broadcast(by_date), "trade_date", "left")
    pairs = placed.select("code", "own", "change_pct", F.inline_outer("day"))

    both = F.col("change_pct").isNotNull() & F.col("return_pct").isNotNull()
    x, y = F.when(both, F.col("change_pct")), F.when(both, F.col("return_pct"))
    compared = pairs.groupBy("code", "own", "index").agg(
        F.count_if(both).alias("dates"),
        F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)).alias("r"),
    )
    r = F.when(F.col("dates") >= MIN_COMMON_DATES, F.col("r"))
    best = F.min(F.when(r.isNotNull(), F.struct((-r).alias("minus_r"), "index", "dates")))
    return compared.groupBy("code", "own").agg(
        F.max(F.when(F.col("index") == F.col("own"), r)).alias("own_correlation"), best.alias("best")
    ).select(
        "code", F.col("own").alias("sector"), "own_correlation",
        F.col("best.index").alias("best_sector"), (-F.col("best.minus_r")).alias("best_correlation"), F.col("best.dates").alias("dates"),
    )
