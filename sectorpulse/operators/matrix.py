"""Sector-by-date matrices in long form: (metric, position, sector, trade_date, value).

A matrix spans the known sectors times a set of dates.  Cells are looked
up from a log; a missing cell is null and a cell held twice fails the job,
since a published grid cannot show two values in one place.  The long form
is what is stored and updated; :func:`widen` pivots it for display with an
explicit, bounded date list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.cells import blank_non_finite, format_date
from .dims import resolve_sector, with_sector_grid

MATRIX_COLUMNS = ["metric", "position", "sector", "trade_date", "value"]
KEEP_DATES = 120


def newest_dates(df: DataFrame, n: int) -> DataFrame:
    """The ``n`` newest distinct trade dates of ``df`` (a top-k over distinct dates)."""
    return df.select("trade_date").distinct().orderBy(F.col("trade_date").desc()).limit(n)


def align_sectors(cells: DataFrame, dates: DataFrame, sectors: DataFrame, values: list[str]) -> DataFrame:
    """Every (date, known sector) cell with its values; unknown sectors drop out.

    ``cells`` holds ``trade_date``, ``sector`` and the value columns.  When
    a date and sector occur twice the job fails instead of picking one.
    """
    checked = cells.groupBy("trade_date", "sector").agg(
        F.count("*").alias("_n"), *[F.first(v).alias(v) for v in values]
    )
    guard = F.when(
        F.col("_n") > 1,
        F.raise_error(F.concat(F.lit("two rows for one matrix cell: "), F.col("sector"), F.lit(" "),
                               F.col("trade_date").cast("string"))),
    )
    checked = checked.select(
        "trade_date", "sector", *[F.coalesce(guard.cast(cells.schema[v].dataType), F.col(v)).alias(v) for v in values]
    )
    grid = with_sector_grid(dates.select("trade_date"), sectors)
    return grid.join(checked, ["trade_date", "sector"], "left")


def rank_cells(df: DataFrame, value: str = "value") -> DataFrame:
    """Rank each date's cells by value descending; ties share the lowest rank; null unranked."""
    w = Window.partitionBy("trade_date").orderBy(F.col(value).desc_nulls_last())
    return df.withColumn("rank", F.when(F.col(value).isNotNull(), F.rank().over(w)).cast("int"))


def to_long(aligned: DataFrame, metrics: dict[str, str]) -> DataFrame:
    """Stack value columns into ``metric``/``value`` rows."""
    parts = [
        aligned.select(
            F.lit(metric).alias("metric"), "position", "sector", "trade_date",
            blank_non_finite(F.col(col).cast("double")).alias("value"),
        )
        for metric, col in metrics.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sector_ranking_matrix(log: DataFrame, sectors: DataFrame, keep: int = KEEP_DATES) -> DataFrame:
    """Published return and rank among the known sectors, over the newest logged dates.

    Sector names are taken as logged.  Non-finite returns are blanked
    before ranking, so they are neither shown nor counted.
    """
    totals = log.where(F.col("cap_band") == "all").select("trade_date", "sector", "return_pct")
    aligned = align_sectors(totals, newest_dates(totals, keep), sectors, ["return_pct"])
    aligned = aligned.withColumn("return_pct", blank_non_finite("return_pct"))
    ranked = rank_cells(aligned, "return_pct")
    return to_long(ranked, {"return": "return_pct", "rank": "rank"})


def momentum_flow_matrix(log: DataFrame, sectors: DataFrame, keep: int = KEEP_DATES) -> DataFrame:
    """The 5/20 and 3/10 turnover ratios over the newest logged dates."""
    cells = log.select("trade_date", "sector", "ratio_5_20", "ratio_3_10")
    aligned = align_sectors(cells, newest_dates(cells, keep), sectors, ["ratio_5_20", "ratio_3_10"])
    return to_long(aligned, {"ratio_5_20": "ratio_5_20", "ratio_3_10": "ratio_3_10"})


def rank_history(summary: DataFrame, sectors: DataFrame) -> DataFrame:
    """For every date, each known sector's return and its rank among the known sectors."""
    totals = summary.where(F.col("cap_band") == "all").select("trade_date", "sector", "return_pct")
    dates = totals.select("trade_date").distinct()
    aligned = align_sectors(totals, dates, sectors, ["return_pct"])
    return rank_cells(aligned, "return_pct").select("trade_date", "position", "sector", "return_pct", "rank")


def upsert_dates(matrix: DataFrame, updates: DataFrame) -> DataFrame:
    """Replace every (metric, date) present in ``updates``; other cells stay."""
    replaced = updates.select("metric", "trade_date").distinct()
    kept = matrix.join(replaced, ["metric", "trade_date"], "left_anti")
    return kept.select(*MATRIX_COLUMNS).unionByName(updates.select(*MATRIX_COLUMNS))


def refresh_sector_ranking(matrix: DataFrame, log: DataFrame, sectors: DataFrame, n: int = 5) -> DataFrame:
    """The matrix with the cells of :func:`mean_return_cells`; the ``rank`` metric and all other dates stay."""
    return upsert_dates(matrix, mean_return_cells(log, sectors, n))


def mean_return_cells(log: DataFrame, sectors: DataFrame, n: int = 5) -> DataFrame:
    """The ``return`` cells of the log's newest ``n`` dates, as mean band returns.

    Names equal to an alias are mapped first; rows with a null return are
    dropped; every band and the ``all`` row are averaged unweighted.
    """
    dates = newest_dates(log, n)
    rows = resolve_sector(log.select("trade_date", "sector", "return_pct"), sectors)
    rows = rows.join(dates, "trade_date", "left_semi").where(F.col("return_pct").isNotNull())
    means = rows.groupBy("trade_date", "sector").agg(F.avg("return_pct").alias("return_pct"))
    return to_long(align_sectors(means, dates, sectors, ["return_pct"]), {"return": "return_pct"})


def refresh_momentum_flow(matrix: DataFrame, log: DataFrame, sectors: DataFrame, n: int = 5) -> DataFrame:
    """The matrix with the cells of :func:`ratio_cells`; all other dates stay."""
    return upsert_dates(matrix, ratio_cells(log, sectors, n))


def ratio_cells(log: DataFrame, sectors: DataFrame, n: int = 5) -> DataFrame:
    """The cells of both ratio metrics for the log's newest ``n`` dates.

    Names equal to an alias are mapped first; a row with either ratio
    missing is dropped, so its sector shows null in both metrics.
    """
    dates = newest_dates(log, n)
    rows = resolve_sector(log.select("trade_date", "sector", "ratio_5_20", "ratio_3_10"), sectors)
    rows = rows.join(dates, "trade_date", "left_semi").where(
        F.col("ratio_5_20").isNotNull() & F.col("ratio_3_10").isNotNull()
    )
    aligned = align_sectors(rows, dates, sectors, ["ratio_5_20", "ratio_3_10"])
    return to_long(aligned, {"ratio_5_20": "ratio_5_20", "ratio_3_10": "ratio_3_10"})


def widen(matrix: DataFrame) -> DataFrame:
    """One row per metric and sector in display order, one column per date.

    The date list comes from the matrix itself, which holds a bounded
    number of dates, and is passed to ``pivot`` explicitly so the output
    schema never depends on a second scan.
    """
    dates = [r[0] for r in matrix.select("trade_date").distinct().orderBy("trade_date").collect()]
    labels = [d.strftime("%Y/%m/%d") for d in dates]
    keyed = matrix.withColumn("_label", format_date("trade_date", "slash"))
    wide = keyed.groupBy("metric", "position", "sector").pivot("_label", labels).agg(F.first("value"))
    return wide.orderBy("metric", "position")
