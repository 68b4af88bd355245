"""Jobs over a landing root: typed scans, summaries and momentum.

Every function here takes ``(spark, root)``, where ``root`` is a folder of
landed tables (see :mod:`sectorpulse.sources.tables`), and returns a lazy
DataFrame.  They are the entry points a scheduler or notebook calls.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.cells import name_date
from ..operators import momentum as M
from ..operators import summary as S
from ..session import tune
from ..sources.feeds import scan_index, scan_quotes
from ..sources.tables import Landing


def landing(spark: SparkSession, root: str) -> Landing:
    tune(spark)
    return Landing.load(spark, root)


def quotes_of(land: Landing) -> DataFrame:
    return scan_quotes(land.quote_rows, land.sector_master)


def index_of(land: Landing) -> DataFrame:
    return scan_index(land.index_rows)


def quote_snapshot_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every complete stock snapshot line as typed columns."""
    return quotes_of(landing(spark, root))


def index_snapshot_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every complete sector-index line as typed columns, file order kept."""
    return index_of(landing(spark, root))


def cap_band_breadth(spark: SparkSession, root: str) -> DataFrame:
    """Breadth, cap-weighted return and turnover per date, sector and cap band."""
    return S.cap_band_breadth(quotes_of(landing(spark, root)))


def sector_breadth_totals(spark: SparkSession, root: str) -> DataFrame:
    """Advancers, decliners and turnover per date and sector over all bands."""
    return S.sector_breadth_totals(S.cap_band_breadth(quotes_of(landing(spark, root))))


def turnover_weighted_return(spark: SparkSession, root: str) -> DataFrame:
    """Per date and sector, band returns weighted by band turnover."""
    return S.turnover_weighted_return(S.cap_band_breadth(quotes_of(landing(spark, root))))


def index_return_lookup(spark: SparkSession, root: str) -> DataFrame:
    """The published sector-index return each total row carries, and whether it matched."""
    land = landing(spark, root)
    totals = S.sector_breadth_totals(S.cap_band_breadth(quotes_of(land)))
    return S.index_return_lookup(totals, index_of(land))


def sector_summary_of(land: Landing) -> DataFrame:
    return S.sector_summary(quotes_of(land), index_of(land))


def sector_summary(spark: SparkSession, root: str) -> DataFrame:
    """Band rows and per-sector total rows with index return and rank, every date."""
    return sector_summary_of(landing(spark, root))


def latest_sector_summary(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The sector summary of one stock snapshot (default: the newest)."""
    return latest_sector_summary_of(landing(spark, root), as_of)


def latest_sector_summary_of(land: Landing, as_of=None) -> DataFrame:
    """The sector summary of one stock snapshot (default: the newest).

    Only that date's stock file and the index file of the same name date
    are read: their names are pushed down to both line scans.
    """
    if as_of is None:
        snaps = M.stock_snapshots(land.landed_files)
        as_of = snaps.agg(F.max("name_date")).first()[0]
    day = F.lit(as_of).cast("date")
    named = land.landed_files.where(name_date("file_name") == day).select("file_name").distinct()
    names = [r.file_name for r in named.collect()]
    land = replace(
        land, quote_rows=land.quote_rows.where(F.col("file_name").isin(names)), index_rows=land.index_rows.where(F.col("file_name").isin(names))
    )
    quotes = quotes_of(land).where(F.col("trade_date") == day)
    index = index_of(land).where(F.col("trade_date") == day)
    return S.sector_summary(quotes, index)


def advance_ratio_history(spark: SparkSession, root: str) -> DataFrame:
    """Share of rising stocks per date and sector."""
    totals = S.sector_breadth_totals(S.cap_band_breadth(quotes_of(landing(spark, root))))
    return S.advance_ratio(totals)


def mean_band_return(spark: SparkSession, root: str) -> DataFrame:
    """Plain mean of all band returns (``all`` included) per date and sector."""
    land = landing(spark, root)
    return S.mean_band_return(sector_summary_of(land), land.sector_master)


def daily_turnover_of(land: Landing) -> DataFrame:
    return M.daily_turnover(quotes_of(land), land.landed_files)


def turnover_momentum_of(land: Landing) -> DataFrame:
    return M.turnover_momentum(quotes_of(land), land.landed_files)


def turnover_momentum(spark: SparkSession, root: str) -> DataFrame:
    """3/5/10/20-snapshot mean turnover and ratios for every date and sector."""
    return turnover_momentum_of(landing(spark, root))


def latest_momentum(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """The daily momentum output for the newest (or a given) snapshot date."""
    land = landing(spark, root)
    return M.latest_momentum(quotes_of(land), land.landed_files, as_of)


def momentum_as_of_backtest(spark: SparkSession, root: str) -> DataFrame:
    """The daily momentum output re-run as of every stock snapshot date."""
    land = landing(spark, root)
    return M.momentum_backtest(quotes_of(land), land.landed_files)


def flagship_top_momentum(spark: SparkSession, root: str) -> DataFrame:
    """On the newest date, the five sectors with the highest 5/20 turnover ratio."""
    return M.top_momentum(turnover_momentum_of(landing(spark, root)))
