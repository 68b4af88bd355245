"""Jobs on single stocks, and on what the turnover signal was worth.

As in :mod:`sectorpulse.plans.core`, every job takes ``(spark, root)``.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ..operators import signals as G
from ..operators import stocks as K
from ..operators.momentum import stock_snapshots
from ..operators.summary import index_return_lookup, summary_input
from ..sources.store import read_current, replace_table, stored
from ..sources.tables import Landing, kept_folder
from .core import index_of, landing, quotes_of, turnover_momentum_of


def stock_history_of(land: Landing, together: str = "code", columns: Sequence[str] = K.HISTORY_COLUMNS) -> DataFrame:
    return K.stock_history(land.quote_rows, land.sector_master, together, columns)


def stock_momentum_of(land: Landing) -> DataFrame:
    return K.stock_momentum(stock_history_of(land, columns=K.MOMENTUM_INPUT), stock_snapshots(land.landed_files))


def published_returns(land: Landing) -> DataFrame:
    """The published return of each date and sector that has stock lines; a missing one has no row."""
    keys = summary_input(quotes_of(land)).select("trade_date", "sector").distinct()
    found = index_return_lookup(keys, index_of(land))
    return found.where("matched AND return_pct IS NOT NULL").select("trade_date", "sector", "return_pct")


def stock_history(spark: SparkSession, root: str) -> DataFrame:
    """The clean daily rows of every stock, published as a table by date; undated lines get a table of their own.

    Both tables stay at one place per landing root, where each run replaces the version before.
    """
    land = landing(spark, root)
    base = kept_folder(spark, "stocks", root)
    replace_table(K.undated_lines(land.quote_rows), os.path.join(base, "undated_lines"))
    path = os.path.join(base, "stock_history")
    replace_table(stock_history_of(land, "trade_date"), path, ["trade_date"])
    return read_current(spark, path).select(*K.HISTORY_COLUMNS)


def stock_momentum(spark: SparkSession, root: str) -> DataFrame:
    """Moving turnover means and ratios of every stock and day: which stocks draw the money into a sector."""
    return stock_momentum_of(landing(spark, root))


def stock_sector_fit(spark: SparkSession, root: str) -> DataFrame:
    """The sector whose index each stock follows most closely, beside the one that the feed names."""
    land = landing(spark, root)
    return K.stock_sector_fit(stock_history_of(land, columns=K.FIT_INPUT), published_returns(land), land.sector_master)


def momentum_signal_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Whether sectors with a high 5/20 turnover ratio earned more afterwards than the others."""
    land = landing(spark, root)
    returns = stored(published_returns(land), "published_returns")
    return G.signal_backtest(turnover_momentum_of(land), returns, land.sector_master)


def inflow_spells(spark: SparkSession, root: str) -> DataFrame:
    """Every unbroken stay of a sector among the day's five highest turnover ratios, with its return and drivers."""
    land = landing(spark, root)
    momentum = stored(turnover_momentum_of(land), "turnover_momentum")
    days = stored(G.board_days(momentum, land.sector_master), "board_days")
    return G.inflow_spells(days, published_returns(land), stock_momentum_of(land))
