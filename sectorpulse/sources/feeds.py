"""Typed scans of the landed feed lines.

``scan_quotes`` and ``scan_index`` turn the text lines of the stock and
sector-index feeds into typed rows.  They are the only steps that touch
line-level volume before the first aggregation, so they do nothing but
row-local expressions plus one broadcast join to the small alias map;
Catalyst prunes every column a downstream query does not use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.cells import (
    is_partial,
    market_cap_value,
    name_date,
    number_or_null,
    number_or_zero,
    parse_date,
)
from ..operators.dims import resolve_sector


def complete_files(df: DataFrame) -> DataFrame:
    """Drop the lines of partial downloads (names ending ``.part``)."""
    return df.where(~is_partial("file_name"))


def quote_numbers() -> list[Column]:
    """The number cells of a stock line, typed as :func:`scan_quotes` says."""
    return [
        market_cap_value("market_cap").alias("market_cap"),
        number_or_zero("price_change").alias("price_change"),
        number_or_null("change_pct").alias("change_pct"),
        number_or_zero("turnover", strip_commas=True).alias("turnover"),
        number_or_zero("turnover").alias("turnover_plain"),
    ]


def scan_quotes(quote_rows: DataFrame, sectors: DataFrame, keep_landing: bool = False, keep_name: bool = False) -> DataFrame:
    """Stock snapshot lines as typed rows, one per line, repeats included.

    * ``trade_date``: the file name's date (the snapshot date).
    * ``quote_date``: the in-file date in any accepted form, else null.
    * ``sector``: an exact alias becomes its sector; anything else passes.
    * ``market_cap``: commas removed, ``-`` is 0, other junk null.
    * ``price_change``: junk 0.  ``change_pct``: junk null.
    * ``turnover``: commas removed, junk 0; ``turnover_plain`` keeps commas
      as junk, so ``1,200`` gives 0 there (the summary's parser).
    """
    lines = complete_files(quote_rows)
    lines = resolve_sector(lines, sectors)
    cols = [
        F.col("file_name"),
        name_date("file_name").alias("trade_date"),
        parse_date("quote_date").alias("quote_date"),
        F.col("code"),
        F.col("sector"),
        *quote_numbers(),
    ]
    if keep_landing:
        cols.append(F.col("landed_at"))
    if keep_name:
        cols.append(F.col("name"))
    return lines.select(*cols)


def scan_index(index_rows: DataFrame, keep_landing: bool = False) -> DataFrame:
    """Sector-index lines as typed rows, file order kept in ``line_no``.

    Index names pass unchanged: an alias-named line matches no sector.
    """
    cols = [
        F.col("file_name"),
        name_date("file_name").alias("trade_date"),
        F.col("line_no"),
        F.col("index_name"),
        parse_date("index_date").alias("index_date"),
        number_or_null("change_pct").alias("change_pct"),
    ]
    if keep_landing:
        cols.append(F.col("landed_at"))
    return complete_files(index_rows).select(*cols)
