"""Backfill: both summaries for every snapshot date not yet finished.

Dates pair across feeds by date, never by list position.  Pending dates
are pushed into the line scans as a date filter, so only their files (and,
for momentum, the 19 snapshots before each) are read.  Outputs are written
per date, replacing only the dates written.
"""

from __future__ import annotations

import os
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.cells import name_date
from ..operators import calendar as C
from ..operators import momentum as M
from ..operators import summary as S
from ..sources.store import overwrite_dates, read_current, stored
from ..sources.tables import Landing, run_folder
from .core import index_of, quotes_of
from .daily import KeptHistory


def summaries_of(land: Landing, dates: list) -> tuple[DataFrame, DataFrame]:
    """The sector summary and the turnover momentum of ``dates``, reading only the files these need."""
    snaps = M.stock_snapshots(land.landed_files)
    reach = snaps.where(F.col("name_date").isin(dates)).select(
        F.explode(F.sequence(F.col("day_no") - F.lit(M.LOOKBACK - 1), F.col("day_no"))).alias("day_no")
    ).distinct()
    context = [r["file_name"] for r in snaps.join(reach, "day_no").select("file_name").collect()]
    own = land.landed_files.where(name_date("file_name").isin(dates)).select("file_name").distinct()
    names = [r["file_name"] for r in own.collect()]
    pushed = F.col("file_name").isin(names)
    day = replace(land, quote_rows=land.quote_rows.where(pushed), index_rows=land.index_rows.where(pushed))
    summary = S.sector_summary(quotes_of(day), index_of(day))
    daily = M.daily_turnover(quotes_of(land).where(F.col("file_name").isin(context)), land.landed_files)
    return summary, M.rolling_turnover(daily).where(F.col("trade_date").isin(dates)).select(*M.MOMENTUM_COLUMNS)


def backfill(spark: SparkSession, land: Landing, pending: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Write both summaries for the ``pending`` dates; return the written keys and unpaired dates.

    ``pending`` holds ``trade_date``, ``needs_sector`` and ``needs_momentum``.
    The unpaired dates are written too, as the table ``unpaired``.
    """
    base = run_folder(spark, "backfill")
    dates = [r["trade_date"] for r in pending.select("trade_date").distinct().collect()]
    summary, momentum = summaries_of(land, dates)
    overwrite_dates(summary, os.path.join(base, "sector_summary"))
    overwrite_dates(momentum, os.path.join(base, "momentum_summary"))
    written = spark.read.parquet(os.path.join(base, "sector_summary")).select(
        F.lit("sector").alias("output"), "trade_date", "sector", "cap_band"
    ).unionByName(
        spark.read.parquet(os.path.join(base, "momentum_summary")).select(
            F.lit("momentum").alias("output"), "trade_date", "sector", F.lit(None).cast("string").alias("cap_band")
        )
    )
    C.feed_pairing(land.landed_files).where(~F.col("paired")).write.parquet(os.path.join(base, "unpaired"))
    return written, spark.read.parquet(os.path.join(base, "unpaired"))


DONE = "trade_date date, run int"


def resume_backfill(land: Landing, kept: KeptHistory, run: int, most: int | None = None) -> int:
    """Merge the summaries of unfinished dates into the kept logs, oldest first; returns how many dates were done.

    The table ``done`` lists finished dates with the run that did them.  It is
    written last: a run that stopped earlier is simply repeated, as the logs
    take no date twice.  ``most`` ends the run after so many dates.  The newest
    20 dates of both matrices are then rewritten, and dates present in only one
    feed are listed in the table ``unpaired``.
    """
    done = read_current(kept.spark, kept.path("done"), DONE)
    open_dates = C.stock_name_dates(land.landed_files).join(done, "trade_date", "left_anti").orderBy("trade_date")
    dates = [r.trade_date for r in (open_dates if most is None else open_dates.limit(most)).collect()]
    if not dates:
        return 0
    summary, momentum = (stored(rows, "backfill") for rows in summaries_of(land, dates))
    overwrite_dates(summary, kept.path("sector_summary"))
    overwrite_dates(momentum, kept.path("momentum_summary"))
    kept.append("sector_log", summary)
    kept.append("momentum_log", momentum)
    kept.refresh(20)
    kept.replace("unpaired", C.feed_pairing(land.landed_files).where(~F.col("paired")))
    finished = kept.spark.createDataFrame([(day, run) for day in dates], DONE)
    kept.replace("done", done.unionByName(finished))
    return len(dates)
