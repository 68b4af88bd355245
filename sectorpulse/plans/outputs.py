"""Jobs that write: stored daily turnover, per-date summary files, full rebuilds.

Written tables also cut lineage: downstream steps read the stored table
instead of recomputing the plan that produced it, which keeps plans short
and lets a lost executor recompute from a stored table rather than from
the raw lines.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import history as H
from ..operators import leaderboard as L
from ..operators import matrix as X
from ..sources.store import overwrite_dates, read_current, replace_table
from ..sources.summaries import file_row_counts, write_summary_files
from ..sources.tables import kept_folder, run_folder
from .core import daily_turnover_of, landing, sector_summary_of, turnover_momentum_of
from .history import MOMENTUM_LOG_COLUMNS, SECTOR_LOG_COLUMNS


def daily_turnover(spark: SparkSession, root: str) -> DataFrame:
    """Per in-file date and sector, the earliest snapshot's turnover, stored by date."""
    path = os.path.join(run_folder(spark, "daily_turnover"), "table")
    overwrite_dates(daily_turnover_of(landing(spark, root)), path)
    return spark.read.parquet(path).select("trade_date", "sector", "day_no", "turnover")


def summary_files_export(spark: SparkSession, root: str) -> DataFrame:
    """Write one UTF-8 (with byte order mark) CSV per date for each summary; count rows per file."""
    land = landing(spark, root)
    base = run_folder(spark, "summary_files")
    counts = []
    for kind, frame in (("sector", sector_summary_of(land)), ("momentum", turnover_momentum_of(land))):
        path = os.path.join(base, kind)
        write_summary_files(frame, path, kind)
        counts.append(file_row_counts(spark, path).select(F.lit(kind).alias("output"), "trade_date", "rows"))
    return counts[0].unionByName(counts[1])


def full_history_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """Recompute every derived table from all landed files and replace each one atomically.

    Each table is written as a new version beside the last run's and then read
    back, so the next table is computed from stored rows.  Returns each table's row count.
    """
    land = landing(spark, root)
    base = kept_folder(spark, "rebuild", root)
    written: dict[str, DataFrame] = {}

    def publish(name: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        path = os.path.join(base, name)
        replace_table(df, path, partition_by)
        written[name] = read_current(spark, path)
        return written[name]

    summary = publish("sector_summary", sector_summary_of(land), ["trade_date"])
    momentum = publish("turnover_momentum", turnover_momentum_of(land), ["trade_date"])
    sector_log, _ = H.fold_batches(H.batches_by_date(summary), H.sector_log_order(), one_date_per_batch=True)
    sector_log = publish("sector_log", sector_log.select(*SECTOR_LOG_COLUMNS))
    momentum_log, _ = H.fold_batches(H.batches_by_date(momentum), H.momentum_log_order(), one_date_per_batch=True)
    momentum_log = publish("momentum_log", momentum_log.select(*MOMENTUM_LOG_COLUMNS))
    publish("sector_ranking_matrix", X.sector_ranking_matrix(sector_log, land.sector_master))
    publish("momentum_flow_matrix", X.momentum_flow_matrix(momentum_log, land.sector_master))
    publish("return_leaderboard", L.return_leaderboard(sector_log))
    publish("momentum_leaderboard", L.momentum_leaderboard(sector_log, momentum_log))
    rows = [(name, df.count()) for name, df in written.items()]
    return spark.createDataFrame(rows, "table_name string, rows bigint")

