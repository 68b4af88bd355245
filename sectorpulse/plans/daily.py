"""The scheduled daily run in batch, on tables that are kept from run to run.

A run summarises one snapshot, appends both summaries to the kept logs and
republishes the matrices and leaderboards from them.  Every table is replaced
in one step, by naming a new version, so readers never see half of one.  What
a log holds already is never added again and a table that would not change is
left alone.  So a run can be repeated at any time, also after one that stopped
half way.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import history as H
from ..operators import leaderboard as L
from ..operators import matrix as X
from ..operators import momentum as M
from ..sources.store import has_data, overwrite_dates, publish_version, read_current, replace_table, stored, write_epoch, write_version
from ..sources.tables import Landing
from .core import latest_sector_summary_of, quotes_of

SECTOR_LOG = (
    "position bigint, batch_id bigint, trade_date date, sector string, cap_band string, advancers bigint, decliners bigint, "
    "return_pct double, turnover bigint, return_rank int"
)
MOMENTUM_LOG = f"position bigint, batch_id bigint, {M.MOMENTUM_SCHEMA}"
MATRIX = "metric string, position int, sector string, trade_date date, value double"
SCHEMAS = {"sector_log": SECTOR_LOG, "momentum_log": MOMENTUM_LOG, "sector_ranking": MATRIX, "momentum_flow": MATRIX}
ORDERS = {"sector_log": H.sector_log_order, "momentum_log": H.momentum_log_order}


def names_of(schema: str) -> list[str]:
    return [x.split()[0] for x in schema.split(", ")]


class KeptHistory:
    """The logs, matrices and leaderboards below one folder.  Without ``max_rows``, logs are never trimmed."""

    def __init__(self, spark: SparkSession, folder: str, sectors: DataFrame, max_rows: int | None = H.MAX_LOG_ROWS):
        self.spark, self.folder, self.sectors, self.max_rows = spark, folder, sectors, max_rows

    def path(self, name: str) -> str:
        return os.path.join(self.folder, name)

    def table(self, name: str) -> DataFrame:
        """A kept table; a log or matrix that was never written is empty."""
        return read_current(self.spark, self.path(name), SCHEMAS.get(name))

    def replace(self, name: str, rows: DataFrame) -> bool:
        """Make ``rows`` the table's content; returns whether that changed anything."""
        version = write_version(rows, self.path(name))
        new = self.spark.read.parquet(os.path.join(self.path(name), version))
        if has_data(self.spark, f"{self.path(name)}/_versions"):
            current = self.table(name)
            if new.columns == current.columns and new.count() == current.count() and new.exceptAll(current).isEmpty():
                return False
        publish_version(self.spark, self.path(name), version)
        return True

    def append(self, name: str, rows: DataFrame) -> tuple[int, int]:
        """Put each date of ``rows`` as a batch on top of a log, by its rules; returns how many rows were added and are then held."""
        log, columns = self.table(name), names_of(SCHEMAS[name])
        last, before = log.agg(F.coalesce(F.max("batch_id"), F.lit(0)), F.count("*")).first()
        batch = stored(H.batches_by_date(rows).withColumn("batch_id", F.col("batch_id") + last), name)
        merged, added = H.append_batch(log, batch, ORDERS[name](), max_rows=self.max_rows)
        count = added.count()
        if not count:
            return 0, before
        version = write_version(merged.select(*columns), self.path(name))
        # Written first and by number, so that a run stopped before the log's new version writes the same again.
        stats = batch.groupBy("batch_id").agg(F.min("trade_date").alias("trade_date"), F.count("*").alias("batch_rows"))
        stats = stats.join(added.groupBy("batch_id").agg(F.count("*").alias("added")), "batch_id", "left").fillna(0, ["added"])
        held = before + F.sum("added").over(Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0))
        held = held if self.max_rows is None else F.least(held, F.lit(self.max_rows))
        write_epoch(stats.withColumn("held", held).coalesce(1), self.path(f"{name}_appends"), last + 1)
        publish_version(self.spark, self.path(name), version)
        return count, before + count if self.max_rows is None else min(before + count, self.max_rows)

    def correct_returns(self, summary: DataFrame) -> DataFrame:
        """Replace the sector log's returns and ranks by those of ``summary``; returns the log with ``corrected``.

        For rows that were logged before their index file had landed.
        """
        log = stored(H.correct_returns(self.table("sector_log"), summary), "sector_log")
        if not log.where("corrected").isEmpty():
            replace_table(log.drop("corrected"), self.path("sector_log"))
        return log

    def publish(self) -> list[str]:
        """Renew both matrices and both leaderboards from the logs; returns the names of those that changed."""
        sector_log, momentum_log = self.table("sector_log"), self.table("momentum_log")
        tables = {
            "sector_ranking": X.sector_ranking_matrix(sector_log, self.sectors),
            "momentum_flow": X.momentum_flow_matrix(momentum_log, self.sectors),
            "return_leaderboard": L.return_leaderboard(sector_log),
            "momentum_leaderboard": L.momentum_leaderboard(sector_log, momentum_log),
        }
        return [name for name, rows in tables.items() if self.replace(name, rows)]

    def refresh(self, dates: int) -> DataFrame:
        """Rewrite the newest ``dates`` of both matrices from the logs, leaving all others; returns the rewritten cells."""
        changes = {
            "sector_ranking": X.mean_return_cells(self.table("sector_log"), self.sectors, dates),
            "momentum_flow": X.ratio_cells(self.table("momentum_log"), self.sectors, dates),
        }
        written = {name: stored(cells, name) for name, cells in changes.items()}
        for name, cells in written.items():
            self.replace(name, X.upsert_dates(self.table(name), cells))
        return written["sector_ranking"].unionByName(written["momentum_flow"])


def run_day(land: Landing, kept: KeptHistory, day) -> dict[str, tuple[int, int]]:
    """The daily run for the snapshot named for ``day``; returns rows added and held per log."""
    summary = stored(latest_sector_summary_of(land, day), "sector_summary")
    momentum = stored(M.latest_momentum(quotes_of(land), land.landed_files, day), "momentum")
    overwrite_dates(summary, kept.path("sector_summary"))
    overwrite_dates(momentum, kept.path("momentum_summary"))
    counts = {"sector_log": kept.append("sector_log", summary), "momentum_log": kept.append("momentum_log", momentum)}
    kept.publish()
    return counts
