"""The daily run as a Structured Streaming job.

Stock and index snapshot lines land as files in two folders.  Index lines
are streamed into a stored index table (a file sink, exactly once).  Stock
lines are streamed through ``foreachBatch``; each micro-batch:

1. sums its lines by file, in-file date, sector and cap band, which is all
   that the next steps need of them, so the lines are read once;
2. picks the newly landed complete stock files named for trading days,
   skipping any file name processed before, in landing order;
3. computes each file's sector summary with the index lines that had
   landed no later than that file (a later index file is not used);
4. appends each file's per-date turnover sums to the stored turnover state
   and recomputes momentum for the snapshots a new file can change;
   the log gets each file's momentum as it was when the file came;
5. appends each file's rows to the sector and momentum logs (first write
   wins per date and sector, capped);
6. records the micro-batch as committed.

Every appended row carries the micro-batch ``epoch``.  Readers only see
epochs recorded in the commit table, so a micro-batch that failed half way
and is re-run after a restart never shows twice.  Per-date outputs are
written with dynamic partition overwrite, which is idempotent.  The stream
checkpoint makes a restart resume with the files it has not yet seen.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.cells import cap_band, is_partial, name_date, parse_date
from ..operators import history as H
from ..operators import momentum as M
from ..operators import summary as S
from ..operators.calendar import day_kind
from ..operators.dims import resolve_sector
from ..sources.feeds import complete_files, quote_numbers, scan_index
from ..sources.store import has_data, overwrite_dates, write_epoch
from ..sources.tables import INDEX_ROWS_SCHEMA, QUOTE_ROWS_SCHEMA

SUMMARY_COLUMNS = [
    "trade_date", "sector", "cap_band", "advancers", "decliners", "return_pct", "turnover", "return_rank",
]


def at_once(*jobs: Callable[[], None]) -> None:
    """Run jobs that don't need each other's results side by side, and wait for all of them."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        running = [pool.submit(inheritable_thread_target(job)) for job in jobs]
    for job in running:
        job.result()


def line_sums(quote_rows: DataFrame, sectors: DataFrame) -> DataFrame:
    """Lines summed per file, in-file date, sector and cap band, for both the summaries and momentum.

    Dates and sectors are resolved after the sums, once for each way they are
    written in a file instead of once a line; each way keeps a row of its own.
    """
    lines = complete_files(quote_rows).select("file_name", "landed_at", "quote_date", "sector", *quote_numbers())
    sums = lines.withColumn("cap_band", cap_band("market_cap")).groupBy("file_name", "quote_date", "sector", "cap_band").agg(
        F.min("landed_at").alias("landed_at"), F.sum("turnover").alias("turnover"), *S.band_sums()
    )
    dated = sums.withColumns({"quote_date": parse_date("quote_date"), "trade_date": name_date("file_name")})
    return resolve_sector(dated, sectors)


class DailyRun:
    """State folders and the per-micro-batch logic of the incremental daily run."""

    def __init__(self, spark: SparkSession, out_dir: str, sectors: DataFrame, holidays: DataFrame,
                 manifest: DataFrame, max_rows: int = H.MAX_LOG_ROWS):
        self.spark = spark
        self.out = out_dir
        self.sectors = sectors
        self.holidays = holidays
        self.manifest = manifest
        self.max_rows = max_rows
        self._schemas: dict[str, StructType] = {}

    def path(self, name: str) -> str:
        return os.path.join(self.out, name)

    # -- reading committed state -------------------------------------------------

    def _exists(self, name: str) -> bool:
        return has_data(self.spark, self.path(name))

    def committed(self, name: str) -> DataFrame | None:
        """Rows of an append-only state table written by committed micro-batches."""
        if not self._exists(name) or not self._exists("commits"):
            return None
        return self._of_epochs(name, self.committed_epochs())

    def committed_epochs(self) -> set[int]:
        if not self._exists("commits"):
            return set()
        return {r[0] for r in self._state("commits").select("epoch").collect()}

    def _state(self, name: str) -> DataFrame:
        """A state table with all its micro-batches; its files are asked for their columns only once."""
        if name not in self._schemas:
            self._schemas[name] = self.spark.read.parquet(self.path(name)).schema
        return self.spark.read.schema(self._schemas[name]).parquet(self.path(name))

    def _of_epochs(self, name: str, epochs: set[int]) -> DataFrame:
        """The rows of some micro-batches, each of which has a folder of its own."""
        return self._state(name).where(F.col("epoch").isin(sorted(epochs)))

    def sector_log(self) -> DataFrame | None:
        rows = self.committed("sector_log")
        return None if rows is None else H.cap_log(H.number_log(rows.drop("epoch"), H.sector_log_order()), self.max_rows)

    def momentum_log(self) -> DataFrame | None:
        rows = self.committed("momentum_log")
        return None if rows is None else H.cap_log(H.number_log(rows.drop("epoch"), H.momentum_log_order()), self.max_rows)

    def run_summaries(self) -> DataFrame | None:
        return self.committed("run_summaries")

    def momentum(self) -> DataFrame | None:
        if not self._exists("momentum"):
            return None
        return self.spark.read.parquet(self.path("momentum"))

    # -- streams -------------------------------------------------------------------

    def run_index_stream(self, index_dir: str, checkpoint: str) -> None:
        """Copy newly landed index lines into the stored index table, exactly once."""
        stream = self.spark.readStream.schema(INDEX_ROWS_SCHEMA).parquet(index_dir)
        query = (
            stream.writeStream.format("parquet")
            .option("path", self.path("index_lines"))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def run_stock_stream(self, stock_dir: str, checkpoint: str) -> None:
        """Process every newly landed stock file, then stop."""
        stream = self.spark.readStream.schema(QUOTE_ROWS_SCHEMA).parquet(stock_dir)
        query = (
            stream.writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    # -- one micro-batch -----------------------------------------------------------

    def new_files(self, sums: DataFrame) -> DataFrame:
        """Complete, trading-day, never-processed stock files of this batch, numbered on in landing order."""
        files = sums.where(~is_partial("file_name")).groupBy("file_name").agg(F.min("landed_at").alias("landed_at"))
        files = day_kind(name_date("file_name"), self.holidays, files).where(F.col("day_kind") == "trading")
        done, last = self.committed("processed"), 0
        if done is not None:
            files = files.join(done.select("file_name"), "file_name", "left_anti")
            last = done.agg(F.max("batch_id")).first()[0] or 0
        place = F.row_number().over(Window.orderBy("landed_at", "file_name"))
        return files.select("file_name", "landed_at", (place + last).cast("long").alias("batch_id"), name_date("file_name").alias("trade_date"))

    def process_batch(self, lines: DataFrame, epoch: int) -> None:
        if epoch in self.committed_epochs():
            return
        sums = write_epoch(line_sums(lines, self.sectors), self.path("line_sums"), epoch)
        todo = write_epoch(self.new_files(sums), self.path("processed"), epoch)
        files = todo.count()
        if files:
            new = sums.join(F.broadcast(todo.select("file_name")), "file_name", "left_semi")
            at_once(lambda: self._run_summaries(new, todo, epoch), lambda: self._run_momentum(new, todo, epoch))
        write_epoch(self.spark.range(1, numPartitions=1).select(F.lit(files).cast("long").alias("files")), self.path("commits"), epoch)

    def _run_summaries(self, sums: DataFrame, todo: DataFrame, epoch: int) -> None:
        summaries = write_epoch(self._summaries(sums, todo), self.path("run_summaries"), epoch)
        at_once(
            lambda: overwrite_dates(summaries.select(*SUMMARY_COLUMNS), self.path("sector_summary")),
            lambda: self._append_log("sector_log", self.sector_log, summaries, H.sector_log_order(), epoch),
        )

    def _run_momentum(self, sums: DataFrame, todo: DataFrame, epoch: int) -> None:
        self._update_turnover(sums, todo, epoch)
        state = self.turnover_state(include_epoch=epoch)

        def log_reported() -> None:
            reported = write_epoch(self._reported_momentum(state, todo), self.path("run_momentum"), epoch)
            self._append_log("momentum_log", self.momentum_log, reported, H.momentum_log_order(), epoch)

        at_once(lambda: self._update_momentum(state, epoch), log_reported)

    def _summaries(self, sums: DataFrame, todo: DataFrame) -> DataFrame:
        """Each new file's sector summary, with index lines landed no later than the file."""
        index = self.spark.read.schema(INDEX_ROWS_SCHEMA).parquet(self.path("index_lines")) if self._exists(
            "index_lines"
        ) else self.spark.createDataFrame([], INDEX_ROWS_SCHEMA)
        typed = scan_index(index, keep_landing=True)
        landed = todo.select(F.col("trade_date").alias("_d"), F.col("landed_at").alias("_stock_landed"))
        visible = typed.join(F.broadcast(landed), typed["trade_date"] == landed["_d"]).where(
            F.col("landed_at") <= F.col("_stock_landed")
        ).drop("_d", "_stock_landed", "landed_at")
        summary = S.summary_of_bands(S.breadth_of_sums(sums), visible)
        return summary.join(F.broadcast(todo.select("trade_date", "batch_id")), "trade_date")

    def _update_turnover(self, sums: DataFrame, todo: DataFrame, epoch: int) -> None:
        """Append each new file's turnover sums per in-file date and sector to the state table."""
        has_turnover = (
            self.manifest.where(F.col("feed") == "stock")
            .groupBy("file_name")
            .agg(F.bool_or(F.col("header").contains(M.TURNOVER_MARK)).alias("has_turnover"))
        )
        turnover = M.file_turnover(sums).join(F.broadcast(todo.select("file_name", "trade_date")), "file_name")
        turnover = turnover.join(has_turnover, "file_name", "left").fillna(True, ["has_turnover"])
        write_epoch(turnover, self.path("file_turnover"), epoch)

    def turnover_state(self, include_epoch: int | None = None) -> DataFrame:
        return self._of_epochs("file_turnover", self.committed_epochs() | ({include_epoch} - {None}))

    def _update_momentum(self, state: DataFrame, epoch: int) -> None:
        """Recompute momentum from the stored state and overwrite every date whose values changed.

        A late file can take over a date from a later stale copy, which changes
        the windows after either.  Values are compared with those of the last
        committed run, which are in one place, unlike the table by date.
        """
        snaps = state.select("file_name", F.col("trade_date").alias("name_date"), "has_turnover").distinct()
        snaps = snaps.withColumn("day_no", F.dense_rank().over(Window.orderBy("name_date")).cast("long"))
        numbered = state.where("has_turnover").select("file_name", "quote_date", "sector", "turnover").join(
            snaps.select("file_name", "day_no"), "file_name"
        )
        current = M.rolling_turnover(M.earliest_snapshot(numbered)).select(*M.MOMENTUM_COLUMNS)
        before = self.committed("momentum_runs")
        last = None if before is None else before.agg(F.max("epoch")).first()[0]
        momentum = write_epoch(current, self.path("momentum_runs"), epoch)
        changed = momentum
        if last is not None:
            known = self._of_epochs("momentum_runs", {last}).select(*M.MOMENTUM_COLUMNS)
            changed = momentum.join(momentum.exceptAll(known).select("trade_date").distinct(), "trade_date", "left_semi")
        overwrite_dates(changed, self.path("momentum"))

    def _reported_momentum(self, state: DataFrame, todo: DataFrame) -> DataFrame:
        """What a daily run would have reported right after each new file."""
        done = self.committed("processed")
        files = todo.select("file_name", "trade_date", "batch_id")
        every = files if done is None else files.unionByName(done.select(*files.columns))
        seen = M.seen_in_order(every).join(F.broadcast(files.select(F.col("batch_id").alias("as_of"))), "as_of", "left_semi")
        sums = state.where("has_turnover").select("file_name", "quote_date", "sector", "turnover")
        reported = M.reported_momentum(sums.join(seen, "file_name"))
        return reported.select(F.col("as_of").alias("batch_id"), *M.MOMENTUM_COLUMNS)

    def _append_log(self, name: str, held: Callable[[], DataFrame | None], batches: DataFrame, order: list[Column], epoch: int) -> None:
        """Store the rows that the log takes of this micro-batch's batches: all, unless a key came before."""
        keys = ["batch_id", *H.LOG_KEYS]
        before, every = self.committed(name), batches.select(*keys)
        every = every if before is None else every.unionByName(before.select(*keys))
        taken = H.admitted_rows(batches, order, max_rows=self.max_rows, log=held()) if H.has_repeated_keys(every) else batches
        write_epoch(taken, self.path(name), epoch)
