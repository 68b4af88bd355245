"""Quarantine of invalid stock lines, kept current as files land.

A streaming ``foreachBatch`` job: each micro-batch checks the lines of
stock files it has not checked before (a file name is checked once) and
appends the failing lines, with their reasons, tagged by micro-batch.
Readers see only committed micro-batches, so a restart after a failure
neither drops nor repeats a quarantined line.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.cells import is_partial
from ..operators.dims import bounded_broadcast
from ..operators.quality import quarantine_lines
from ..sources.store import has_data, write_epoch
from ..sources.tables import QUOTE_ROWS_SCHEMA


class QuarantineStream:
    def __init__(self, spark: SparkSession, out_dir: str, sectors: DataFrame):
        self.spark = spark
        self.out = out_dir
        self.sectors = sectors

    def path(self, name: str) -> str:
        return os.path.join(self.out, name)

    def _has(self, name: str) -> bool:
        return has_data(self.spark, self.path(name))

    def _committed(self, name: str) -> DataFrame | None:
        if not (self._has(name) and self._has("commits")):
            return None
        epochs = self.spark.read.parquet(self.path("commits")).select("epoch").distinct()
        return self.spark.read.parquet(self.path(name)).join(epochs, "epoch", "left_semi")

    def quarantined(self) -> DataFrame:
        rows = self._committed("lines")
        if rows is None:
            return self.spark.createDataFrame([], "file_name string, code string, reason string")
        return rows.select("file_name", "code", "reason")

    def process_batch(self, lines: DataFrame, epoch: int) -> None:
        commits = self._committed("commits")
        if commits is not None and commits.where(F.col("epoch") == epoch).limit(1).count() > 0:
            return
        files = lines.where(~is_partial("file_name")).select("file_name").distinct()
        seen = self._committed("checked")
        if seen is not None:
            files = files.join(seen.select("file_name"), "file_name", "left_anti")
        files = files.cache()
        fresh = lines.join(bounded_broadcast(files), "file_name", "left_semi")
        write_epoch(quarantine_lines(fresh, self.sectors), self.path("lines"), epoch)
        write_epoch(files, self.path("checked"), epoch)
        files.unpersist()
        write_epoch(self.spark.createDataFrame([(True,)], "done boolean"), self.path("commits"), epoch)

    def run(self, stock_dir: str, checkpoint: str) -> None:
        stream = self.spark.readStream.schema(QUOTE_ROWS_SCHEMA).parquet(stock_dir)
        query = (
            stream.writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
