"""Loading the landed tables and the working area for written outputs.

A *landing root* is a folder holding one Parquet table per name:
``quote_rows``, ``index_rows``, ``landed_files``, ``sector_master`` and
``market_holidays``.  The raw line tables keep every cell as text, exactly
as the vendor files held it; the operators parse them.

Outputs that must be written (logs, summaries, exports) go below the
session's ``spark.checkpoint.dir``, which on a cluster names a shared
folder.  Intermediate results go to a fresh sub-folder per run; published
tables stay at a fixed place, where a new version replaces the one before.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

QUOTE_ROWS_SCHEMA = (
    "file_name string, landed_at timestamp, code string, name string, quote_date string, "
    "sector string, price string, price_change string, change_pct string, turnover string, "
    "market_cap string"
)
INDEX_ROWS_SCHEMA = (
    "file_name string, landed_at timestamp, line_no int, index_name string, index_date string, "
    "level string, change_pct string"
)
LANDED_FILES_SCHEMA = "file_name string, feed string, landed_at timestamp, encoding string, header string"
SECTOR_MASTER_SCHEMA = "position int, alias string, sector string"
HOLIDAYS_SCHEMA = "holiday date, label string"

SCHEMAS = {
    "quote_rows": QUOTE_ROWS_SCHEMA,
    "index_rows": INDEX_ROWS_SCHEMA,
    "landed_files": LANDED_FILES_SCHEMA,
    "sector_master": SECTOR_MASTER_SCHEMA,
    "market_holidays": HOLIDAYS_SCHEMA,
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table with its fixed schema (no inference)."""
    path = os.path.join(root, f"{name}.parquet")
    return spark.read.schema(SCHEMAS[name]).parquet(path)


@dataclass(frozen=True)
class Landing:
    """The landed tables of one landing root, read lazily."""

    quote_rows: DataFrame
    index_rows: DataFrame
    landed_files: DataFrame
    sector_master: DataFrame
    market_holidays: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "Landing":
        return cls(**{name: read_table(spark, root, name) for name in SCHEMAS})


def work_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, as a path or URI that Spark can write to.

    On a cluster ``spark.checkpoint.dir`` must name a shared folder; a
    machine-local temporary folder would be lost with its executor.  Only a
    local-mode session without the setting gets a private temporary folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not configured:
        if not spark.sparkContext.master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="sectorpulse-"))
        configured = spark.sparkContext.getCheckpointDir()
    return configured


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared working area."""
    root = work_root(spark)
    path = os.path.join(root, "runs", f"{job}-{uuid.uuid4().hex[:12]}")
    return path


def kept_folder(spark: SparkSession, job: str, root: str) -> str:
    """The folder in which ``job`` keeps what it publishes for ``root``, the same for every run."""
    return os.path.join(work_root(spark), "kept", f"{job}-{hashlib.sha256(os.path.normpath(root).encode()).hexdigest()[:12]}")
