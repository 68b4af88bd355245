"""Written tables: append-only logs, date-partitioned summaries, replaced tables.

Without a table format that supports MERGE, every write here is one of
three safe shapes:

* append-only (logs): new rows are appended; readers derive the capped,
  ordered view from what is stored;
* dynamic partition overwrite (per-date outputs): rewriting a date replaces
  that date's partition and nothing else;
* epoch overwrite (streams): a micro-batch writes a partition of its own,
  which a repeated attempt replaces;
* whole-table replace: a new version folder is written, and a row appended to
  a small table names it, so readers never see a half-written table.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.history import MAX_LOG_ROWS, cap_log, number_log
from .tables import run_folder


def has_data(spark: SparkSession, path: str) -> bool:
    """Whether ``path``, on any filesystem Spark knows, is a folder with data files or partitions."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.exists(folder) and any(not x.getPath().getName().startswith((".", "_")) for x in files.listStatus(folder))


def write_epoch(df: DataFrame, path: str, epoch: int) -> DataFrame:
    """Write a micro-batch's rows as the partition ``epoch`` of the table at ``path``, in place of an earlier attempt's.

    Returns the written rows, so that further uses don't compute them again.
    """
    rows = df.drop("epoch")
    rows.write.mode("overwrite").parquet(f"{path}/epoch={epoch}")
    return df.sparkSession.read.schema(rows.schema).parquet(f"{path}/epoch={epoch}")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the working area and read back, so that several uses compute it once."""
    path = f"{run_folder(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def append_rows(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)


def read_capped_log(spark: SparkSession, path: str, order, max_rows: int | None = MAX_LOG_ROWS) -> DataFrame:
    """The published log: stored rows numbered newest batch first, then capped."""
    return cap_log(number_log(spark.read.parquet(path), order), max_rows)


def overwrite_dates(df: DataFrame, path: str, fmt: str = "parquet", **options) -> None:
    """Write ``df`` partitioned by ``trade_date``, replacing only the dates it holds.

    A date's rows meet in one task, so each date gets one file; otherwise
    every task would write a file of its own for every date.
    """
    tasks = df.sparkSession.sparkContext.defaultParallelism
    (
        df.repartition(tasks, "trade_date").write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("trade_date")
        .options(**options)
        .format(fmt)
        .save(path)
    )


def write_version(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a version of the table at ``path`` that readers don't see yet; returns its name."""
    version = f"v-{uuid.uuid4().hex[:12]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(os.path.join(path, version))
    return version


def publish_version(spark: SparkSession, path: str, version: str) -> None:
    """Name a written version in ``path/_versions``, which makes it the table in one step."""
    versions = f"{path}/_versions"
    turn = spark.read.schema("turn long").parquet(versions).count() if has_data(spark, versions) else 0
    spark.range(1, numPartitions=1).select(F.lit(turn).cast("long").alias("turn"), F.lit(version).alias("version")).write.mode("append").parquet(versions)


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the table at ``path`` in one step.  Older versions are left in place for readers that still use them."""
    publish_version(df.sparkSession, path, write_version(df, path, partition_by))


def read_current(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """The newest version of a table; with a ``schema``, one that was never written is empty."""
    if schema and not has_data(spark, f"{path}/_versions"):
        return spark.createDataFrame([], schema)
    newest = spark.read.schema("turn long, version string").parquet(f"{path}/_versions").orderBy(F.desc("turn"), F.desc("version")).first()
    return spark.read.parquet(os.path.join(path, newest.version))
