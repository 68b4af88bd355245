"""Reading files of the shared working folder inside tasks, and result columns beside input columns."""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
import pyarrow.fs as fs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows of a few numbers that fit in every executor's memory many times over.
BROADCAST_ROWS = 1_000_000
#: Text that Spark hands to a Python worker at a time.
BATCH_BYTES = 4 << 20


def bound_batches(spark: SparkSession) -> None:
    """From now on, long texts reach Python a few at a time, so that a worker's memory doesn't depend on their length.

    A single longer text still makes a batch of its own.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


@lru_cache(maxsize=16)
def filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """The filesystem of a path or URI, and the path on it."""
    return fs.FileSystem.from_uri(uri)


def parquet_parts(uri: str) -> list[str]:
    """The data files of a Parquet table that Spark has written, in order of name."""
    files, path = filesystem(uri)
    found = files.get_file_info(fs.FileSelector(path, recursive=True))
    return sorted(x.path for x in found if x.is_file and x.base_name.startswith("part-"))


def read_part(uri: str, part: str) -> pa.Table:
    """A data file's rows, read in a way that doesn't load pandas into every worker."""
    with filesystem(uri)[0].open_input_file(part) as source:
        return pq.ParquetFile(source).read()


def names_of(schema: str) -> list[str]:
    """The column names of a schema written as text."""
    return [x.split()[0] for x in schema.split(", ")]


def without(df: DataFrame, *names: str) -> DataFrame:
    """``df`` without the columns that an operator's results are about to replace."""
    taken = {x.lower() for x in names}
    return df.select(*(df[f"`{c}`"] for c in df.columns if c.lower() not in taken))


def small_side(df: DataFrame) -> DataFrame:
    """A written table of a few narrow columns, marked for broadcast if it has no more than BROADCAST_ROWS rows.

    A larger one is left to a shuffle join.
    """
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df
