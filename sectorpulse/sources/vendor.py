"""The vendor's own CSV files, read by column name whatever their layout and encoding.

Files come in windows-31j or UTF-8, and their columns move, change their names
or are missing.  One pass over the files' bytes finds each one's encoding and
header.  Then every encoding is scanned once: cells are read by place, and the
file's header tells which place holds which column.  So the number of layouts
doesn't matter.

The results have the columns of the landed tables ``quote_rows`` and
``index_rows``, with all cells as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.cells import is_partial
from ..operators.dims import bounded_broadcast
from ..operators.momentum import TURNOVER_MARK
from .store import stored
from .summaries import BOM, CSV_TEXT_OPTIONS, LEGACY_ENCODING, is_utf8

STOCK_HEADERS = {
    "code": "コード",
    "name": "銘柄名",
    "quote_date": "日付",
    "sector": "業種",
    "price": "株価",
    "price_change": "前日比",
    "change_pct": "前日比（％）",
    "market_cap": "時価総額（百万円）",
}
INDEX_HEADERS = {"index_name": "指数名", "index_date": "日付", "level": "現在値", "change_pct": "前日比（％）"}
STOCK_FILES, INDEX_FILES = "eq-prices_*.csv", "sector-index_*.csv"


def file_layouts(spark: SparkSession, folder: str, files: str) -> DataFrame:
    """Per CSV file below ``folder``: path, file_name, landed_at, utf8, and its header's column names."""
    found = spark.read.format("binaryFile").options(recursiveFileLookup="true", pathGlobFilter=files).load(folder)
    first_line = F.substring_index(F.col("content").cast("string"), "\n", 1).cast("binary")
    text = F.when(is_utf8("content"), F.decode(first_line, "UTF-8")).otherwise(F.decode(first_line, LEGACY_ENCODING))
    names = F.transform(F.split(text, ","), lambda name: F.btrim(name, F.lit(f'{BOM}"\r ')))
    return found.select(
        "path", F.element_at(F.split("path", "/"), -1).alias("file_name"), F.col("modificationTime").alias("landed_at"),
        is_utf8("content").alias("utf8"), names.alias("names"),
    )


def _cells(spark: SparkSession, layouts: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Every line of the files, with the cell that each column's place in the header points to.

    ``columns`` gives that place, from 0, or null where a header lacks the column.
    An empty cell is null.  The layouts are stored first: they come from the files' whole
    content, which each of their uses would read again.
    """
    layouts = stored(layouts, "file_layouts")
    width = layouts.agg(F.max(F.size("names"))).first()[0] or 1
    schema = ", ".join(f"c{k} string" for k in range(width))
    places = bounded_broadcast(layouts.select(F.col("file_name").alias("_file"), "landed_at", *(at.cast("int").alias(c) for c, at in columns.items())))
    paths: dict[bool, list[str]] = {True: [], False: []}
    for row in layouts.select("path", "utf8").collect():
        paths[row.utf8].append(row.path)
    lines = spark.createDataFrame([], f"{schema}, _file string, _block bigint, _row bigint")
    for utf8, files in paths.items():
        if files:
            options = {**CSV_TEXT_OPTIONS, "encoding": "UTF-8" if utf8 else LEGACY_ENCODING, "escape": '"', "mode": "PERMISSIVE"}
            scan = spark.read.options(**options).schema(schema).csv(files)
            lines = lines.unionByName(scan.select(
                "*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.file_block_start").alias("_block"), F.monotonically_increasing_id().alias("_row")
            ))
    cells = F.array(*(f"c{k}" for k in range(width)))
    return lines.join(places, "_file").select(
        F.col("_file").alias("file_name"), "landed_at", "_block", "_row", *(F.nullif(F.get(cells, F.col(c)), F.lit("")).alias(c) for c in columns)
    )


def _place(name: str) -> Column:
    """Where a header has a column, from 0; null if it hasn't."""
    return F.nullif(F.array_position("names", name), F.lit(0)) - 1


def read_stock_files(spark: SparkSession, folder: str, files: str = STOCK_FILES) -> DataFrame:
    """All lines of the stock files below ``folder``, repeats included; partial downloads are left out.

    Turnover comes from the first column whose name holds the turnover word.
    """
    turnover = F.array_position(F.transform("names", lambda name: name.contains(TURNOVER_MARK)), True)
    columns = {**{c: _place(name) for c, name in STOCK_HEADERS.items()}, "turnover": F.nullif(turnover, F.lit(0)) - 1}
    layouts = file_layouts(spark, folder, files).where(~is_partial("file_name"))
    return _cells(spark, layouts, columns).drop("_block", "_row")


def read_index_files(spark: SparkSession, folder: str, files: str = INDEX_FILES) -> DataFrame:
    """All lines of the sector-index files below ``folder``, numbered in ``line_no`` as they stand in their file."""
    layouts = file_layouts(spark, folder, files).where(~is_partial("file_name"))
    lines = _cells(spark, layouts, {c: _place(name) for c, name in INDEX_HEADERS.items()})
    in_file = Window.partitionBy("file_name").orderBy("_block", "_row")
    return lines.withColumn("line_no", F.row_number().over(in_file)).drop("_block", "_row")
