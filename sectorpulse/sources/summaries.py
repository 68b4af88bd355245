"""Daily summary files: one CSV per date and output, with Japanese headers.

Downstream tools read these files by their Japanese headers, so the writer
renames columns at the file boundary only.  UTF-8 files start with a byte
order mark; legacy files are in the windows-31j encoding (the JVM's name
for the vendor's cp932 that keeps characters such as 髙 and ① intact).

Reading back finds each file's encoding with one pass over its bytes, then
scans each encoding once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.cells import format_date, parse_date
from .store import overwrite_dates

# Header names of the summary files, as the original daily job wrote them.
SECTOR_HEADERS = {
    "trade_date": "日付",
    "sector": "業種",
    "cap_band": "時価総額帯",
    "advancers": "上昇銘柄数",
    "decliners": "下落銘柄数",
    "return_pct": "時価総額加重平均騰落率",
    "turnover": "売買代金合計",
    "return_rank": "平均騰落率順位",
}
MOMENTUM_HEADERS = {
    "trade_date": "日付",
    "sector": "業種",
    "turnover": "売買代金（千円）",
    "ma_3": "売買代金3日平均",
    "ma_5": "売買代金5日平均",
    "ma_10": "売買代金10日平均",
    "ma_20": "売買代金20日平均",
    "ratio_5_20": "売買代金5日平均/20日平均比率",
    "ratio_3_10": "売買代金3日平均/10日平均比率",
}
SECTOR_TYPES = {
    "advancers": "bigint", "decliners": "bigint", "return_pct": "double", "turnover": "bigint", "return_rank": "int",
}
MOMENTUM_TYPES = {c: "double" for c in ("turnover", "ma_3", "ma_5", "ma_10", "ma_20", "ratio_5_20", "ratio_3_10")}

HEADERS = {"sector": SECTOR_HEADERS, "momentum": MOMENTUM_HEADERS}
TYPES = {"sector": SECTOR_TYPES, "momentum": MOMENTUM_TYPES}

BOM = "\ufeff"
LEGACY_ENCODING = "windows-31j"
# Cells are written and read exactly: Spark's CSV defaults would trim spaces,
# and a label such as an alias with a trailing space must survive the trip.
CSV_TEXT_OPTIONS = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def file_frame(df: DataFrame, kind: str, bom: bool = True) -> DataFrame:
    """Columns renamed to the file headers, with the date rendered ``YYYY/MM/DD`` first.

    ``trade_date`` itself stays as the partition column (it names the
    folder of each date's file); the rendered copy is the file's date column.
    """
    headers = HEADERS[kind]
    date_header = (BOM if bom else "") + headers["trade_date"]
    cols = [format_date("trade_date", "slash").alias(date_header)]
    cols += [F.col(c).alias(h) for c, h in headers.items() if c != "trade_date"]
    return df.select(*cols, "trade_date")


def write_summary_files(df: DataFrame, path: str, kind: str, encoding: str = "utf-8") -> None:
    """One CSV per date below ``path``; rewriting a date replaces only that date's file.

    Rows are hash-partitioned by date first, so each date's rows land in
    one task and hence in one file.
    """
    legacy = encoding.lower() in ("cp932", LEGACY_ENCODING)
    frame = file_frame(df, kind, bom=not legacy).repartition("trade_date")
    overwrite_dates(frame, path, fmt="csv", encoding=LEGACY_ENCODING if legacy else "UTF-8", **CSV_TEXT_OPTIONS)


def is_utf8(content: str) -> Column:
    """Whether a file's bytes are strictly valid UTF-8.

    Japanese text in windows-31j practically never is, whereas UTF-8 bytes often
    pass for windows-31j; so this decides, with or without a byte order mark.
    """
    return F.is_valid_utf8(F.col(content).cast("string"))


def classify_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Each CSV file under ``pattern`` with ``utf8``, its encoding."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option(
        "pathGlobFilter", "*.csv"
    ).load(pattern)
    return files.select("path", is_utf8("content").alias("utf8"))


def read_summary_files(spark: SparkSession, pattern: str, kind: str) -> DataFrame:
    """Read summary files of either encoding back into typed rows.

    A file of valid UTF-8 is read as such (the reader strips a byte order
    mark); any other file is read as windows-31j.
    """
    headers = HEADERS[kind]
    classes = classify_files(spark, pattern).collect()
    parts = []
    for utf8, encoding in ((True, "UTF-8"), (False, LEGACY_ENCODING)):
        paths = [r["path"] for r in classes if bool(r["utf8"]) == utf8]
        if not paths:
            continue
        raw = spark.read.options(**CSV_TEXT_OPTIONS).option("encoding", encoding).option(
            "recursiveFileLookup", "true"
        ).csv(paths)
        parts.append(raw.select(*[F.col(f"`{h}`").alias(c) for c, h in headers.items()]))
    if not parts:
        raise FileNotFoundError(f"no summary files under {pattern}")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    typed = [parse_date("trade_date").alias("trade_date"), "sector"]
    typed += [F.col(c).cast(TYPES[kind][c]).alias(c) if c in TYPES[kind] else F.col(c) for c in headers if c not in ("trade_date", "sector")]
    return out.select(*typed)


def file_row_counts(spark: SparkSession, path: str) -> DataFrame:
    """Data rows per written file, with the date folder it sits in."""
    raw = spark.read.option("header", "true").option("recursiveFileLookup", "true").csv(path)
    named = raw.select(F.col("_metadata.file_path").alias("file_path"))
    return named.groupBy("file_path").agg(F.count("*").alias("rows")).select(
        F.to_date(F.regexp_extract("file_path", r"trade_date=([0-9-]+)", 1)).alias("trade_date"), "file_path", "rows"
    )
