"""Feed quality, calendar and distribution jobs over a landing root."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..operators import calendar as C
from ..operators import quality as Q
from ..operators import stats as T
from ..sources.store import stored
from ..sources.tables import run_folder
from .core import landing, quotes_of, sector_summary_of


def sector_alias_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Every sector label the stock feed used, what it resolves to, and how often."""
    land = landing(spark, root)
    return Q.sector_alias_resolution(land.quote_rows, land.sector_master)


def repeated_line_report(spark: SparkSession, root: str) -> DataFrame:
    """Stock files that repeat lines, with the number of extra copies."""
    return Q.repeated_line_report(landing(spark, root).quote_rows)


def partial_download_report(spark: SparkSession, root: str) -> DataFrame:
    """Partial downloads and whether the complete file of the same date landed."""
    land = landing(spark, root)
    return Q.partial_download_report(land.landed_files, land.quote_rows)


def redelivery_check(spark: SparkSession, root: str) -> DataFrame:
    """Files delivered more than once under the same name."""
    return Q.redelivery_check(landing(spark, root).landed_files)


def index_file_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per index file: missing known sectors, repeated names, alias-named lines, stale date."""
    land = landing(spark, root)
    return Q.index_file_audit(land.index_rows, land.sector_master)


def quote_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Stock lines failing a validity check, one row per line and reason, written to a table."""
    land = landing(spark, root)
    out = Q.quarantine_lines(land.quote_rows, land.sector_master)
    path = os.path.join(run_folder(spark, "quarantine"), "lines")
    out.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def feed_quality_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per stock file and numeric column: cell counts by parse outcome."""
    return Q.feed_quality_profile(landing(spark, root).quote_rows)


def stale_snapshot_report(spark: SparkSession, root: str) -> DataFrame:
    """Stock files holding an older day's data under a newer name."""
    return Q.stale_snapshot_report(landing(spark, root).quote_rows)


def turnover_column_resolution(spark: SparkSession, root: str) -> DataFrame:
    """Per stock file, the header column supplying turnover, by name."""
    return Q.turnover_column_resolution(landing(spark, root).landed_files)


def sector_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per date: known sectors present and missing, and unknown names seen."""
    land = landing(spark, root)
    return Q.sector_coverage(stored(sector_summary_of(land), "sector_summary"), land.sector_master)


def snapshot_calendar_check(spark: SparkSession, root: str) -> DataFrame:
    """Every landed file classified as trading day, weekend or holiday."""
    land = landing(spark, root)
    return C.snapshot_calendar_check(land.landed_files, land.market_holidays)


def missing_snapshot_days(spark: SparkSession, root: str) -> DataFrame:
    """Days of the last 150 lacking a stock or an index snapshot."""
    return C.missing_snapshot_days(landing(spark, root).landed_files)


def feed_pairing(spark: SparkSession, root: str) -> DataFrame:
    """Stock and index snapshots paired by date, with one-feed dates reported."""
    return C.feed_pairing(landing(spark, root).landed_files)


def retention_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries flagged expired after 30 days; retained rows are written to a new table."""
    flagged = C.retention_sweep(landing(spark, root).landed_files)
    path = os.path.join(run_folder(spark, "retained"), "landed_files")
    flagged.where(~flagged["expired"]).drop("expired").write.mode("errorifexists").parquet(path)
    return flagged.select("file_name", "landed_at", "expired")


def late_file_impact(spark: SparkSession, root: str) -> DataFrame:
    """For each late stock file, the momentum dates its arrival recomputes."""
    return C.late_file_impact(landing(spark, root).landed_files)


def approx_turnover_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of stock turnover per date and sector."""
    return T.approx_turnover_quantiles(quotes_of(landing(spark, root)))


def approx_distinct_issuers(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct securities per month and sector."""
    return T.approx_distinct_issuers(quotes_of(landing(spark, root)))
