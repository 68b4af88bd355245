"""Hand-worked cases for the feed checks, the matrices and the stored logs.

All rows here are invented for the tests.
"""

from datetime import date, datetime, timedelta

import pytest

from sectorpulse.operators import calendar as C
from sectorpulse.operators import matrix as X
from sectorpulse.operators import quality as Q
from sectorpulse.plans import history
from sectorpulse.sources.tables import LANDED_FILES_SCHEMA, QUOTE_ROWS_SCHEMA, SECTOR_MASTER_SCHEMA

NOON = datetime(2025, 12, 25, 12, 0)


@pytest.fixture(scope="module")
def sectors(spark):
    return spark.createDataFrame([(2, "銀行", "銀行業"), (1, "化学", "化学")], SECTOR_MASTER_SCHEMA)


def _manifest(spark, *files):
    return spark.createDataFrame([(name, feed, landed, "cp932", "h") for name, feed, landed in files], LANDED_FILES_SCHEMA)


def test_missing_days_end_with_a_partial_download(spark):
    files = _manifest(
        spark,
        ("eq-prices_20251224.csv", "stock", NOON),
        ("sector-index_20251224.csv", "index", NOON),
        ("sector-index_20251225.csv", "index", NOON),
        ("eq-prices_20251226.csv.part", "stock", NOON),
    )
    missing = {(r.day.day, r.feed) for r in C.missing_snapshot_days(files, n=3).collect()}
    assert missing == {(25, "stock"), (26, "stock"), (26, "index")}


def test_retention_keeps_the_delivery_on_the_cutoff_and_all_columns(spark):
    ages = {"a": 0, "b": 30, "c": 31}
    files = _manifest(spark, *((f"{k}.csv", "stock", NOON - timedelta(days=v)) for k, v in ages.items()))
    flagged = C.retention_sweep(files)
    assert {r.file_name: r.expired for r in flagged.collect()} == {"a.csv": False, "b.csv": False, "c.csv": True}
    assert set(files.columns) < set(flagged.columns)


def test_quality_profile_counts_each_cell_once(spark):
    cells = ["12", "1,200", "-", None, "x"]
    rows = [("eq-prices_20251225.csv", NOON, "1", "n", "20251225", "銀行", "1", "1", "1", t, "5") for t in cells]
    profile = Q.feed_quality_profile(spark.createDataFrame(rows, QUOTE_ROWS_SCHEMA)).collect()
    assert len(profile) == len({r.column_name for r in profile}) == len(Q.NUMERIC_COLUMNS)
    turnover = next(r for r in profile if r.column_name == "turnover")
    assert (turnover.numbers, turnover.commas, turnover.dashes, turnover.nulls, turnover.junk) == (1, 1, 1, 1, 1)


def test_ranking_matrix_fills_the_grid(spark, sectors):
    first, second = date(2025, 12, 24), date(2025, 12, 25)
    rows = [(first, "化学", "all", 1.0), (first, "銀行業", "all", 2.0), (second, "化学", "all", float("nan")), (second, "謎", "all", 9.0), (second, "化学", "mid", 5.0)]
    log = spark.createDataFrame(rows, "trade_date date, sector string, cap_band string, return_pct double")
    cells = {(r.metric, r.sector, r.trade_date.day): r.value for r in X.sector_ranking_matrix(log, sectors).collect()}
    assert cells == {
        ("return", "化学", 24): 1.0, ("return", "銀行業", 24): 2.0, ("return", "化学", 25): None, ("return", "銀行業", 25): None,
        ("rank", "化学", 24): 2.0, ("rank", "銀行業", 24): 1.0, ("rank", "化学", 25): None, ("rank", "銀行業", 25): None,
    }
    assert {(r.sector, r.position) for r in X.rank_history(log, sectors).collect()} == {("化学", 1), ("銀行業", 2)}


def test_published_matrix_covers_the_newest_logged_dates(spark, odd_root):
    matrix = history.sector_ranking_matrix(spark, odd_root)
    log = history.sector_log_build(spark, odd_root)
    logged = sorted({r.trade_date for r in log.select("trade_date").distinct().collect()})[-X.KEEP_DATES :]
    assert sorted({r.trade_date for r in matrix.select("trade_date").distinct().collect()}) == logged


def test_partial_downloads_name_their_complete_file(spark):
    # Invented deliveries: one completed, one not, one completed by a file without lines.
    names = ["a.csv", "a.csv.part", "a.csv.part", "b.csv.part", "c.csv", "c.csv.part", "d.csv"]
    landed = spark.createDataFrame([(n,) for n in names], "file_name string")
    lines = spark.createDataFrame([(n,) for n in ["a.csv"] * 3 + ["a.csv.part", "b.csv.part", "b.csv.part", "d.csv"]], "file_name string")
    got = sorted(tuple(r) for r in Q.partial_download_report(landed, lines).collect())
    assert got == [("a.csv.part", "a.csv", 1, 3), ("b.csv.part", None, 2, None), ("c.csv.part", "c.csv", 0, 0)]
