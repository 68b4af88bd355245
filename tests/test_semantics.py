"""Hand-worked cases for the rules that are easy to get wrong.

All rows here are invented for the tests.
"""

from datetime import date, datetime

import pytest

from sectorpulse.operators import history as H
from sectorpulse.operators import leaderboard as L
from sectorpulse.operators import momentum as M
from sectorpulse.operators import summary as S
from sectorpulse.sources.feeds import scan_index, scan_quotes
from sectorpulse.sources.tables import INDEX_ROWS_SCHEMA, LANDED_FILES_SCHEMA, QUOTE_ROWS_SCHEMA, SECTOR_MASTER_SCHEMA

DAY = "20251225"
LANDED = datetime(2025, 12, 25, 8, 0)
STOCK_FILE = f"eq-prices_{DAY}.csv"
INDEX_FILE = f"sector-index_{DAY}.csv"


@pytest.fixture(scope="module")
def sectors(spark):
    return spark.createDataFrame(
        [(28, "銀行", "銀行業"), (7, "化学", "化学"), (22, "海運", "海運業")], SECTOR_MASTER_SCHEMA
    )


def _quote(code, sector, cap, change, pct, turnover):
    return (STOCK_FILE, LANDED, code, "x", DAY, sector, "1", change, pct, turnover, cap)


@pytest.fixture(scope="module")
def quote_rows(spark):
    rows = [
        _quote("1", "銀行", "9,999", "10", "2.0", "100"),
        _quote("2", "銀行", "-", "0", "0.0", "-"),
        _quote("3", "銀行", "10000", "-5", "-1.0", "200"),
        _quote("4", "銀行", "30000", "8", "4.0", "300"),
        _quote("5", "化学", "100000", "3", "1.0", "400"),
        _quote("6", "化学", "300000", "-", None, "500"),
        _quote("7", "化学", "1000000", "1", "0.0625", "1,200"),
        _quote("8", "海運", "-", "-2", "-4.0", "50"),
        _quote("9", "株価指数", "-", "100", "0.5", "9999"),
        (STOCK_FILE + ".part", LANDED, "1", "x", DAY, "銀行", "1", "50", "9.0", "100", "5"),
    ]
    return spark.createDataFrame(rows, QUOTE_ROWS_SCHEMA)


@pytest.fixture(scope="module")
def index_rows(spark):
    rows = [
        (INDEX_FILE, LANDED, 1, "銀行業", None, "1", "1.25"),
        (INDEX_FILE, LANDED, 2, "化学", None, "1", "1.25"),
        (INDEX_FILE, LANDED, 3, "銀行業", None, "1", "9.99"),
        (INDEX_FILE, LANDED, 4, "TOPIX", None, "1", "0.4"),
    ]
    return spark.createDataFrame(rows, INDEX_ROWS_SCHEMA)


def test_sector_summary_by_hand(spark, sectors, quote_rows, index_rows):
    summary = S.sector_summary(scan_quotes(quote_rows, sectors), scan_index(index_rows))
    got = {
        (r.sector, r.cap_band): (r.advancers, r.decliners, r.return_pct, r.turnover, r.return_rank)
        for r in summary.collect()
    }
    assert got == {
        ("化学", "large"): (1, 1, 0.25, 900, 1),
        ("化学", "mega"): (1, 0, 0.062, 0, 1),
        ("海運業", "small"): (0, 1, 0.0, 50, 3),
        ("銀行業", "mid"): (1, 1, 2.75, 500, 1),
        ("銀行業", "small"): (1, 1, 2.0, 100, 1),
        ("化学", "all"): (2, 1, 1.25, 900, 1),
        ("海運業", "all"): (0, 1, 0.0, 50, 3),
        ("銀行業", "all"): (2, 2, 1.25, 600, 1),
    }


def test_daily_turnover_strips_commas(spark, sectors, quote_rows):
    manifest = spark.createDataFrame(
        [(STOCK_FILE, "stock", LANDED, "cp932", "コード,業種,日付,前日比,売買代金（千円）")], LANDED_FILES_SCHEMA
    )
    daily = M.daily_turnover(scan_quotes(quote_rows, sectors), manifest)
    got = {r.sector: r.turnover for r in daily.collect()}
    assert got == {"化学": 2100.0, "海運業": 50.0, "銀行業": 600.0}


def test_file_without_turnover_column_keeps_its_number(spark, sectors, quote_rows):
    other = "eq-prices_20251226.csv"
    manifest = spark.createDataFrame(
        [
            (STOCK_FILE, "stock", LANDED, "cp932", "コード,業種,日付,前日比"),
            (other, "stock", LANDED, "cp932", "コード,業種,日付,前日比,売買代金(千円)"),
        ],
        LANDED_FILES_SCHEMA,
    )
    snaps = {r.file_name: (r.day_no, r.has_turnover) for r in M.stock_snapshots(manifest).collect()}
    assert snaps == {STOCK_FILE: (1, False), other: (2, True)}
    assert M.daily_turnover(scan_quotes(quote_rows, sectors), manifest).count() == 0


def _daily(spark):
    rows = []
    for day in range(1, 22):
        d = date(2025, 1, 1).toordinal() + day
        rows.append((date.fromordinal(d), "A", day, 100.0 * day))
        rows.append((date.fromordinal(d), "C", day, 0.0))
    rows.append((date.fromordinal(date(2025, 1, 1).toordinal() + 1), "B", 1, 1000.0))
    rows.append((date.fromordinal(date(2025, 1, 1).toordinal() + 21), "B", 21, 100.0))
    return spark.createDataFrame(rows, "trade_date date, sector string, day_no long, turnover double")


def test_moving_means_count_only_the_sector_rows_in_the_lookback(spark):
    out = M.rolling_turnover(_daily(spark)).collect()
    got = {(r.sector, r.day_no): (r.ma_3, r.ma_5, r.ma_10, r.ma_20, r.ratio_5_20, r.ratio_3_10) for r in out}
    assert got[("A", 1)] == (100, 100, 100, 100, 1.0, 1.0)
    assert got[("A", 4)] == (300, 250, 250, 250, 1.0, 1.2)
    assert got[("A", 20)] == (1900, 1800, 1550, 1050, 1.714, 1.226)
    assert got[("A", 21)] == (2000, 1900, 1650, 1150, 1.652, 1.212)
    assert got[("B", 21)] == (100, 100, 100, 100, 1.0, 1.0)
    assert got[("C", 21)] == (0, 0, 0, 0, None, None)


def test_rounding_is_half_to_even_like_numpy(spark):
    from sectorpulse.functions.cells import round_half_even

    df = spark.createDataFrame([(0.0625,), (-0.0004,), (0.0015,), (2.5e-3,)], "x double")
    got = [r[0] for r in df.select(round_half_even("x")).collect()]
    assert got == [0.062, 0.0, 0.002, 0.002]
    assert str(got[1]) == "0.0"


@pytest.mark.parametrize(
    "values,top,bottom",
    [
        ([1, 2, 3, 4, 5, 6, 7], 5, 0),
        ([9, 8, 7, 6, 5, 4, 3], 0, 5),
        ([2, 2, 2, 2, 2, 2, 2], 7, 7),
        ([1, None, 3], 1, 1),
        ([1, 2, None], 0, 0),
    ],
)
def test_streaks(spark, values, top, bottom):
    rows = [("s", date(2025, 1, i + 1), None if v is None else float(v)) for i, v in enumerate(values)]
    series = spark.createDataFrame(rows, "sector string, trade_date date, value double")
    r = L.streaks(series, "value").first()
    assert (r.top_streak, r.bottom_streak) == (top, bottom)


def test_top_five_ties_by_sector_name(spark):
    rows = [(date(2025, 1, 1), s, float(v)) for s, v in zip("abcdefgh", [1, 2, 2, 2, 1, 1, 1, 1])]
    df = spark.createDataFrame(rows, "trade_date date, sector string, value double")
    top = L.boards(df, "value", ("top", "bottom")).where("board = 'top'").orderBy("place")
    assert [r.sector for r in top.collect()] == ["b", "c", "d", "a", "e"]


def _log_rows(spark, rows):
    return spark.createDataFrame(
        rows, "batch_id long, trade_date date, sector string, cap_band string"
    )


def test_log_append_first_write_wins_and_cap(spark):
    d1, d2 = date(2025, 1, 1), date(2025, 1, 2)
    order = H.sector_log_order()
    log = H.number_log(_log_rows(spark, [(1, d1, "A", "small")]), order)
    batch = _log_rows(spark, [(2, d1, "A", "mid"), (2, d2, "A", "small"), (2, d2, "A", "all")])
    new_log, added = H.append_batch(log, batch, order)
    got = [(r.trade_date, r.cap_band) for r in new_log.orderBy("position").collect()]
    assert got == [(d2, "small"), (d2, "all"), (d1, "small")]
    replay, added_again = H.append_batch(new_log, batch.withColumn("batch_id", batch.batch_id + 1), order)
    assert added_again.count() == 0
    assert replay.count() == 3
    capped, _ = H.append_batch(log, batch, order, max_rows=1)
    assert [(r.trade_date, r.cap_band) for r in capped.collect()] == [(d2, "small")]


def test_fold_with_repeated_keys_matches_stepwise_appends(spark, tmp_path):
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    d1, d2 = date(2025, 1, 1), date(2025, 1, 2)
    rows = _log_rows(
        spark,
        [(1, d1, "A", "small"), (2, d1, "A", "mid"), (2, d2, "A", "small"), (3, d2, "B", "all"), (3, d1, "A", "all")],
    )
    log, stats = H.fold_batches(rows, H.sector_log_order(), max_rows=2)
    assert [(r.batch_id, r.trade_date, r.sector) for r in log.orderBy("position").collect()] == [
        (3, d2, "B"), (2, d2, "A"),
    ]
    assert [(r.batch_id, r.added, r.held) for r in stats.orderBy("batch_id").collect()] == [
        (1, 1, 1), (2, 1, 2), (3, 1, 2),
    ]
    merged, _ = H.fold_batches(rows, H.sector_log_order(), max_rows=None)
    assert merged.count() == 3
