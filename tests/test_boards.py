"""Boards, matrices, pairing and the digest by hand, on rows made up for the test unless a table is named."""

from datetime import date, datetime

import pytest

from sectorpulse.operators import calendar as C
from sectorpulse.operators import history as H
from sectorpulse.operators import leaderboard as L
from sectorpulse.operators import matrix as X
from sectorpulse.plans import core, history

D1, D2, D3 = date(2024, 1, 4), date(2024, 1, 5), date(2024, 1, 9)
SUMMARY = "position int, trade_date date, sector string, cap_band string, advancers bigint, decliners bigint, return_pct double"
RATIOS = "trade_date date, sector string, ratio_5_20 double, ratio_3_10 double"


@pytest.fixture(scope="module")
def log(spark):
    days = {D1: (3.0, 1.0, None), D2: (1.0, 1.0, -2.0), D3: (2.0, 2.0, -1.0)}
    rows = [(k, day, s, "all", 6, 2, r) for k, (day, returns) in enumerate(days.items()) for s, r in zip("abc", returns)]
    return spark.createDataFrame([*rows, (9, D3, "a", "small", 1, 1, 5.0)], SUMMARY)


@pytest.fixture(scope="module")
def ratios(spark):
    return spark.createDataFrame([(D2, "a", 1.5, 1.0), (D3, "a", 2.0, 1.0), (D3, "b", 0.5, None), (D3, "x", 9.0, 9.0)], RATIOS)


@pytest.fixture(scope="module")
def sectors(spark):
    return spark.createDataFrame([(1, "A", "a"), (2, "b", "b"), (3, "c", "c")], "position int, alias string, sector string")


def test_both_return_boards(log):
    rows = L.return_leaderboard(log, k=2).orderBy("board", "place").collect()
    assert [(r.trade_date, r.board, r.place, r.sector, r.value, r.total, r.advance_ratio, r.streak) for r in rows] == [
        (D3, "return_bottom", 1, "c", -1.0, 8, 0.75, 2), (D3, "return_bottom", 2, "a", 2.0, 8, 0.75, 3),
        (D3, "return_top", 1, "a", 2.0, 8, 0.75, 3), (D3, "return_top", 2, "b", 2.0, 8, 0.75, 3),
    ]


def test_ratio_boards_take_the_sector_logs_date(log, ratios):
    rows = L.momentum_leaderboard(log, ratios, k=1).orderBy("board").collect()
    assert [(r.trade_date, r.board, r.sector, r.value, r.streak) for r in rows] == [(D3, "ratio_bottom", "b", 0.5, 1), (D3, "ratio_top", "x", 9.0, 1)]
    assert L.momentum_leaderboard(log.where("position < 2"), ratios).where("sector <> 'a'").count() == 0


def test_digest(log, ratios):
    tagged = lambda board: board.selectExpr("1L as as_of_batch", "*")
    row = L.render_digest(tagged(L.return_leaderboard(log, 1)), tagged(L.momentum_leaderboard(log, ratios, 1))).first()
    assert row.message.split("\n") == [
        "Sectors on Tuesday, 9 January 2024", "",
        "Strongest returns", "  +2.00%  a: 6 of 8 stocks rose, day 3 in a row", "",
        "Weakest returns", "  -1.00%  c: 6 of 8 stocks rose, day 2 in a row", "",
        "Money coming in (turnover of 5 days against 20)", "  9.00x  x", "",
        "Money going out (turnover of 5 days against 20)", "  0.50x  b",
    ]


def test_refreshed_and_replaced_cells(spark, log, ratios, sectors):
    old = spark.createDataFrame([("return", 1, "a", D1, 7.0), ("return", 1, "a", D3, 7.0), ("rank", 1, "a", D3, 1.0), ("ratio_5_20", 1, "a", D3, 7.0)], "metric string, position int, sector string, trade_date date, value double")
    cells = lambda matrix: {(r.metric, r.sector, r.trade_date): r.value for r in matrix.collect()}
    assert cells(X.refresh_sector_ranking(old, log, sectors, 1)) == {
        ("return", "a", D1): 7.0, ("rank", "a", D3): 1.0, ("ratio_5_20", "a", D3): 7.0,
        ("return", "a", D3): 3.5, ("return", "b", D3): 2.0, ("return", "c", D3): -1.0,
    }
    flow = cells(X.refresh_momentum_flow(old, ratios, sectors, 1))
    assert [flow["ratio_5_20", s, D3] for s in "abc"] == [2.0, None, None] and flow["return", "a", D1] == 7.0
    wide = X.widen(old.where("metric = 'return'")).first()
    assert wide.asDict() == {"metric": "return", "position": 1, "sector": "a", "2024/01/04": 7.0, "2024/01/09": 7.0}


def test_order_inside_a_batch(spark):
    rows = [("b", "mega"), ("a", "all"), ("a", "small"), ("a", "mega"), ("a", "large"), ("a", "mid")]
    batch = spark.createDataFrame([(1, D1, *r) for r in rows], "batch_id bigint, trade_date date, sector string, cap_band string")
    numbered = H.number_log(batch, H.sector_log_order()).orderBy("position").collect()
    assert [(r.sector, r.cap_band) for r in numbered] == [("a", "mid"), ("a", "large"), ("a", "small"), ("a", "mega"), ("b", "mega"), ("a", "all")]


def test_pairing_and_pending_dates(spark):
    names = [("eq-prices_20240104.csv", "stock"), ("sector-index_20240104.csv", "index"), ("eq-prices_20240105.csv", "stock"),
             ("sector-index_20240109.csv", "index"), ("eq-prices_20240109.csv.part", "stock"), ("eq-prices_20240106.csv", "stock")]
    files = spark.createDataFrame([(n, feed, datetime(2024, 1, 9), "", "") for n, feed in names], "file_name string, feed string, landed_at timestamp, encoding string, header string")
    pairs = {r.trade_date: (r.has_stock, r.has_index, r.paired) for r in C.feed_pairing(files).collect()}
    assert pairs == {D1: (True, True, True), D2: (True, False, False), D3: (False, True, False), date(2024, 1, 6): (True, False, False)}
    holidays = spark.createDataFrame([(D2, "x")], "holiday date, label string")
    assert {r.trade_date: r.day_kind for r in C.snapshot_calendar_check(files, holidays).collect()} == {D1: "trading", D2: "holiday", date(2024, 1, 6): "weekend", D3: "trading"}
    dates = lambda *days: spark.createDataFrame([(d,) for d in days], "trade_date date")
    pending = C.pending_dates(dates(D1, D2, D3), dates(D1, D2), dates(D1, D3)).collect()
    assert sorted(map(tuple, pending)) == [(D2, False, True), (D3, True, False)]


def test_momentum_board_is_of_the_sector_logs_newest_date(spark, odd_root):
    land = core.landing(spark, odd_root)
    expected = L.momentum_leaderboard(history.sector_log_of(land)[0], history.momentum_log_of(land)[0])
    got = history.momentum_leaderboard(spark, odd_root)
    assert sorted(got.collect(), key=str) == sorted(expected.collect(), key=str) != []
