"""Stock and signal jobs against their plain-SQL statements, and their laws on rows invented for the tests."""

from datetime import date, datetime, timedelta

import pytest
from table_checks import assert_same_rows, data_dir

from sectorpulse.operators import signals as G
from sectorpulse.operators import stocks as K
from sectorpulse.plans import stock_sql, stocks
from sectorpulse.sources.tables import QUOTE_ROWS_SCHEMA, SECTOR_MASTER_SCHEMA

CASES = [
    ("stock_history", stock_sql.STOCK_HISTORY),
    ("stock_momentum", stock_sql.STOCK_MOMENTUM),
    ("stock_sector_fit", stock_sql.STOCK_SECTOR_FIT),
    ("momentum_signal_backtest", stock_sql.MOMENTUM_SIGNAL_BACKTEST),
    ("inflow_spells", stock_sql.INFLOW_SPELLS),
]
FIRST = date(2025, 1, 1)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, sql):
    root = data_dir(folder)
    assert_same_rows(getattr(stocks, name)(spark, root), root, sql)


@pytest.mark.parametrize("name", ["stock_momentum", "stock_sector_fit", "inflow_spells"])
def test_only_needed_cells_are_read_and_sent(spark, name):
    plan = getattr(stocks, name)(spark, data_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "change_pct" in plan or "turnover" in plan
    assert "market_cap" not in plan


def test_tasks_grow_with_the_lines(spark, sectors, monkeypatch):
    monkeypatch.setattr(K, "LINES_A_TASK", 2)
    rows = spark.createDataFrame([_line("20250106", str(c), "20250106") for c in range(100)], QUOTE_ROWS_SCHEMA)
    assert K.stock_history(rows, sectors).rdd.getNumPartitions() == 51


def _line(day, code, quote_date, sector="銀行", price="10", part=""):
    return (f"eq-prices_{day}.csv{part}", datetime(2025, 1, 9), code, "x", quote_date, sector, price, "-", None, "1,200", "5")


@pytest.fixture(scope="module")
def sectors(spark):
    return spark.createDataFrame([(1, "銀行", "銀行業"), (2, "化学", "化学")], SECTOR_MASTER_SCHEMA)


def test_history_keeps_the_earliest_file_and_sets_undated_lines_aside(spark, sectors):
    rows = spark.createDataFrame(
        [
            _line("20250107", "1", "2025/01/06", price="99"),  # a stale copy under a later name
            _line("20250106", "1", "20250106"),
            _line("20250106", "1", "20250106"),
            _line("20250106", "2", "0"),
            _line("20250106", "3", "20250106", sector=None, price="-"),
            _line("20250106", "4", "20250106", sector="株価指数"),
            _line("20250103", "1", "20250106", price="7", part=".part"),
        ],
        QUOTE_ROWS_SCHEMA,
    )
    got = {r.code: r for r in K.stock_history(rows, sectors).collect()}
    assert set(got) == {"1", "3"}
    assert (got["1"].price, got["1"].sector, got["1"].turnover, got["1"].price_change) == (10.0, "銀行業", 1200.0, None)
    assert (got["3"].price, got["3"].sector) == (None, None)
    assert [r.code for r in K.undated_lines(rows).collect()] == ["2"]


def _series(values, *names):
    return [(FIRST + timedelta(days=i), *names, float(v)) for i, v in enumerate(values) if v is not None]


def test_fit_needs_twenty_common_dates_and_a_varying_series(spark, sectors):
    wave = [(i * 7) % 5 - 2 for i in range(20)]
    returns = spark.createDataFrame(
        _series(wave, "化学") + _series([-v for v in wave], "銀行業"), "trade_date date, sector string, return_pct double"
    )
    rows = _series([3 * v for v in wave], "follows", "銀行業") + _series(wave[:19], "short", None) + _series([1] * 20, "flat", "?")
    history = spark.createDataFrame(rows, "trade_date date, code string, sector string, change_pct double")
    got = {r.code: r for r in K.stock_sector_fit(history, returns, sectors).collect()}
    fit = got["follows"]
    assert (fit.sector, fit.best_sector, fit.dates) == ("銀行業", "化学", 20)
    assert (fit.own_correlation, fit.best_correlation) == pytest.approx((-1.0, 1.0))
    assert tuple(got["short"])[1:] == tuple(got["flat"])[1:] == (None,) * 5


def test_forward_returns_start_after_the_signal_and_compound(spark, sectors):
    momentum = spark.createDataFrame([(FIRST, "化学", 2.0), (FIRST, "銀行業", None), (FIRST, "?", 9.0)],
                                     "trade_date date, sector string, ratio_5_20 double")
    returns = spark.createDataFrame(_series([50, 10, None, 10, -10], "化学"), "trade_date date, sector string, return_pct double")
    got = {(r.board, r.horizon): r for r in G.signal_backtest(momentum, returns, sectors).collect()}
    assert len(got) == 12
    for board in G.BOARDS:
        assert (got[board, 3].picks, got[board, 3].hit_rate) == (1, 1.0)
        assert got[board, 3].mean_return == pytest.approx(100 * (1.1 * 1.1 * 0.9 - 1))
        assert tuple(got[board, 5])[2:] == (0, None, None)


def test_a_calendar_gap_breaks_no_spell_but_a_missed_date_does(spark, sectors):
    days = [FIRST, FIRST + timedelta(days=5), FIRST + timedelta(days=6), FIRST + timedelta(days=7)]
    rows = [(d, "化学", r) for d, r in zip(days, [1.0, 3.0, None, 2.0])] + [(days[2], "銀行業", 1.0)]
    momentum = spark.createDataFrame(rows, "trade_date date, sector string, ratio_5_20 double")
    returns = spark.createDataFrame(_series([10, 10], "化学"), "trade_date date, sector string, return_pct double")
    stock = spark.createDataFrame(
        [(days[0], "化学", "b", 5.0, 1.0), (days[0], "化学", "a", 5.0, 1.0), (days[1], "化学", "c", 1.0, 1.0)],
        "trade_date date, sector string, code string, turnover double, ma_20 double",
    )
    got = {(r.sector, r.start_date): r for r in G.inflow_spells(G.board_days(momentum, sectors), returns, stock).collect()}
    assert set(got) == {("化学", days[0]), ("銀行業", days[2]), ("化学", days[3])}
    long = got["化学", days[0]]
    assert (long.days, long.peak_ratio, long.running, long.drivers) == (2, 3.0, False, ["a", "b"])
    assert long.return_pct == pytest.approx(21.0)
    last = got["化学", days[3]]
    assert (last.running, last.return_pct, last.drivers) == (True, None, [])
