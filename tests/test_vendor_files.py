"""Vendor files of every layout and encoding; all lines are made up for the test."""

import pytest

from sectorpulse.sources import vendor

USUAL = "コード,銘柄名,業種,日付,株価,前日比,前日比（％）,売買代金（千円）,時価総額（百万円）"
FILES = {
    "eq-prices_20240104.csv": ("cp932", f"{USUAL}\n1,髙①㈱,銀行,20240104,10,1,0.1,\"1,200\",5\n1,髙①㈱,銀行,20240104,10,1,0.1,\"1,200\",5\n"),
    "eq-prices_20240105.csv": ("utf-8-sig", "時価総額（百万円）,売買代金(千円),コード,銘柄名,業種,日付,株価,前日比,前日比（％）\r\n5,7,2, A \"\"b\"\",化学 ,2024/1/5,-,,―\r\n"),
    "eq-prices_20240106.csv": ("utf-8", "業種,コード,銘柄名\n,3,\"x, \"\"y\"\" 𠮷\"\n"),
    "eq-prices_20240107.csv": ("cp932", f"{USUAL}\n"),
    "eq-prices_20240108.csv.part": ("cp932", f"{USUAL}\n9,,,,,,,,\n"),
    "sector-index_20240104.csv": ("cp932", "指数名,現在値,前日比（％）\n銀行業,1,0.5\n銀行業,2,0.7\n化学,3,-\n"),
    "sector-index_20240105.csv": ("cp932", "前日比（％）,日付,指数名\n1.5,20240105,化学\n"),
}


@pytest.fixture
def folder(spark, tmp_path):
    for name, (encoding, text) in FILES.items():
        (tmp_path / name).write_bytes(text.encode(encoding))
    return str(tmp_path)


def test_stock_files_are_read_by_column_name(spark, folder):
    columns = ["code", "name", "sector", "quote_date", "price", "price_change", "change_pct", "turnover", "market_cap"]
    rows = vendor.read_stock_files(spark, folder).select("file_name", *columns).collect()
    first = ("eq-prices_20240104.csv", "1", "髙①㈱", "銀行", "20240104", "10", "1", "0.1", "1,200", "5")
    assert sorted(map(tuple, rows)) == [
        first, first,
        ("eq-prices_20240105.csv", "2", ' A ""b""', "化学 ", "2024/1/5", "-", None, "―", "7", "5"),
        ("eq-prices_20240106.csv", "3", 'x, "y" 𠮷', None, None, None, None, None, None, None),
    ]


def test_index_lines_keep_their_order(spark, folder):
    rows = vendor.read_index_files(spark, folder).select("file_name", "line_no", "index_name", "index_date", "change_pct").collect()
    assert sorted(map(tuple, rows)) == [
        ("sector-index_20240104.csv", 1, "銀行業", None, "0.5"),
        ("sector-index_20240104.csv", 2, "銀行業", None, "0.7"),
        ("sector-index_20240104.csv", 3, "化学", None, "-"),
        ("sector-index_20240105.csv", 1, "化学", "20240105", "1.5"),
    ]


@pytest.mark.parametrize("read", [vendor.read_stock_files, vendor.read_index_files])
def test_whole_files_are_read_for_their_layout_only_once(spark, folder, read):
    plan = read(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "csv" in plan.lower() and "binaryFile" not in plan
