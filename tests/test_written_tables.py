"""How much the jobs write and send: one file per date, and each stock line sent once.  All rows are made up for the test."""

import glob
import re
from datetime import datetime

from pyspark.sql import functions as F

from sectorpulse.operators import quality, stocks
from sectorpulse.sources.store import overwrite_dates
from sectorpulse.sources.tables import QUOTE_ROWS_SCHEMA


def exchanges(df):
    return [x for x in df._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hashpartitioning" in x]


def quotes(spark, *names):
    rows = [("eq-prices_20240104.csv", datetime(2024, 1, 4), "1", name, "20240104", "鉱業", "1", "1", "1", "1", "1") for name in names]
    return spark.createDataFrame(rows, QUOTE_ROWS_SCHEMA)


def test_each_date_gets_one_file(spark, tmp_path):
    rows = spark.range(0, 400, numPartitions=8).select(F.expr("date_add(date'2024-01-01', cast(id % 5 as int))").alias("trade_date"), "id")
    overwrite_dates(rows, str(tmp_path / "table"))
    assert len(glob.glob(f"{tmp_path}/table/trade_date=*/*.parquet")) == 5
    assert spark.read.parquet(str(tmp_path / "table")).count() == 400


def test_stock_lines_cross_the_network_once(spark):
    sectors = spark.createDataFrame([(1, "鉱業", "鉱業")], "position int, alias string, sector string")
    snapshots = spark.createDataFrame([("eq-prices_20240104.csv", 1, True)], "file_name string, day_no long, has_turnover boolean")
    momentum = stocks.stock_momentum(stocks.stock_history(quotes(spark, "a", "a"), sectors), snapshots)
    assert len([x for x in exchanges(momentum) if re.search(r"\((trade_date|code)#", x)]) == 1
    assert momentum.count() == 1


def test_repeated_lines_are_found_without_sending_them_whole(spark):
    report = quality.repeated_line_report(quotes(spark, "a", "a", None, "-", "", "1:a"))
    assert not any("market_cap" in x for x in exchanges(report))
    assert [tuple(r) for r in report.select("lines", "distinct_lines", "extra").collect()] == [(6, 5, 1)]
