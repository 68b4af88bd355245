"""A micro-batch that stopped before its commit and runs again adds nothing."""

from datetime import date, datetime

import pytest

from sectorpulse.operators import momentum
from sectorpulse.sources.tables import HOLIDAYS_SCHEMA, LANDED_FILES_SCHEMA, QUOTE_ROWS_SCHEMA, run_folder
from sectorpulse.streaming import daily, quarantine


@pytest.fixture
def lines(spark):
    # Invented lines: one sound, one without a number for a price change.
    rows = [("eq-prices_20240104.csv", datetime(2024, 1, 4), c, "n", "20240104", "鉱業", "1", x, "1", "1", "1") for c, x in (("1", "1"), ("2", "?"))]
    return spark.createDataFrame(rows, QUOTE_ROWS_SCHEMA)


def test_quarantine_batch_runs_twice(spark, lines, monkeypatch):
    sectors = spark.createDataFrame([(1, "鉱業", "鉱業")], "position int, alias string, sector string")
    kept = quarantine.QuarantineStream(spark, run_folder(spark, "retry"), sectors)
    write, done = quarantine.write_epoch, []

    def stop_at_commit(df, path, epoch):
        if path.endswith("commits") and not done:
            done.append(True)
            raise OSError("stopped")
        write(df, path, epoch)

    monkeypatch.setattr(quarantine, "write_epoch", stop_at_commit)
    with pytest.raises(OSError):
        kept.process_batch(lines, 0)
    assert kept.quarantined().count() == 0
    kept.process_batch(lines, 0)
    once = kept.quarantined().collect()
    kept.process_batch(lines, 0)
    kept.process_batch(lines, 1)
    assert [r.code for r in once] == ["2"]
    assert kept.quarantined().count() == 1


def test_checked_lines_do_not_cross_the_network(spark, lines, monkeypatch):
    sectors = spark.createDataFrame([(1, "鉱業", "鉱業")], "position int, alias string, sector string")
    kept, write, plans = quarantine.QuarantineStream(spark, run_folder(spark, "plan"), sectors), quarantine.write_epoch, {}

    def noted(df, path, epoch):
        plans[path.rsplit("/", 1)[-1]] = df._jdf.queryExecution().executedPlan().toString()
        write(df, path, epoch)

    monkeypatch.setattr(quarantine, "write_epoch", noted)
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the lines were many
    try:
        kept.process_batch(lines, 0)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    assert "BroadcastHashJoin" in plans["lines"] and "SortMergeJoin" not in plans["lines"]


def test_daily_batch_reads_its_lines_once(spark, lines, tmp_path, monkeypatch):
    spark.sparkContext.setCheckpointDir(str(tmp_path / "checkpoints"))
    lines.write.parquet(str(tmp_path / "landed_lines"))
    sectors = spark.createDataFrame([(1, "鉱業", "鉱業")], "position int, alias string, sector string")
    manifest = spark.createDataFrame([("eq-prices_20240104.csv", "stock", datetime(2024, 1, 4), "cp932", "売買代金")], LANDED_FILES_SCHEMA)
    run = daily.DailyRun(spark, run_folder(spark, "daily"), sectors, spark.createDataFrame([], HOLIDAYS_SCHEMA), manifest)
    write, readers = daily.write_epoch, []

    def noted(df, path, epoch):
        if any("landed_lines" in file for file in df.inputFiles()):
            readers.append(path.rsplit("/", 1)[-1])
        return write(df, path, epoch)

    monkeypatch.setattr(daily, "write_epoch", noted)
    run.process_batch(spark.read.parquet(str(tmp_path / "landed_lines")), 0)
    assert len(readers) == 1
    total = run.run_summaries().where("cap_band = 'all'").first()
    assert (total.advancers, total.decliners, total.turnover) == (1, 1, 2)
    assert [r.turnover for r in run.momentum().collect()] == [2.0]
    assert run.sector_log().count() == 2 and run.momentum_log().count() == 1


def test_ways_to_write_a_date_or_sector_count_as_one(spark, tmp_path):
    spark.sparkContext.setCheckpointDir(str(tmp_path / "checkpoints"))
    # Invented lines of one sector and day, each written in its own way.
    forms = [("1", "20240104", "鉱業"), ("2", "2024/1/4", "鉱業"), ("3", " 2024-01-04", "資源")]
    rows = [("eq-prices_20240104.csv", datetime(2024, 1, 4), c, "n", day, sector, "1", "1", "1", "5", "1") for c, day, sector in forms]
    sectors = spark.createDataFrame([(1, "資源", "鉱業")], "position int, alias string, sector string")
    run = daily.DailyRun(spark, run_folder(spark, "daily"), sectors, spark.createDataFrame([], HOLIDAYS_SCHEMA), spark.createDataFrame([], LANDED_FILES_SCHEMA))
    run.process_batch(spark.createDataFrame(rows, QUOTE_ROWS_SCHEMA), 0)
    assert [(r.sector, r.turnover) for r in run.momentum().collect()] == [("鉱業", 15.0)]
    assert [(r.cap_band, r.advancers) for r in run.run_summaries().orderBy("cap_band").collect()] == [("all", 3), ("small", 3)]


def test_rows_of_a_run_meet_once_for_its_momentum(spark):
    days = [(1, date(2024, 1, d), "鉱業", d, float(d)) for d in range(1, 5)] + [(2, date(2024, 1, 1), "鉱業", 1, 7.0)]
    seen = spark.createDataFrame(days, "as_of long, quote_date date, sector string, day_no long, turnover double")
    reported = momentum.reported_momentum(seen)
    assert reported._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    found = reported.orderBy("as_of").select("as_of", "trade_date", "turnover", "ma_3", "ma_20").collect()
    assert [tuple(r) for r in found] == [(1, date(2024, 1, 4), 4.0, 3.0, 2.5), (2, date(2024, 1, 1), 7.0, 7.0, 7.0)]
