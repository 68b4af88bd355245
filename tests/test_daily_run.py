"""The daily run, the backfill and corrections on kept tables.  All lines are made up for the test."""

from datetime import date, datetime

import pytest

from sectorpulse.plans import backfill, daily
from sectorpulse.plans.core import sector_summary_of
from sectorpulse.sources.tables import INDEX_ROWS_SCHEMA, LANDED_FILES_SCHEMA, QUOTE_ROWS_SCHEMA, SECTOR_MASTER_SCHEMA, Landing, run_folder

DAYS = [date(2024, 1, 4), date(2024, 1, 5), date(2024, 1, 9)]
SECTORS = [(1, "鉱業", "鉱業"), (2, "銀行", "銀行業")]
NOON = datetime(2024, 1, 9, 12)


def landing(spark, index_days=DAYS):
    quotes, index, files = [], [], []
    for k, day in enumerate(DAYS):
        name = f"eq-prices_{day:%Y%m%d}.csv"
        files.append((name, "stock", NOON, "utf-8", "売買代金"))
        quotes += [(name, NOON, str(n), "x", f"{day:%Y%m%d}", alias, "1", "1", "2.0", str(100 * (k + n)), "50") for n, alias, _ in SECTORS]
    for day in index_days:
        name = f"sector-index_{day:%Y%m%d}.csv"
        files.append((name, "index", NOON, "utf-8", ""))
        index += [(name, NOON, n, sector, None, "1", f"{3 - n}.5") for n, _, sector in SECTORS]
    frame = spark.createDataFrame
    return Landing(
        frame(quotes, QUOTE_ROWS_SCHEMA), frame(index, INDEX_ROWS_SCHEMA), frame(files, LANDED_FILES_SCHEMA),
        frame(SECTORS, SECTOR_MASTER_SCHEMA), frame([], "holiday date, label string"),
    )


@pytest.fixture
def kept(spark):
    return daily.KeptHistory(spark, run_folder(spark, "kept_test"), landing(spark).sector_master)


def contents(spark, kept):
    return {name: kept.table(name).collect() for name in ("sector_log", "momentum_log", "sector_ranking", "momentum_flow", "return_leaderboard")}


def versions(spark, kept, name):
    return spark.read.parquet(f"{kept.path(name)}/_versions").count()


def test_a_repeated_run_changes_nothing(spark, kept):
    land = landing(spark)
    assert kept.table("sector_log").count() == 0
    assert daily.run_day(land, kept, DAYS[0]) == {"sector_log": (4, 4), "momentum_log": (2, 2)}
    assert daily.run_day(land, kept, DAYS[1]) == {"sector_log": (4, 8), "momentum_log": (2, 4)}
    before, written = contents(spark, kept), versions(spark, kept, "sector_ranking")
    assert daily.run_day(land, kept, DAYS[1]) == {"sector_log": (0, 8), "momentum_log": (0, 4)}
    assert contents(spark, kept) == before and versions(spark, kept, "sector_ranking") == written
    top = kept.table("sector_log").orderBy("position").first()
    assert (top.trade_date, top.batch_id, top.sector, top.cap_band) == (DAYS[1], 2, "鉱業", "small")
    appends = spark.read.parquet(kept.path("sector_log_appends")).orderBy("batch_id").collect()
    assert [(r.trade_date, r.batch_rows, r.added, r.held) for r in appends] == [(DAYS[0], 4, 4, 4), (DAYS[1], 4, 4, 8)]


def test_a_run_stopped_between_its_tables_is_completed(spark, kept, monkeypatch):
    land = landing(spark)
    with monkeypatch.context() as stopped:
        stopped.setattr(kept, "publish", lambda: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            daily.run_day(land, kept, DAYS[0])
    daily.run_day(land, kept, DAYS[0])
    cells = {(r.metric, r.sector): r.value for r in kept.table("sector_ranking").collect()}
    assert cells == {("return", "鉱業"): 2.5, ("return", "銀行業"): 1.5, ("rank", "鉱業"): 1, ("rank", "銀行業"): 2}


def test_late_index_lines_correct_the_log(spark, kept):
    daily.run_day(landing(spark, index_days=[]), kept, DAYS[0])
    daily.run_day(landing(spark), kept, DAYS[1])
    before = kept.table("sector_log").orderBy("position").collect()
    found = kept.correct_returns(sector_summary_of(landing(spark))).orderBy("position").collect()
    assert [r.position for r in found] == [r.position for r in before]
    changed = {(r.trade_date, r.sector, r.cap_band): (r.return_pct, r.return_rank) for r in found if r.corrected}
    assert changed == {(DAYS[0], "鉱業", "all"): (2.5, 1), (DAYS[0], "銀行業", "all"): (1.5, 2), (DAYS[0], "銀行業", "small"): (2.0, 2)}
    written = versions(spark, kept, "sector_log")
    assert kept.correct_returns(sector_summary_of(landing(spark))).where("corrected").count() == 0
    assert versions(spark, kept, "sector_log") == written


def test_backfill_resumes(spark, kept):
    land = landing(spark, index_days=DAYS[1:])
    assert [backfill.resume_backfill(land, kept, run, most) for run, most in ((1, 2), (2, None), (3, None))] == [2, 1, 0]
    assert sorted(map(tuple, kept.table("done").collect())) == [(DAYS[0], 1), (DAYS[1], 1), (DAYS[2], 2)]
    dates = [r.trade_date for r in kept.table("sector_log").orderBy("position").collect()]
    assert dates == [DAYS[2]] * 4 + [DAYS[1]] * 4 + [DAYS[0]] * 4
    assert [r.trade_date for r in kept.table("unpaired").collect()] == [DAYS[0]]
    ratios = {(r.sector, r.trade_date): r.value for r in kept.table("momentum_flow").where("metric = 'ratio_3_10'").collect()}
    assert len(ratios) == 6 and set(ratios.values()) == {1.0}
