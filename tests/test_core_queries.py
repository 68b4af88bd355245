"""Core jobs against their plain-SQL statements, on the clean and the odd tables."""

import pytest
from table_checks import assert_same_rows, data_dir

from sectorpulse.plans import core, core_sql

CASES = [
    ("quote_snapshot_scan", core_sql.QUOTE_SNAPSHOT_SCAN),
    ("index_snapshot_scan", core_sql.INDEX_SNAPSHOT_SCAN),
    ("cap_band_breadth", core_sql.CAP_BAND_BREADTH),
    ("sector_breadth_totals", core_sql.SECTOR_BREADTH_TOTALS),
    ("turnover_weighted_return", core_sql.TURNOVER_WEIGHTED_RETURN),
    ("index_return_lookup", core_sql.INDEX_RETURN_LOOKUP),
    ("sector_summary", core_sql.SECTOR_SUMMARY),
    ("advance_ratio_history", core_sql.ADVANCE_RATIO_HISTORY),
    ("mean_band_return", core_sql.MEAN_BAND_RETURN),
    ("turnover_momentum", core_sql.TURNOVER_MOMENTUM),
    ("flagship_top_momentum", core_sql.FLAGSHIP_TOP_MOMENTUM),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, name, sql):
    root = data_dir(folder)
    assert_same_rows(getattr(core, name)(spark, root), root, sql)


def test_daily_turnover_matches_sql(spark, small_root):
    from sectorpulse.operators import momentum as M

    land = core.landing(spark, small_root)
    df = M.daily_turnover(core.quotes_of(land), land.landed_files)
    assert_same_rows(df, small_root, core_sql.DAILY_TURNOVER)
