"""Many appends to a capped log at once equal the appends one by one; all rows are invented."""

import random
from datetime import date, timedelta

import pytest

from sectorpulse.operators import history as H

SCHEMA = "batch_id long, trade_date date, sector string"


def one_by_one(rows, max_rows, log=()):
    """The rows that each append adds, by the rule itself."""
    log, added = list(log), []
    for batch in sorted({r[0] for r in rows}):
        held = {r[1:] for r in log}
        new = sorted((r for r in rows if r[0] == batch and r[1:] not in held), key=lambda r: r[2])
        log, added = (new + log)[:max_rows], added + new
    return log, added


@pytest.mark.parametrize("max_rows", [4, 12, 500])
def test_rows_taken_equal_single_appends(spark, tmp_path, max_rows):
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    dice = random.Random(max_rows)
    days = [date(2025, 1, 1) + timedelta(days=i) for i in range(6)]
    rows = [(b, dice.choice(days), s) for b in range(1, 11) for s in "ABCDEFG" if dice.random() < 0.6]
    earlier, later = [r for r in rows if r[0] <= 5], [r for r in rows if r[0] > 5]
    log, _ = one_by_one(earlier, max_rows)
    _, expected = one_by_one(later, max_rows, log)
    got = H.admitted_rows(
        spark.createDataFrame(later, SCHEMA), H.momentum_log_order(), max_rows=max_rows, log=spark.createDataFrame(log, SCHEMA)
    )
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_jobs_do_not_grow_with_the_batches(spark, tmp_path):
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    days = [date(2025, 1, 1) + timedelta(days=i // 2) for i in range(60)]
    rows = spark.createDataFrame([(b, day, "A") for b, day in enumerate(days)], SCHEMA)
    spark.sparkContext.setJobGroup("appends", "60 appends")
    try:
        log, _ = H.fold_batches(rows, H.momentum_log_order(), max_rows=20)
        assert [r.batch_id for r in log.orderBy("position").collect()] == list(range(58, 18, -2))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("appends")) < 60
