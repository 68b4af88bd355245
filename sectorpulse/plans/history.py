"""Jobs that build the history logs and everything published from them.

The sector log and the momentum log are the daily summaries appended one
date at a time (newest batch first, first write wins per date and sector,
capped at 19,800 rows).  Matrices and leaderboards are read from the logs,
so they show exactly what a daily run would have published.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import history as H
from ..operators import leaderboard as L
from ..operators import matrix as X
from ..operators.summary import TOTAL_BAND, index_return_lookup, summary_input, total_rows
from ..sources.store import append_rows, read_capped_log, read_current, replace_table, stored
from ..sources.tables import Landing, kept_folder, run_folder
from .core import index_of, landing, quotes_of, sector_summary_of, turnover_momentum_of

SECTOR_LOG_COLUMNS = [
    "position", "batch_id", "trade_date", "sector", "cap_band", "advancers", "decliners", "return_pct",
    "turnover", "return_rank",
]
MOMENTUM_LOG_COLUMNS = [
    "position", "batch_id", "trade_date", "sector", "turnover", "ma_3", "ma_5", "ma_10", "ma_20",
    "ratio_5_20", "ratio_3_10",
]


def sector_log_of(land: Landing, max_rows: int | None = H.MAX_LOG_ROWS) -> tuple[DataFrame, DataFrame]:
    """The sector log after appending every date's summary in date order, and per-append stats."""
    rows = H.batches_by_date(stored(sector_summary_of(land), "sector_summary"))
    log, stats = H.fold_batches(rows, H.sector_log_order(), H.LOG_KEYS, max_rows, one_date_per_batch=True)
    return log.select(*SECTOR_LOG_COLUMNS), stats


def momentum_log_of(land: Landing, max_rows: int | None = H.MAX_LOG_ROWS) -> tuple[DataFrame, DataFrame]:
    """The momentum log after appending every date's momentum rows in date order."""
    rows = H.batches_by_date(stored(turnover_momentum_of(land), "momentum"))
    log, stats = H.fold_batches(rows, H.momentum_log_order(), H.LOG_KEYS, max_rows, one_date_per_batch=True)
    return log.select(*MOMENTUM_LOG_COLUMNS), stats


def _written_log(spark: SparkSession, log: DataFrame, stats: DataFrame, name: str, order, columns) -> DataFrame:
    """The log as stored below a new folder, beside the table ``appends`` of rows added and held per append."""
    folder = run_folder(spark, name)
    path = os.path.join(folder, "log")
    append_rows(log.drop("position"), path)
    append_rows(stats, os.path.join(folder, "appends"))
    return read_capped_log(spark, path, order).select(*columns)


def sector_log_build(spark: SparkSession, root: str) -> DataFrame:
    """Build the capped sector log, store it append-only with batch ids, read it back."""
    log, stats = sector_log_of(landing(spark, root))
    return _written_log(spark, log, stats, "sector_log", H.sector_log_order(), SECTOR_LOG_COLUMNS)


def momentum_log_build(spark: SparkSession, root: str) -> DataFrame:
    """Build the capped momentum log, store it append-only with batch ids, read it back."""
    log, stats = momentum_log_of(landing(spark, root))
    return _written_log(spark, log, stats, "momentum_log", H.momentum_log_order(), MOMENTUM_LOG_COLUMNS)


def log_append_stats(spark: SparkSession, root: str) -> DataFrame:
    """Rows per batch, rows added and rows held after each daily append to the sector log."""
    _, stats = sector_log_of(landing(spark, root))
    return stats


def log_merge_batches(spark: SparkSession, root: str) -> DataFrame:
    """All daily summary batches folded into one uncapped log, earliest holder winning."""
    log, _ = sector_log_of(landing(spark, root), max_rows=None)
    path = os.path.join(run_folder(spark, "merged_log"), "log")
    append_rows(log.drop("position"), path)
    return read_capped_log(spark, path, H.sector_log_order(), None).select(*SECTOR_LOG_COLUMNS)


def log_cap_trim(spark: SparkSession, root: str, max_rows: int = H.MAX_LOG_ROWS) -> DataFrame:
    """The merged, uncapped log trimmed to its first ``max_rows`` rows."""
    log, _ = sector_log_of(landing(spark, root), max_rows=None)
    return H.cap_log(log, max_rows).select(*SECTOR_LOG_COLUMNS)


def _published(spark: SparkSession, root: str, matrix: DataFrame, name: str) -> DataFrame:
    """The matrix, once it has replaced the one published for ``root`` before."""
    path = kept_folder(spark, name, root)
    replace_table(matrix, path)
    return read_current(spark, path)


def sector_ranking_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Return and rank matrices over the sector log's newest 120 dates, written as a table."""
    land = landing(spark, root)
    log, _ = sector_log_of(land)
    return _published(spark, root, X.sector_ranking_matrix(log, land.sector_master), "sector_ranking")


def momentum_flow_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Both turnover-ratio matrices over the momentum log's newest 120 dates, written as a table."""
    land = landing(spark, root)
    log, _ = momentum_log_of(land)
    return _published(spark, root, X.momentum_flow_matrix(log, land.sector_master), "momentum_flow")


def rank_history(spark: SparkSession, root: str) -> DataFrame:
    """Every date's rank of each known sector by published return."""
    land = landing(spark, root)
    return X.rank_history(stored(sector_summary_of(land), "sector_summary"), land.sector_master)


def return_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Top and bottom five sectors by return on the sector log's newest date, with streaks."""
    log, _ = sector_log_of(landing(spark, root))
    return L.return_leaderboard(log)


def momentum_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Top and bottom five sectors by 5/20 ratio on the sector log's newest date, with streaks.

    That date is the newest with stock lines of any sector, so the sector log isn't built for it.
    """
    land = landing(spark, root)
    dates = summary_input(quotes_of(land)).select("trade_date", F.lit(TOTAL_BAND).alias("cap_band"))
    momentum_log, _ = momentum_log_of(land)
    return L.momentum_leaderboard(dates, momentum_log)


def leaderboard_history(spark: SparkSession, root: str) -> DataFrame:
    """For every date, the five best and worst sectors by published return."""
    return L.leaderboard_history(sector_summary_of(landing(spark, root)))


def extreme_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Every sector's current top and bottom streaks over the full history."""
    land = landing(spark, root)
    return L.extreme_streaks(sector_summary_of(land), turnover_momentum_of(land))


def wide_matrix_export(spark: SparkSession, root: str) -> DataFrame:
    """Return, rank and ratio matrices as wide sheets: a row per sector, a column per date."""
    land = landing(spark, root)
    sector_log, _ = sector_log_of(land)
    momentum_log, _ = momentum_log_of(land)
    long = X.sector_ranking_matrix(sector_log, land.sector_master).unionByName(
        X.momentum_flow_matrix(momentum_log, land.sector_master)
    )
    wide = X.widen(long)
    path = os.path.join(run_folder(spark, "wide_matrix"), "matrix")
    wide.write.mode("errorifexists").option("header", True).csv(path)
    return spark.read.option("header", True).csv(path).withColumn("position", F.col("position").cast("int"))


def _runs_to_momentum_batches(sector_latest: DataFrame, momentum_added: DataFrame) -> DataFrame:
    """For each sector-log append, the momentum-log append holding that run's date.

    Both tables have one row per append; a window over their merged date
    order finds, per run, the last momentum append dated on or before it.
    """
    m_dates = momentum_added.groupBy("batch_id").agg(F.min("trade_date").alias("_d"))
    events = m_dates.select("_d", F.lit(0).alias("_kind"), F.col("batch_id").alias("_m"),
                            F.lit(None).cast("long").alias("as_of_batch")).unionByName(
        sector_latest.select(F.col("trade_date").alias("_d"), F.lit(1).alias("_kind"),
                             F.lit(None).cast("long").alias("_m"), "as_of_batch")
    )
    upto = Window.orderBy("_d", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    return events.withColumn("momentum_batch", F.last("_m", ignorenulls=True).over(upto)).where("_kind = 1").select(
        "as_of_batch", "momentum_batch"
    )


def digest_of(sector_log_rows: DataFrame, momentum_log_rows: DataFrame,
              max_rows: int = H.MAX_LOG_ROWS) -> DataFrame:
    """The text digest each daily run would have sent, from both logs' appended rows."""
    s_held = L.log_lifetimes(sector_log_rows, H.sector_log_order(), max_rows)
    totals = L.with_breadth(s_held.where(F.col("cap_band") == "all"))
    ret = L.replay_boards(totals, "return_pct", L.RETURN_BOARDS)
    latest = totals.groupBy("as_of_batch").agg(F.max("trade_date").alias("trade_date"))
    mapping = _runs_to_momentum_batches(latest, momentum_log_rows)
    m_held = L.log_lifetimes(momentum_log_rows, H.momentum_log_order(), max_rows)
    m_rows = m_held.withColumnRenamed("as_of_batch", "momentum_batch").join(mapping, "momentum_batch")
    ratio = L.replay_boards(m_rows, "ratio_5_20", L.RATIO_BOARDS, anchor=latest)
    return L.render_digest(ret, ratio)


def daily_digest(spark: SparkSession, root: str) -> DataFrame:
    """One text message per daily append: heading plus return and turnover-ratio boards."""
    land = landing(spark, root)
    base = run_folder(spark, "digest")
    sector_log, _ = sector_log_of(land, max_rows=None)
    momentum_log, _ = momentum_log_of(land, max_rows=None)
    append_rows(sector_log.drop("position"), os.path.join(base, "sector_rows"))
    append_rows(momentum_log.drop("position"), os.path.join(base, "momentum_rows"))
    stored_sector = spark.read.parquet(os.path.join(base, "sector_rows"))
    stored_momentum = spark.read.parquet(os.path.join(base, "momentum_rows"))
    return digest_of(stored_sector, stored_momentum)


def sector_direction_model(spark: SparkSession, root: str) -> DataFrame:
    """Each sector's probability of a positive next-day return on the newest date, with holdout accuracy.

    Where no index return was published, the return of 0 is only a default,
    so the model does not learn from it as an outcome.
    """
    from ..operators.model import sector_direction_model as fit_and_score

    land = landing(spark, root)
    summary = stored(sector_summary_of(land), "sector_summary")
    lookup = index_return_lookup(total_rows(summary), index_of(land)).select("trade_date", "sector", "matched")
    known = summary.join(lookup, ["trade_date", "sector"], "left").withColumn("return_pct", F.when(F.col("matched"), F.col("return_pct")))
    return fit_and_score(known, turnover_momentum_of(land))
