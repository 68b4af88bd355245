"""Calendar and delivery checks over the landed-file manifest.

The manifest has one row per delivery, so it grows with calendar days, not
with market volume.  Date ranges are generated with ``sequence`` and
matched by equi-joins on the date.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.cells import is_partial, name_date
from .dims import bounded_broadcast
from .momentum import LOOKBACK, stock_snapshots

FEEDS = ("stock", "index")


def day_kind(day, holidays: DataFrame, frame: DataFrame) -> DataFrame:
    """Classify ``day`` of ``frame`` as weekend, holiday or trading day."""
    hol = bounded_broadcast(holidays.select(F.col("holiday").alias("_holiday")).distinct())
    joined = frame.join(hol, day == hol["_holiday"], "left")
    kind = (
        F.when(F.dayofweek(day).isin(1, 7), "weekend")
        .when(F.col("_holiday").isNotNull(), "holiday")
        .otherwise("trading")
    )
    return joined.withColumn("day_kind", kind).drop("_holiday")


def snapshot_calendar_check(landed_files: DataFrame, holidays: DataFrame) -> DataFrame:
    """Every complete landed file classified by its name date; only trading days are processed."""
    files = (
        landed_files.where(~is_partial("file_name"))
        .groupBy("file_name")
        .agg(F.first("feed").alias("feed"))
        .withColumn("trade_date", name_date("file_name"))
    )
    out = day_kind(F.col("trade_date"), holidays, files)
    return out.select("file_name", "feed", "trade_date", "day_kind", (F.col("day_kind") == "trading").alias("process"))


def feed_dates(landed_files: DataFrame) -> DataFrame:
    """Distinct (name date, feed) of complete landed files."""
    return (
        landed_files.where(~is_partial("file_name"))
        .select(name_date("file_name").alias("trade_date"), "feed")
        .distinct()
    )


def feed_pairing(landed_files: DataFrame) -> DataFrame:
    """Per date present in either feed: which feeds have it and whether they pair."""
    per_date = feed_dates(landed_files).groupBy("trade_date").agg(
        F.bool_or(F.col("feed") == "stock").alias("has_stock"),
        F.bool_or(F.col("feed") == "index").alias("has_index"),
    )
    return per_date.withColumn("paired", F.col("has_stock") & F.col("has_index"))


def missing_snapshot_days(landed_files: DataFrame, n: int = 150) -> DataFrame:
    """Which of the last ``n`` calendar days lack a stock or an index snapshot.

    A partial download does not count as a snapshot, but its day can be the last.
    """
    end = landed_files.agg(F.max(name_date(F.regexp_replace("file_name", r"\.part$", ""))).alias("_end"))
    days = end.select(
        F.explode(F.sequence(F.date_sub("_end", n - 1), F.col("_end"))).alias("day")
    ).withColumn("feed", F.explode(F.array(*[F.lit(f) for f in FEEDS])))
    have = feed_dates(landed_files).withColumnRenamed("trade_date", "day")
    return days.join(have, ["day", "feed"], "left_anti")


def retention_sweep(landed_files: DataFrame, days: int = 30, now=None) -> DataFrame:
    """The manifest with each delivery flagged ``expired`` when it landed strictly before ``now - days``.

    ``now`` defaults to the newest landing in the manifest, so the result
    never depends on the clock of the machine running it.
    """
    if now is None:
        now = landed_files.agg(F.max("landed_at")).first()[0]
    cutoff = now - timedelta(seconds=days * 86400)
    return landed_files.withColumn("expired", F.col("landed_at") < F.lit(cutoff))


def late_file_impact(landed_files: DataFrame) -> DataFrame:
    """For each stock file that landed after a later-dated one, the momentum dates it recomputes.

    A late file at snapshot ``k`` changes the moving windows of snapshots
    ``k`` to ``k + 19``.
    """
    snaps = stock_snapshots(landed_files)
    later_first = F.min("landed_at").over(
        Window.orderBy(F.col("name_date").desc()).rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = snaps.withColumn("_later_first", later_first)
    late = flagged.where(F.col("_later_first") < F.col("landed_at"))
    reach = late.select(
        "file_name", F.explode(F.sequence(F.col("day_no"), F.col("day_no") + F.lit(LOOKBACK - 1))).alias("day_no")
    )
    dates = snaps.select("day_no", F.col("name_date").alias("affected_date"))
    return reach.join(dates, "day_no").select("file_name", "affected_date")


def pending_dates(candidates: DataFrame, sector_done: DataFrame, momentum_done: DataFrame) -> DataFrame:
    """Candidate dates lacking the sector summary, the momentum output, or both.

    A date is skipped only when both outputs exist.
    """
    dates = candidates.select("trade_date").distinct()
    s = sector_done.select("trade_date").distinct().withColumn("_has_sector", F.lit(True))
    m = momentum_done.select("trade_date").distinct().withColumn("_has_momentum", F.lit(True))
    out = dates.join(s, "trade_date", "left").join(m, "trade_date", "left")
    return out.select(
        "trade_date",
        F.col("_has_sector").isNull().alias("needs_sector"),
        F.col("_has_momentum").isNull().alias("needs_momentum"),
    ).where(F.col("needs_sector") | F.col("needs_momentum"))


def stock_name_dates(landed_files: DataFrame) -> DataFrame:
    """Distinct name dates of complete stock files, the candidates of a backfill."""
    return (
        landed_files.where((F.col("feed") == "stock") & ~is_partial("file_name"))
        .select(name_date("file_name").alias("trade_date"))
        .distinct()
    )
