"""What a high turnover ratio is worth: forward returns of the boards, and spells of inflow.

A *board* is a day's five sectors with the highest (or lowest) 5/20 turnover
ratio.  The tables here hold one row per date and sector and grow with the
calendar only; the stocks meet them already aggregated, or by a join on date
and sector.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BOARD_SIZE = 5
HORIZONS = (3, 5, 10, 20)
BOARDS = ("top", "bottom", "all")


def compounded(return_pct: Column) -> Column:
    """The product of single returns as one return, all in percent (an aggregate)."""
    return 100 * (F.product(1 + return_pct / 100) - 1)


def _places(momentum: DataFrame, sectors: DataFrame) -> DataFrame:
    """Known sectors with a ratio, with their place from the top and from the bottom; ties go to the lower name."""
    known = momentum.join(sectors.select("sector").distinct(), "sector", "left_semi").where(F.col("ratio_5_20").isNotNull())
    day = Window.partitionBy("trade_date")
    return known.select(
        "trade_date", "sector", "ratio_5_20",
        F.row_number().over(day.orderBy(F.desc("ratio_5_20"), "sector")).alias("from_top"),
        F.row_number().over(day.orderBy("ratio_5_20", "sector")).alias("from_bottom"),
    )


def signal_backtest(momentum: DataFrame, returns: DataFrame, sectors: DataFrame) -> DataFrame:
    """Mean forward return and hit rate of each board over the next 3, 5, 10 and 20 published returns.

    ``returns`` (trade_date, sector, return_pct) is read twice, so pass a
    stored table.  A signal finds its first later return by number: one more
    than the sector's returns dated up to the signal.  A sector with too few
    returns left keeps its place on the board and isn't counted.
    """
    in_order = Window.partitionBy("sector").orderBy("trade_date")
    ahead = [
        F.when(F.count("*").over(in_order.rowsBetween(0, h - 1)) == h, compounded_over(in_order.rowsBetween(0, h - 1))).alias(str(h))
        for h in HORIZONS
    ]
    forward = returns.select("sector", F.row_number().over(in_order).cast("long").alias("number"), *ahead)

    boards = F.array_compact(F.array(
        F.when(F.col("from_top") <= BOARD_SIZE, F.lit("top")), F.when(F.col("from_bottom") <= BOARD_SIZE, F.lit("bottom")), F.lit("all")
    ))
    signals = _places(momentum, sectors).select("trade_date", "sector", boards.alias("boards"))
    events = signals.unionByName(returns.select("trade_date", "sector"), allowMissingColumns=True)
    seen = F.count_if(F.col("boards").isNull()).over(in_order.rangeBetween(Window.unboundedPreceding, 0))
    placed = events.withColumn("number", seen + 1).where(F.col("boards").isNotNull())
    picks = placed.join(forward, ["sector", "number"]).select(F.explode("boards").alias("board"), *map(str, HORIZONS))
    picks = picks.unpivot("board", [str(h) for h in HORIZONS], "horizon", "forward").where(F.col("forward").isNotNull())

    found = picks.groupBy("board", F.col("horizon").cast("int").alias("horizon")).agg(
        F.count("*").alias("picks"), F.avg("forward").alias("mean_return"), F.avg((F.col("forward") > 0).cast("double")).alias("hit_rate")
    )
    asked = momentum.sparkSession.createDataFrame([(b, h) for b in BOARDS for h in HORIZONS], "board string, horizon int")
    return asked.join(found, ["board", "horizon"], "left").select(
        "board", "horizon", F.coalesce("picks", F.lit(0)).cast("long").alias("picks"), "mean_return", "hit_rate"
    )


def compounded_over(frame) -> Column:
    """The compounded return of the rows in a window frame."""
    return 100 * (F.product(1 + F.col("return_pct") / 100).over(frame) - 1)


def board_days(momentum: DataFrame, sectors: DataFrame) -> DataFrame:
    """Every sector and date on the top board, with the ``start_date`` of its unbroken run there.

    Dates count by their order in ``momentum``, so calendar gaps break no run.
    ``running`` marks the newest of them.
    """
    dates = momentum.select("trade_date").distinct()
    numbered = dates.select(
        "trade_date",
        F.row_number().over(Window.orderBy("trade_date")).alias("date_no"),
        F.lead("trade_date").over(Window.orderBy("trade_date")).isNull().alias("running"),
    )
    board = _places(momentum, sectors).where(F.col("from_top") <= BOARD_SIZE).join(numbered, "trade_date")
    run = F.col("date_no") - F.row_number().over(Window.partitionBy("sector").orderBy("trade_date"))
    start = F.min("trade_date").over(Window.partitionBy("sector", "run"))
    return board.withColumn("run", run).select("sector", "trade_date", "ratio_5_20", "running", start.alias("start_date"))


def inflow_spells(days: DataFrame, returns: DataFrame, stocks: DataFrame) -> DataFrame:
    """One row per run on the top board: its length, peak, compounded return and the stocks that drove it.

    ``days`` comes from :func:`board_days` (pass a stored table: it is read
    three times), ``stocks`` from the stocks' momentum.  Drivers are the up
    to five stocks whose turnover exceeded their own 20-snapshot mean the most, summed over the spell.
    """
    key = ["sector", "start_date"]
    spells = days.groupBy(*key).agg(
        F.max("trade_date").alias("end_date"), F.count("*").alias("days"),
        F.max("ratio_5_20").alias("peak_ratio"), F.bool_or("running").alias("running"),
    )
    # A return may be published for a date within the spell on which no momentum exists, so dates compare by range.
    span = spells.select(*key, "end_date")
    dated = returns.join(span, "sector").where(F.col("trade_date").between(F.col("start_date"), F.col("end_date")))
    earned = dated.groupBy(*key).agg(compounded(F.col("return_pct")).alias("return_pct"))

    excess = stocks.join(days.select(*key, "trade_date"), ["sector", "trade_date"]).groupBy(*key, "code").agg(
        F.sum(F.col("turnover") - F.col("ma_20")).alias("excess")
    )
    place = F.row_number().over(Window.partitionBy(*key).orderBy(F.desc("excess"), "code"))
    leaders = excess.where(F.col("excess") > 0).withColumn("place", place).where(F.col("place") <= 5)
    drivers = leaders.groupBy(*key).agg(F.sort_array(F.collect_list(F.struct("place", "code")))["code"].alias("drivers"))
    return spells.join(earned, key, "left").join(drivers, key, "left").select(
        *key, "end_date", "days", "peak_ratio", "running", "return_pct",
        F.coalesce("drivers", F.array().cast("array<string>")).alias("drivers"),
    )
