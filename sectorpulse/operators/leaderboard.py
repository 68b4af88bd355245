"""Leaderboards: the best and worst sectors of a date, with streak counts.

A sector's *top streak* counts back from its newest row while each value
is among that sector's own five best values of the whole series (fewer
than five of its values strictly above it); a null value or a miss ends
it.  The bottom streak mirrors it.  Both come from two ranks and a
row number per sector and one aggregate -- no per-row loop.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .summary import total_rows

TOP_K = 5
BOARD_COLUMNS = [
    "trade_date", "board", "place", "sector", "value", "advancers", "total", "advance_ratio", "streak",
]


def board_order(value: str, top: bool) -> list[Column]:
    """Value best-first with nulls only after every value, ties by sector name."""
    v = F.col(value).desc_nulls_last() if top else F.col(value).asc_nulls_last()
    return [v, F.col("sector").asc()]


def boards(rows: DataFrame, value: str, names: tuple[str, str], k: int = TOP_K,
           partition: list[str] | None = None) -> DataFrame:
    """Top and bottom ``k`` rows per partition, numbered by ``place`` from 1.

    The ``row_number() <= k`` filter is planned as a per-partition group
    limit before the window's shuffle.
    """
    keys = partition or ["trade_date"]
    out = []
    for name, top in ((names[0], True), (names[1], False)):
        w = Window.partitionBy(*keys).orderBy(*board_order(value, top))
        ranked = rows.withColumn("place", F.row_number().over(w).cast("int")).where(F.col("place") <= k)
        out.append(ranked.withColumn("board", F.lit(name)))
    return out[0].unionByName(out[1])


def streaks(series: DataFrame, value: str, keys: list[str] | None = None, newest_first: list[Column] | None = None,
            k: int = TOP_K) -> DataFrame:
    """Current top and bottom streak per series (default: per sector).

    ``series`` holds the keys, ``trade_date`` and the value.  Rows are aged
    newest first (``trade_date`` descending, then ``newest_first`` ties).
    """
    keys = keys or ["sector"]
    by_best = Window.partitionBy(*keys).orderBy(F.col(value).desc_nulls_last())
    by_worst = Window.partitionBy(*keys).orderBy(F.col(value).asc_nulls_last())
    by_age = Window.partitionBy(*keys).orderBy(F.col("trade_date").desc(), *(newest_first or []))
    present = F.col(value).isNotNull()
    scored = series.select(
        *keys,
        (present & (F.rank().over(by_best) <= k)).alias("_top_hit"),
        (present & (F.rank().over(by_worst) <= k)).alias("_bottom_hit"),
        F.row_number().over(by_age).alias("_age"),
    )
    return scored.groupBy(*keys).agg(
        F.coalesce(F.min(F.when(~F.col("_top_hit"), F.col("_age"))) - 1, F.count("*")).cast("long").alias("top_streak"),
        F.coalesce(F.min(F.when(~F.col("_bottom_hit"), F.col("_age"))) - 1, F.count("*")).cast("long").alias("bottom_streak"),
    )


def with_breadth(rows: DataFrame) -> DataFrame:
    total = F.col("advancers") + F.col("decliners")
    return rows.withColumn("total", total).withColumn(
        "advance_ratio", F.try_divide(F.col("advancers").cast("double"), total.cast("double"))
    )


def attach_streak(board: DataFrame, streak: DataFrame, names: tuple[str, str]) -> DataFrame:
    """Each listed sector's top streak on the top board, bottom streak on the bottom board."""
    joined = board.join(streak, "sector", "left")
    pick = F.when(F.col("board") == names[0], F.col("top_streak")).otherwise(F.col("bottom_streak"))
    return joined.withColumn("streak", F.coalesce(pick, F.lit(0)).cast("long")).drop("top_streak", "bottom_streak")


def latest_rows(rows: DataFrame, anchor: DataFrame | None = None) -> DataFrame:
    """Rows of the newest date of ``rows`` (or of ``anchor``)."""
    newest = (anchor if anchor is not None else rows).agg(F.max("trade_date").alias("trade_date"))
    return rows.join(newest, "trade_date", "left_semi")


RETURN_BOARDS = ("return_top", "return_bottom")
RATIO_BOARDS = ("ratio_top", "ratio_bottom")


def return_leaderboard(log: DataFrame, k: int = TOP_K) -> DataFrame:
    """Best and worst sectors by published return on the log's newest date."""
    totals = total_rows(log)
    order = [F.col("position").asc()] if "position" in log.columns else []
    board = boards(with_breadth(latest_rows(totals)).withColumnRenamed("return_pct", "value"), "value", RETURN_BOARDS, k)
    streak = streaks(totals.select("sector", "trade_date", *(["position"] if order else []), "return_pct"),
                     "return_pct", newest_first=order)
    return attach_streak(board, streak, RETURN_BOARDS).select(*BOARD_COLUMNS)


def momentum_leaderboard(sector_log: DataFrame, momentum_log: DataFrame, k: int = TOP_K) -> DataFrame:
    """Highest and lowest 5/20 turnover ratios on the sector log's newest date."""
    rows = latest_rows(momentum_log, anchor=total_rows(sector_log))
    board = boards(rows.withColumn("value", F.col("ratio_5_20")), "value", RATIO_BOARDS, k)
    order = [F.col("position").asc()] if "position" in momentum_log.columns else []
    streak = streaks(momentum_log.select("sector", "trade_date", *(["position"] if order else []), "ratio_5_20"),
                     "ratio_5_20", newest_first=order)
    out = attach_streak(board, streak, RATIO_BOARDS)
    return out.select(
        "trade_date", "board", "place", "sector", "value",
        F.lit(None).cast("long").alias("advancers"), F.lit(None).cast("long").alias("total"),
        F.lit(None).cast("double").alias("advance_ratio"), "streak",
    )


def leaderboard_history(summary: DataFrame, k: int = TOP_K) -> DataFrame:
    """For every date, the best and worst sectors by published return."""
    rows = with_breadth(total_rows(summary)).withColumnRenamed("return_pct", "value")
    return boards(rows, "value", RETURN_BOARDS, k).select(
        "trade_date", "board", "place", "sector", "value", "advancers", "total"
    )


def extreme_streaks(summary: DataFrame, momentum: DataFrame) -> DataFrame:
    """Current top and bottom streaks per sector for the return and the 5/20 ratio."""
    ret = total_rows(summary).select("sector", "trade_date", F.col("return_pct").alias("value"), F.lit("return").alias("measure"))
    ratio = momentum.select("sector", "trade_date", F.col("ratio_5_20").alias("value"), F.lit("ratio_5_20").alias("measure"))
    return streaks(ret.unionByName(ratio), "value", keys=["sector", "measure"])


def log_lifetimes(added: DataFrame, order: list[Column], max_rows: int) -> DataFrame:
    """Each added log row with the range of appends during which the capped log holds it.

    After append ``b`` a row added by batch ``c`` sits at position
    ``S(b) - S(c) + p`` (``S`` = cumulative rows added, ``p`` = its place in
    its batch), so it is held while that stays within ``max_rows``.  Since
    ``S`` only grows, a row is held for one contiguous range of batches:
    ``[c, last]``.  ``last`` is found per batch by merging the sorted
    cumulative counts with the thresholds in one window over the per-batch
    table (one row per append), and then refined per row.
    """
    within = Window.partitionBy("batch_id").orderBy(*order)
    rows = added.withColumn("_p", F.row_number().over(within))
    sizes = added.groupBy("batch_id").agg(F.count("*").alias("_n"))
    cum = sizes.withColumn("_s", F.sum("_n").over(Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)))
    events = cum.select(F.col("_s").alias("_v"), F.lit(0).alias("_kind"), F.col("batch_id").alias("_b"),
                        F.lit(None).cast("long").alias("_c")).unionByName(
        cum.select((F.col("_s") + F.lit(max_rows - 1)).alias("_v"), F.lit(1).alias("_kind"),
                   F.lit(None).cast("long").alias("_b"), F.col("batch_id").alias("_c"))
    )
    upto = Window.orderBy("_v", "_kind").rowsBetween(Window.unboundedPreceding, 0)
    last = events.withColumn("_last", F.last("_b", ignorenulls=True).over(upto)).where("_kind = 1").select(
        F.col("_c").alias("batch_id"), "_last"
    )
    spans = rows.join(cum.select("batch_id", F.col("_s").alias("_s_c")), "batch_id").join(last, "batch_id")
    exploded = spans.withColumn("as_of_batch", F.explode(F.sequence(F.col("batch_id"), F.col("_last"))))
    s_b = cum.select(F.col("batch_id").alias("as_of_batch"), F.col("_s").alias("_s_b"))
    held = exploded.join(s_b, "as_of_batch").where(
        F.col("_s_b") - F.col("_s_c") + F.col("_p") <= F.lit(max_rows)
    )
    return held.withColumn("log_position", F.col("_s_b") - F.col("_s_c") + F.col("_p")).drop(
        "_p", "_s_c", "_last", "_s_b"
    )


def replay_boards(held: DataFrame, value: str, names: tuple[str, str], k: int = TOP_K,
                  anchor: DataFrame | None = None) -> DataFrame:
    """Leaderboards as each append's run showed them, from rows tagged with ``as_of_batch``.

    ``held`` holds the rows each append's capped log contained (see
    :func:`log_lifetimes`).  The board of append ``b`` uses the newest date
    of that log (or of ``anchor``, per ``as_of_batch``), and streaks count
    only what that log held.
    """
    latest = (anchor if anchor is not None else held).groupBy("as_of_batch").agg(F.max("trade_date").alias("trade_date"))
    today = held.join(latest, ["as_of_batch", "trade_date"], "left_semi").withColumn("value", F.col(value))
    board = boards(today, "value", names, k, partition=["as_of_batch"])
    listed = board.select("as_of_batch", "sector").distinct()
    history = held.join(listed, ["as_of_batch", "sector"], "left_semi")
    streak = streaks(history.select("as_of_batch", "sector", "trade_date", "log_position", value), value,
                     keys=["as_of_batch", "sector"], newest_first=[F.col("log_position").asc()])
    joined = board.join(streak, ["as_of_batch", "sector"], "left")
    pick = F.when(F.col("board") == names[0], F.col("top_streak")).otherwise(F.col("bottom_streak"))
    return joined.withColumn("streak", F.coalesce(pick, F.lit(0)).cast("long")).drop("top_streak", "bottom_streak")


#: The digest's sections in order, each with what it tells the reader.
SECTIONS = {
    "return_top": "Strongest returns",
    "return_bottom": "Weakest returns",
    "ratio_top": "Money coming in (turnover of 5 days against 20)",
    "ratio_bottom": "Money going out (turnover of 5 days against 20)",
}


def _digest_line(value: Column, breadth: Column | None = None) -> Column:
    """A board row as a phrase: the number first, then the sector, then what puts it in context."""
    lasting = F.when(F.col("streak") > 1, F.concat(F.lit("day "), F.col("streak"), F.lit(" in a row")))
    context = F.concat_ws(", ", *([] if breadth is None else [breadth]), lasting)
    return F.concat(F.lit("  "), value, F.lit("  "), F.coalesce("sector", F.lit("?")), F.when(context != "", F.concat(F.lit(": "), context)).otherwise(""))


def _number(pattern: str, unit: str) -> Column:
    return F.coalesce(F.concat(F.call_function("format_number", F.col("value"), F.lit(pattern)), F.lit(unit)), F.lit("no value"))


def _in_section(board: str) -> Callable[[Column], Column]:
    return lambda row: row["board"] == board


def render_digest(return_boards: DataFrame, ratio_boards: DataFrame) -> DataFrame:
    """One text message per run: the date, then a section per board, numbers to two places."""
    rising = F.concat(F.col("advancers"), F.lit(" of "), F.col("total"), F.lit(" stocks rose"))
    keys = ["as_of_batch", "board", "place"]
    lines = return_boards.select(*keys, _digest_line(_number("+0.00;-0.00", "%"), rising).alias("line")).unionByName(
        ratio_boards.select(*keys, _digest_line(_number("0.00", "x")).alias("line"))
    )
    dates = return_boards.groupBy("as_of_batch").agg(F.max("trade_date").alias("trade_date"))
    rows = F.sort_array(F.collect_list(F.struct("board", "place", "line")))
    message = [F.date_format("trade_date", "'Sectors on' EEEE, d MMMM yyyy")]
    for board, title in SECTIONS.items():
        own = F.transform(F.filter("_rows", _in_section(board)), lambda r: r["line"])
        message.append(F.when(F.size(own) > 0, F.concat(F.lit(f"\n{title}\n"), F.array_join(own, "\n"))))
    return lines.groupBy("as_of_batch").agg(rows.alias("_rows")).join(dates, "as_of_batch").select(
        F.col("as_of_batch").alias("batch_id"), "trade_date", F.concat_ws("\n", *message).alias("message")
    )
