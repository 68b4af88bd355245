"""Per-date sector summaries: breadth, cap-weighted return, turnover and rank.

Only :func:`cap_band_breadth` sees stock-level rows.  It is a single
``groupBy`` whose partial aggregation combines each key inside the map
task, so even a sector holding a third of all lines ships at most one
partial row per task to the shuffle.  Everything after it works on at
most five rows per date and sector.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.cells import INDEX_SECTOR, cap_band, round_half_even
from .dims import resolve_sector

TOTAL_BAND = "all"
BAND_KEYS = ["trade_date", "sector", "cap_band"]


def summary_input(quotes: DataFrame) -> DataFrame:
    """Scanned quote lines a summary counts: no index pseudo-stocks, no null sector."""
    return quotes.where(F.col("sector").isNotNull() & (F.col("sector") != INDEX_SECTOR))


def cap_band_breadth(quotes: DataFrame) -> DataFrame:
    """Per trade date, sector and cap band: advancers, decliners, return, turnover.

    * advancers count ``price_change > 0``; every other line is a decliner.
    * return_pct is ``sum(change_pct * market_cap)`` over lines where both
      are present, divided by the larger of 1 and the summed non-null caps,
      rounded half to even to 3 places.
    * turnover sums ``turnover_plain`` and truncates to an integer.
    """
    rows = summary_input(quotes).withColumn("cap_band", cap_band("market_cap"))
    return _breadth(rows.groupBy(*BAND_KEYS).agg(*band_sums()))


def band_sums() -> list[Column]:
    """What a band's row is made of, as aggregates over its lines; sums of these sums serve as well."""
    both = F.col("change_pct").isNotNull() & F.col("market_cap").isNotNull()
    return [
        F.count_if(F.col("price_change") > 0).alias("advancers"),
        F.count_if(~(F.col("price_change") > 0)).alias("decliners"),
        F.sum(F.when(both, F.col("change_pct") * F.col("market_cap"))).alias("_weighted"),
        F.sum("market_cap").alias("_cap"),
        F.sum("turnover_plain").alias("_turnover"),
    ]


def breadth_of_sums(sums: DataFrame) -> DataFrame:
    """:func:`cap_band_breadth` from lines that were summed by more than date, sector and band before."""
    names = ("advancers", "decliners", "_weighted", "_cap", "_turnover")
    return _breadth(summary_input(sums).groupBy(*BAND_KEYS).agg(*(F.sum(c).alias(c) for c in names)))


def _breadth(sums: DataFrame) -> DataFrame:
    return sums.select(
        "trade_date",
        "sector",
        "cap_band",
        "advancers",
        "decliners",
        round_half_even(
            F.coalesce(F.col("_weighted"), F.lit(0.0)) / F.greatest(F.coalesce(F.col("_cap"), F.lit(0.0)), F.lit(1.0))
        ).alias("return_pct"),
        F.col("_turnover").cast("long").alias("turnover"),
    )


def sector_breadth_totals(bands: DataFrame) -> DataFrame:
    """Per trade date and sector: summed advancers, decliners and band turnover."""
    return bands.groupBy("trade_date", "sector").agg(
        F.sum("advancers").alias("advancers"),
        F.sum("decliners").alias("decliners"),
        F.sum("turnover").alias("turnover"),
    )


def turnover_weighted_return(bands: DataFrame) -> DataFrame:
    """Band returns weighted by band turnover, over the larger of 1 and total turnover."""
    return bands.groupBy("trade_date", "sector").agg(
        (
            F.coalesce(F.sum(F.col("return_pct") * F.col("turnover")), F.lit(0.0))
            / F.greatest(F.sum("turnover").cast("double"), F.lit(1.0))
        ).alias("return_pct")
    )


def first_index_lines(index: DataFrame) -> DataFrame:
    """Per index-file date and index name, the change of the lowest line number.

    A repeated name further down a file never wins.  The value stays null
    when that first line's change is not numeric.
    """
    return index.groupBy("trade_date", "index_name").agg(
        F.min(F.struct("line_no", "change_pct")).alias("_first")
    ).select("trade_date", "index_name", F.col("_first.change_pct").alias("change_pct"))


def index_return_lookup(totals: DataFrame, index: DataFrame) -> DataFrame:
    """The published index return for each (trade date, sector) of ``totals``.

    Files pair by date, never by position.  ``matched`` tells whether the
    same-date index file has a line named exactly like the sector; an
    unmatched sector, or a date without an index file, gets return 0.
    """
    first = first_index_lines(index).withColumnRenamed("trade_date", "_idx_date")
    keys = totals.select("trade_date", "sector")
    joined = keys.join(
        first,
        (keys["trade_date"] == first["_idx_date"]) & (keys["sector"] == first["index_name"]),
        "left",
    )
    matched = F.col("index_name").isNotNull()
    return joined.select(
        "trade_date",
        "sector",
        matched.alias("matched"),
        F.when(matched, F.col("change_pct")).otherwise(F.lit(0.0)).alias("return_pct"),
    )


def rank_by_return(df: DataFrame, partition: str = "trade_date", value: str = "return_pct") -> DataFrame:
    """Rank rows per date by value descending, ties sharing the lowest rank; null stays unranked."""
    w = Window.partitionBy(partition).orderBy(F.col(value).desc_nulls_last())
    return df.withColumn("return_rank", F.when(F.col(value).isNotNull(), F.rank().over(w)).cast("int"))


def sector_summary(quotes: DataFrame, index: DataFrame) -> DataFrame:
    """Band rows plus one ``all`` row per sector, each with the sector's rank.

    The ``all`` row sums the band counts and the already truncated band
    turnovers; its return is the published sector index, not an aggregate.
    Its rank among the date's ``all`` rows is copied to the band rows.

    The plan is one line from the scan: the band aggregate is computed once,
    each band row is emitted twice (as itself and as a contribution to its
    sector's ``all`` row) and aggregated again, the small index lookup is
    joined, and two windows rank.  No branch of the plan re-reads the lines.
    """
    return summary_of_bands(cap_band_breadth(quotes), index)


def summary_of_bands(bands: DataFrame, index: DataFrame) -> DataFrame:
    """:func:`sector_summary` from the rows of :func:`cap_band_breadth`."""
    copies = bands.withColumn("_into", F.explode(F.array(F.col("cap_band"), F.lit(TOTAL_BAND))))
    rows = copies.groupBy("trade_date", "sector", F.col("_into").alias("cap_band")).agg(
        F.sum("advancers").alias("advancers"),
        F.sum("decliners").alias("decliners"),
        F.max(F.when(F.col("_into") != TOTAL_BAND, F.col("return_pct"))).alias("_band_return"),
        F.sum("turnover").cast("long").alias("turnover"),
    )
    first = first_index_lines(index).withColumnRenamed("trade_date", "_idx_date")
    joined = rows.join(
        first,
        (rows["cap_band"] == F.lit(TOTAL_BAND))
        & (rows["trade_date"] == first["_idx_date"])
        & (rows["sector"] == first["index_name"]),
        "left",
    )
    is_total = F.col("cap_band") == TOTAL_BAND
    published = F.when(F.col("index_name").isNotNull(), F.col("change_pct")).otherwise(F.lit(0.0))
    rows = joined.withColumn("return_pct", F.when(is_total, published).otherwise(F.col("_band_return")))
    among_totals = Window.partitionBy("trade_date", "cap_band").orderBy(F.col("return_pct").desc_nulls_last())
    rank = F.when(is_total & F.col("return_pct").isNotNull(), F.rank().over(among_totals))
    rows = rows.withColumn("_rank", rank)
    sector_rank = F.max("_rank").over(Window.partitionBy("trade_date", "sector"))
    return rows.select(
        "trade_date", "sector", "cap_band", "advancers", "decliners", "return_pct", "turnover",
        sector_rank.cast("int").alias("return_rank"),
    )


def advance_ratio(totals: DataFrame) -> DataFrame:
    """Share of a sector's stocks that rose; null when the sector has no stocks."""
    total = F.col("advancers") + F.col("decliners")
    return totals.select(
        "trade_date",
        "sector",
        "advancers",
        total.alias("total"),
        F.try_divide(F.col("advancers").cast("double"), total.cast("double")).alias("advance_ratio"),
    )


def mean_band_return(summary: DataFrame, sectors: DataFrame) -> DataFrame:
    """Unweighted mean of non-null returns per date and sector, ``all`` row included.

    Sector names equal to an alias are mapped to their sector first.
    """
    rows = resolve_sector(summary.select("trade_date", "sector", "return_pct"), sectors)
    rows = rows.where(F.col("return_pct").isNotNull())
    return rows.groupBy("trade_date", "sector").agg(
        F.avg("return_pct").alias("mean_return"), F.count("*").alias("rows")
    )


def total_rows(summary: DataFrame) -> DataFrame:
    """The per-sector ``all`` rows of a summary or log."""
    return summary.where(F.col("cap_band") == TOTAL_BAND)
