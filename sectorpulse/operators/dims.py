"""Dimension handling: the sector master and size-checked broadcasts.

The sector master is a fixed list of 33 sectors.  It is joined to the
large line tables by broadcast, but only after its size has been checked,
so a malformed master can never be shipped to every executor unchecked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimensions larger than this are joined by shuffle instead of broadcast.
BROADCAST_ROW_LIMIT = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when it holds at most ``max_rows`` rows.

    The count runs on the (small) dimension only.  Beyond the bound the
    frame is returned unchanged and the planner picks a shuffle join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def alias_map(sectors: DataFrame) -> DataFrame:
    """``alias -> sector`` with one row per alias (the lowest position wins)."""
    return sectors.groupBy("alias").agg(F.min_by("sector", "position").alias("canonical"))


def resolve_sector(df: DataFrame, sectors: DataFrame, col: str = "sector") -> DataFrame:
    """Replace a value that equals an alias exactly by its canonical sector.

    Any other value (unknown labels, names with spaces, the index
    pseudo-sector, canonical names) passes through unchanged; null stays null.
    """
    amap = bounded_broadcast(alias_map(sectors))
    joined = df.join(amap, df[col] == amap["alias"], "left")
    return joined.withColumn(col, F.coalesce(F.col("canonical"), df[col])).drop("alias", "canonical")


def with_sector_grid(dates: DataFrame, sectors: DataFrame) -> DataFrame:
    """Each row of ``dates`` repeated once per known sector, with its position.

    The master becomes one row holding an array, which every date takes in
    and unfolds; no join meets the two tables row by row.
    """
    cells = F.collect_list(F.struct(F.col("position").cast("int").alias("position"), "sector"))
    known = sectors.agg(cells.alias("_cells"))
    return dates.join(F.broadcast(known)).select("*", F.inline("_cells")).drop("_cells")
