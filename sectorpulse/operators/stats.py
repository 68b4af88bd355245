"""Approximate distribution statistics over stock lines.

Both use mergeable sketches (quantile summaries and HyperLogLog++), so each
map task summarises its own lines and only the sketches are shuffled; a
sector holding a large share of the lines costs one sketch per task, not
its lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .summary import summary_input

# Quantile sketch accuracy: rank error at most 1/10,000 of the group size.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch (about 2% at 2 sigma).
DISTINCT_RSD = 0.01


def approx_turnover_quantiles(quotes: DataFrame) -> DataFrame:
    """Per date and sector: stock count, and the approximate median and 90th percentile of turnover."""
    rows = summary_input(quotes)
    agg = rows.groupBy("trade_date", "sector").agg(
        F.count("*").alias("stocks"),
        F.percentile_approx("turnover", [0.5, 0.9], QUANTILE_ACCURACY).alias("_q"),
    )
    return agg.select("trade_date", "sector", "stocks", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_distinct_issuers(quotes: DataFrame) -> DataFrame:
    """Per month and sector: the approximate number of distinct security codes quoted."""
    rows = summary_input(quotes).withColumn("month", F.trunc("trade_date", "month").cast("date"))
    return rows.groupBy("month", "sector").agg(
        F.approx_count_distinct("code", DISTINCT_RSD).alias("issuers")
    )
