"""Connected components of an edge table too large for one machine.

Edges are rewritten by alternating star contractions until every node
points at the smallest node of its component.  Each round is written to
the shared folder and read again, which cuts the lineage and survives the
loss of executors.  A node's smallest neighbour is found by an aggregation and
joined back, so that a node with very many links is spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import run_folder


def components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b) but the smallest of each component.

    Loops, repeated edges and edges in both directions are allowed; an
    empty edge table gives no rows.
    """
    folder = run_folder(spark, "components")
    links = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).where("node <> low").distinct()
    turn = 0
    while True:
        path = f"{folder}/round-{turn}"
        links.write.parquet(path)
        links = spark.read.parquet(path)
        if _settled(links):
            return links.select("node", F.col("low").alias("component"))
        links = _small_star(_large_star(links))
        turn += 1


def _settled(links: DataFrame) -> bool:
    """Whether every node has one link, and none that others point at has a link itself."""
    ends = links.select(F.col("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        links.select(F.col("low").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    )
    counted = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return counted.where("up > 1 or (up > 0 and down > 0)").isEmpty()


def _large_star(links: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node at the node's smallest neighbour."""
    both = links.select("node", F.col("low").alias("other")).unionByName(links.select(F.col("low").alias("node"), F.col("node").alias("other")))
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    return both.join(least, "node").withColumn("low", F.least("least", "node")).where("other > node and other <> low").select(F.col("other").alias("node"), "low").distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours at the smallest of them."""
    least = links.groupBy("node").agg(F.min("low").alias("least"))
    return (
        links.join(least, "node").select(F.explode(F.array("node", "low")).alias("node"), F.col("least").alias("low"))
        .where("node <> low")
        .distinct()
    )
