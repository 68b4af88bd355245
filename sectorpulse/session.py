"""Session settings the jobs expect.

On a cluster the session belongs to the caller; :func:`tune` only adjusts
SQL settings that are safe to change at runtime.  :func:`local_session`
builds a single-machine session for development, tests and benchmarks.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RUNTIME_SETTINGS = {
    # Re-plan joins and shuffle sizes from runtime statistics; split skewed
    # partitions of sort-merge joins.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Window top-k (row_number <= k) is evaluated per partition before the shuffle.
    "spark.sql.optimizer.windowGroupLimitThreshold": "1000",
    # Feed files in the legacy Japanese encoding need the JVM's windows-31j charset.
    "spark.sql.legacy.javaCharsets": "true",
    "spark.sql.session.timeZone": "UTC",
}


def tune(spark: SparkSession) -> SparkSession:
    for key, value in RUNTIME_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def local_session(cores: int = 8, app: str = "sectorpulse", shuffle_partitions: int | None = None) -> SparkSession:
    """A local session sized for ``cores`` threads, with the web UI off."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return tune(spark)
