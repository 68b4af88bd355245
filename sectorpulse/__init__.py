"""Sector rotation analytics for end-of-day equity snapshots, on Spark.

The package turns landed stock and sector-index snapshot lines into
per-sector breadth, cap-weighted returns, turnover momentum, history logs,
sector-by-date matrices and leaderboards.  Every operator is a
``DataFrame -> DataFrame`` (or ``Column -> Column``) function, so a whole
history is processed in one Spark plan and the daily run is the same code
applied to one more snapshot.

Layout:

* ``functions`` -- column expressions: cell parsers, band rules, rounding.
* ``sources``   -- table loading, raw feed CSV readers, summary writers.
* ``operators`` -- the analytics: summaries, momentum, logs, matrices,
  leaderboards, feed quality and calendar checks.
* ``plans``     -- end-to-end jobs over a folder of landed tables.
* ``streaming`` -- the incremental daily run on Structured Streaming.
"""

__version__ = "0.1.0"
