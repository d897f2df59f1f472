"""pricevault: turn recurring crypto market snapshots into a versioned (type 2) price history.

The library is a set of DataFrame -> DataFrame functions, grouped by role:

* ``functions``  column expressions (price validity, UTC calendar helpers, roi text, display text)
* ``sources``    readers and writers: the listing-page feed, the CSV archive, history tables, JDBC
* ``operators``  quote cleaning, quality gates, type 2 merge/backfill/repair, reports and analytics
* ``plans``      whole jobs: the daily load, archive backfills, replays
* ``streaming``  Structured Streaming versions of ingestion and the history fold
* ``jobs``       ready-made jobs of ``(spark, tables_dir)`` over a folder of the standard tables
"""

__version__ = "0.1.0"
