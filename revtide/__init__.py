"""revtide: per-URL, per-day web statistics on Spark.

The library totals weighted page impressions by tag, splits campaign budgets
over pages in proportion to their traffic (for a day, a date range or a whole
period), rolls up each page's revenue, enriches pages with share counts from
recorded service replies, merges a feed of partial writes into the statistics
table, and copies or upserts tables by key.  Everything is expressed as
DataFrame plans so that Catalyst and adaptive execution choose the physical
strategy.

Layout:

* ``revtide.functions``  column expressions (weights, map edits, micros, JSON)
* ``revtide.sources``    reading and normalising tables, versioned writes, upserts
* ``revtide.operators``  DataFrame -> DataFrame building blocks
* ``revtide.plans``      the named queries and jobs, each ``(spark, base_dir, ...)``
* ``revtide.streaming``  Structured Streaming jobs over the write feed
"""

__version__ = "0.1.0"
