"""tillroll: retail point-of-sale analytics on Apache Spark.

The package turns delivered store transactions into a clean, enriched fact
table and the sales summaries built on it.  Every step is a lazy
``DataFrame -> DataFrame`` function made of Spark's built-in expressions, so
Catalyst can prune columns, push filters into the scan and pick the join and
aggregation strategies; only sinks, checks and reports trigger work.

Layout:

* ``schema``     - column lists and types of the feed, the fact and the warehouse contract
* ``functions``  - column expressions (text rules, strict dates, exact money, banding)
* ``sources``    - readers and writers: tables, uploaded CSV text and files, Parquet, JDBC
* ``operators``  - cleaning, enrichment, summaries, rankings, checks, merges, sketches
* ``plans``      - end-to-end jobs composed from the operators, one per published result
* ``streaming``  - Structured Streaming versions of the ingest and the running summaries
* ``session``    - session settings sized to the input (partitions, splits, broadcast bound)
* ``runtime``    - where jobs write when the caller names no folder
"""

__version__ = "0.1.0"
