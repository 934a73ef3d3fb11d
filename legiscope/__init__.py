"""legiscope: Spark jobs for legislative-activity data.

Raw feeds of members, bills, bill-detail pages, sponsor searches, access logs,
page views, term matrices and pledge samples become curated tables and
results: related-member recommendations, sponsor attribution, word clouds and
pledge-fulfilment predictions.

Layout:

* ``functions``  -- ``Column -> Column`` expressions (parsing, cleaning).
* ``sources``    -- reading landed tables, XML pages, stores and sinks.
* ``operators``  -- ``DataFrame -> DataFrame`` transforms, one per concept.
* ``plans``      -- runnable jobs ``(spark, tables_dir) -> DataFrame``.
* ``streaming``  -- Structured Streaming versions of the navigation jobs.
"""

__version__ = "0.1.0"
