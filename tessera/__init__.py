"""tessera: batch and streaming analytics over movie ratings, labelled hotel
reviews and marketplace orders, written as Spark DataFrame jobs.

Layout:

* ``tessera.sources``   typed readers for the input tables and text files, and sinks
* ``tessera.functions`` Column-level helpers (parsing, tokenising, calendar, bands)
* ``tessera.operators`` reusable relational building blocks (dimension dedup,
  lookups, top-k per group, best-row marking, sketches)
* ``tessera.plans``     the analyses themselves, each a function of DataFrames,
  plus ``(spark, base_dir)`` job entry points in ``tessera.plans.jobs``
* ``tessera.streaming`` Structured Streaming versions of the incremental jobs
* ``tessera.catalog``, ``tessera.cli`` job names and the command-line runner
"""

__version__ = "0.1.0"
