"""The analyses.

Pure DataFrame functions, one module per subject:

* ``ratings``     movie-rating statistics, dimensions, rejects and quality
* ``reviews``     review cleaning, word counts, top words and aspects
* ``marketplace`` orders, revenue, review scores, shipping and segments
* ``quality``     cross-table reference checks
* ``approx``      sketches and quantiles
* ``learning``    rating baselines, sentiment, recommendations, clusters, topics

``*_jobs`` modules wrap them as ``(spark, base)`` jobs over the input
tables below a base folder (plus ``write_*`` functions for the jobs' own
output formats); ``*_sql`` modules hold reference SQL used by the tests;
``ingest`` converts raw input files into the tables.
"""
