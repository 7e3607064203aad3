"""Profiling and supervised learning over wine laboratory tables, on Spark.

The package is a set of plain functions from DataFrames to DataFrames:

* ``sources``   – reading the sample tables, raw export lines and text; text sinks;
                  snapshot tables for idempotent merges.
* ``functions`` – column expressions (labels, the hash split, line parsing, tokens).
* ``operators`` – reusable transformations: profiles, correlations, sketches,
                  word counts, feature preparation, model fitting and metrics.
* ``plans``     – end-to-end jobs of ``(spark, data_dir)`` that read the tables
                  and return one result DataFrame each.
* ``streaming`` – Structured Streaming versions of the incremental jobs.

``oenolytics.catalog.jobs()`` lists every job; ``python -m oenolytics`` runs one.
"""

__version__ = "0.1.0"
