"""tasador: listing-price analytics on Spark.

Cleaning, profiling, leakage-aware feature building, point-in-time feature
retrieval, per-segment price models, tree-table scoring, request monitoring
and drift reports, all expressed as DataFrame transformations.

Layout:

* ``sources``   -- declared schemas, table reads, snapshot writes and upserts.
* ``functions`` -- reusable column expressions (NaN handling, seeded hashes,
  request parsing, tree-ensemble expressions).
* ``operators`` -- column-parameterised ``DataFrame -> DataFrame`` steps.
* ``plans``     -- the listing-price jobs, each a function of
  ``(spark, data_dir)`` wiring operators to the stored tables.
* ``streaming`` -- Structured Streaming versions of scoring and metrics.
"""

__version__ = "0.1.0"
