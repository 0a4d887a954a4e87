"""engagekit: Spark-native analytics and feature preparation for an online-course platform.

The package turns raw platform tables (chapter views, course catalog, subtitles,
free trials, subscriber snapshots, subscription changes, app revenue snapshots and
house sales) into engagement scores, word statistics, model features and tuned
MLlib models. Every job is a DataFrame plan: the caller owns the SparkSession,
paths are arguments, and only small dictionaries, coefficients and metrics ever
reach the driver.

Layout:

* ``sources``   -- readers and writers (tables, text, CSV, TSV export, appends).
* ``functions`` -- column expressions (tokenizing, code parsing, scoring rules).
* ``operators`` -- reusable DataFrame -> DataFrame building blocks.
* ``ml``        -- encoders, keyed splits and model training / scoring.
* ``plans``     -- the named jobs: ``job(spark, base_dir) -> DataFrame``.
* ``streaming`` -- Structured Streaming versions of the ingest and scoring jobs.
"""

__version__ = "0.1.0"
