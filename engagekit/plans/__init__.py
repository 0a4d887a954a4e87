"""Named jobs. Each takes ``(spark, base)``, where ``base`` is the folder holding
the platform tables as ``<name>.parquet``, and returns its result DataFrame.

A job's ``*_SQL`` constant, where present, states the same result in plain SQL
over tables registered under their own names; the test suite runs it in DuckDB
and compares."""
