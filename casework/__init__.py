"""Spark-native analytics for severe work-injury reports.

The package turns landed report files into a typed raw table, cleans it into
staging, case and feature layers, checks data contracts between those layers,
computes exploratory reports, and trains and evaluates baseline severity
classifiers. Every step is a DataFrame (or MLlib) job, so the same code runs on
a laptop and on a cluster.

Layout:

* ``functions`` - column expressions (date rules, label rule, rounding).
* ``sources``   - readers and writers (landed files, tables, report CSVs).
* ``operators`` - DataFrame -> DataFrame transformations (layers, reports,
  checks, deliveries, features, models, metrics).
* ``plans``     - jobs that read tables from a folder, run operators and
  write results; each takes ``(spark, data_dir)``.
* ``streaming`` - Structured Streaming jobs over report deliveries.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
