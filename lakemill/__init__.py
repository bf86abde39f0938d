"""lakemill: a PySpark library that takes raw landed files to monitored models.

The library is a set of functions from DataFrames to DataFrames:

* ``sources``    - reading tables and landed files, with declared schemas.
* ``operators``  - relational helpers, quality rules, access policies, table
  change history, profiling and drift statistics, feature tables, model
  training and scoring, and text retrieval.
* ``functions``  - column expressions and small numeric helpers.
* ``streaming``  - incremental ingestion, replay-safe sinks and stateful
  stream operators.
* ``plans``      - the end-to-end jobs, each a function of
  ``(spark, folder)`` that reads the named tables from ``folder`` and returns
  its result as a DataFrame.
"""

__version__ = "0.1.0"
