"""Supporter, email and fundraising analytics on Spark.

The package is a set of functions from DataFrames to DataFrames:

* ``functions`` holds column rules (qualifying actions, settled payments,
  plausible addresses, cutoffs, byte-width truncation).
* ``sources`` reads the CRM tables, report files and versioned tables.
* ``operators`` holds reusable relational building blocks (null-aware
  anti joins, a distributed lag, connected components, table layout).
* ``plans`` holds the jobs: audiences, mailing and fundraising reports,
  report ingestion, table replication and data-quality checks.
* ``streaming`` holds the Structured Streaming versions of the open,
  payment and report feeds.

``python -m canvass --list`` lists the jobs; ``python -m canvass <job>
<data_dir>`` runs one.
"""

__version__ = "0.1.0"
