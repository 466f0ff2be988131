"""assayqc: error reports for diagnostic laboratory instruments, built on Spark.

The library turns instrument activity logs (plate readers that log one error
code per well, and code-list analysers that log a comma-separated list of
codes per test) plus four reference tables (instruments, sites, assays and the
error catalogue) into quality reports. Every job is a plain function from
DataFrames to a DataFrame, so the same code runs on a laptop or a cluster.

Subpackages:

* ``functions``  - column expressions (model names, plate and well ids, dates).
* ``operators``  - reusable relational building blocks (size-checked lookup
  joins, first-row-per-key, dense ordered ids, distinct-well counting).
* ``sources``    - table loading, CSV in and out, JDBC and catalog snapshots,
  atomic publishing of reports.
* ``plans``      - the reports themselves.
* ``streaming``  - Structured Streaming versions of the reports.
"""

__version__ = "0.1.0"
