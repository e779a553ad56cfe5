"""Audited table loads and table-level lineage processing on Spark.

Two kinds of work live here:

* loading the result of a query into a keyed, year-partitioned catalog table
  with a gapless surrogate key, audit columns and latest-version deduplication;
* turning a log of execution-plan messages into lineage edges, rejects,
  schema records and requests for a metadata catalog, as batch or streaming
  DataFrame jobs.

Every operator takes and returns DataFrames; jobs take their input and output
locations as arguments.
"""

__version__ = "0.1.0"
