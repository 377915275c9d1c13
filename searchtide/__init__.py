"""searchtide: keyword search-interest analytics on Spark.

Loads keyword catalogs and collected interest series into a deduplicated
fact table, and computes rankings, peak months, keyword-by-month matrices
and year comparisons with DataFrame operations, so every report is a
handful of Spark jobs however many keywords there are.

Layout:
  functions/  Column expressions (dates, category names, keyword clean-up).
  sources/    Readers and writers: catalog, fact tables, reports, JDBC.
  operators/  DataFrame -> DataFrame building blocks (aggregates, rankings,
              catalog reshaping, series selection, deduplication, ids).
  plans/      End-to-end loads and reports composed from the operators, and
              jobs that run them over a directory of tables.
  streaming/  Structured Streaming versions of the loads and aggregates.
"""

__version__ = "0.1.0"
