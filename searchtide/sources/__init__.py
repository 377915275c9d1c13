"""Readers and writers: the keyword catalog, fact tables, logs, reports, JDBC."""

from searchtide.sources.catalog import read_catalog
from searchtide.sources.jdbc import read_trends_jdbc, write_trends_jdbc
from searchtide.sources.logs import read_observations, read_requests, read_responses
from searchtide.sources.reports import write_report, write_report_by_category, write_rows

__all__ = [
    "read_catalog",
    "read_observations",
    "read_requests",
    "read_responses",
    "read_trends_jdbc",
    "write_report",
    "write_report_by_category",
    "write_rows",
    "write_trends_jdbc",
]
