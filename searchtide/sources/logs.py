"""The collector's request log, the service's answers and the series archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from searchtide.schema import OBSERVATION_SCHEMA, REQUEST_SCHEMA, RESPONSE_SCHEMA


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """One row per request sent: keywords, timeframe, region, category, property."""
    return spark.read.schema(REQUEST_SCHEMA).parquet(path)


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """One row per request and point in time, with a value per requested keyword."""
    return spark.read.schema(RESPONSE_SCHEMA).parquet(path)


def read_observations(spark: SparkSession, path: str) -> DataFrame:
    """The long archive of collected series: keyword, ts, value, geo, cat, gprop."""
    return spark.read.schema(OBSERVATION_SCHEMA).parquet(path)
