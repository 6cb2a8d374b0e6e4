"""Inputs shared by the jobs: the captured feeds, decoded, and the computed matches.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds the input
tables as ``<name>.parquet``, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geomatch.operators.matching import match_nearby
from geomatch.session import table_path
from geomatch.sources.feeds import decode, read_feed, store_decoded, DecodedFeed


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_feed(spark, table_path(data_dir, name))


def positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid pings of the position feed, one per message."""
    return decode(feed(spark, data_dir, "position_feed"), "position_feed")


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ride requests of the request feed, one per message."""
    return decode(feed(spark, data_dir, "request_feed"), "request_feed")


def archived_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid messages of the archived match feed as flat rows."""
    return decode(feed(spark, data_dir, "match_feed"), "match_feed")


def matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The service's matches of the captured feeds."""
    return match_nearby(requests(spark, data_dir), positions(spark, data_dir))


def stored_feed(spark: SparkSession, data_dir: str, name: str, path: str) -> DecodedFeed:
    """Decode a feed once, writing its typed rows and quarantine under ``path``."""
    return store_decoded(spark, feed(spark, data_dir, name), name, path)
