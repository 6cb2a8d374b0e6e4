"""Jobs on dispatch, on what a change of the match rule would bring, and on the use of the fleet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geomatch.operators import dispatch
from geomatch.operators.matching import match_nearby
from geomatch.plans.common import archived_matches, matches, positions, requests, stored_feed
from geomatch.session import RunDir


def assign_taxis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One taxi for each request and one request at a time for each taxi, closest pairs first."""
    return dispatch.assign_taxis(matches(spark, data_dir))


def compare_match_runs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What newly computed matches miss or add against the archived ones."""
    return dispatch.compare_match_runs(archived_matches(spark, data_dir), matches(spark, data_dir))


def match_rule_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests that would find a taxi under other radii and waiting times, per cell."""
    run = RunDir(spark, "match_rule_coverage")
    req = stored_feed(spark, data_dir, "request_feed", run.path("requests")).valid
    return dispatch.match_rule_coverage(req, positions(spark, data_dir))


def taxi_shift_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time online, distance driven and requests within reach, per taxi shift."""
    run = RunDir(spark, "taxi_shift_report")
    pos = stored_feed(spark, data_dir, "position_feed", run.path("positions")).valid
    return dispatch.taxi_shift_report(pos, match_nearby(requests(spark, data_dir), pos))
