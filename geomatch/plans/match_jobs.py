"""Jobs that match requests with taxis, and the views and reports built on matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomatch.functions.geo import BUFFER_RADIUS_M
from geomatch.operators import cells, reports, views
from geomatch.operators.joins import geohash_cover_join, radius_join
from geomatch.operators.matching import (
    MATCH_AFTER_MS,
    MATCH_BEFORE_MS,
    MATCH_COLUMNS,
    as_people,
    as_taxis,
    match_in_buffer,
    match_nearby,
)
from geomatch.operators.nearest import nearest_pings
from geomatch.plans.common import archived_matches, matches, positions, requests, stored_feed
from geomatch.plans.feed_jobs import BadInputError
from geomatch.session import RunDir
from geomatch.sources import messages

# How far the nearest taxi may be.
NEAREST_MAX_M = 50_000.0

# Instant at which the rider map is shown by the as-of view.
AS_OF_DEFAULT = "2026-05-10T12:00:00Z"


def _write_matches(spark: SparkSession, flat: DataFrame, run: RunDir) -> DataFrame:
    """Append matches to the match folder, each row both as a message and as columns; return the columns."""
    path = run.path("ride-matches")
    messages.write_messages(messages.publish_matches(flat, keep=MATCH_COLUMNS), path)
    return spark.read.parquet(path).select(*MATCH_COLUMNS)


def match_nearby_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The service in batch: decode both feeds, match, store matches and their messages."""
    run = RunDir(spark, "match_nearby")
    req = stored_feed(spark, data_dir, "request_feed", run.path("requests")).valid
    pos = stored_feed(spark, data_dir, "position_feed", run.path("positions")).valid
    return _write_matches(spark, match_nearby(req, pos), run)


def match_in_buffer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return match_in_buffer(requests(spark, data_dir), positions(spark, data_dir))


def radius_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests against pings within 1,000 m over the following minute."""
    pairs = radius_join(
        as_people(requests(spark, data_dir)), as_taxis(positions(spark, data_dir)),
        radius_m=1_000.0, before_ms=0, after_ms=60_000,
        left_point=("person_lon", "person_lat"), right_point=("taxi_lon", "taxi_lat"),
        left_ts="person_ts", right_ts="taxi_ts",
    )
    return pairs.select("person_partition", "person_offset", "taxi_partition", "taxi_offset", "distance_m")


def interval_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests' buffer cells against pings' cells within 120 s either way."""
    pairs = geohash_cover_join(
        as_people(requests(spark, data_dir)), as_taxis(positions(spark, data_dir)),
        cover_radius_m=BUFFER_RADIUS_M, before_ms=120_000, after_ms=120_000,
        left_point=("person_lon", "person_lat"), right_point=("taxi_lon", "taxi_lat"),
        left_ts="person_ts", right_ts="taxi_ts",
    )
    return pairs.select("geohash", "person_partition", "person_offset", "taxi_partition", "taxi_offset")


def publish_matches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    run = RunDir(spark, "publish_matches")
    path = run.path("ride-matches")
    messages.write_messages(messages.publish_matches(matches(spark, data_dir)), path)
    return spark.read.parquet(path)


def match_feeds_batch_job(spark: SparkSession, data_dir: str, fail_on_invalid: bool = False) -> DataFrame:
    """End to end: decode and quarantine both feeds, write validation counts, match,
    and append match messages keyed by the taxi's cell."""
    run = RunDir(spark, "match_feeds_batch")
    req = stored_feed(spark, data_dir, "request_feed", run.path("requests"))
    pos = stored_feed(spark, data_dir, "position_feed", run.path("positions"))
    counts = _stored_counts(req, "request_feed").unionByName(_stored_counts(pos, "position_feed"))
    counts.write.mode("overwrite").parquet(run.path("validation"))
    if fail_on_invalid:
        bad = spark.read.parquet(run.path("validation")).where(F.col("reason") != "ok").count()
        if bad:
            raise BadInputError(f"{bad} invalid messages in the captured feeds")
    path = run.path("ride-matches")
    messages.write_messages(messages.publish_matches(match_nearby(req.valid, pos.valid)), path)
    return spark.read.parquet(path)


def _stored_counts(decoded, name: str) -> DataFrame:
    valid = decoded.valid.select(F.lit("ok").alias("reason"))
    bad = decoded.rejects.select("reason")
    return valid.unionByName(bad).groupBy("reason").agg(F.count(F.lit(1)).alias("messages")).select(
        F.lit(name).alias("feed"), "reason", "messages"
    )


def legacy_buffer_match_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The older job end to end: buffer-circle rule, written as match messages."""
    run = RunDir(spark, "legacy_buffer_match")
    req = stored_feed(spark, data_dir, "request_feed", run.path("requests")).valid
    pos = stored_feed(spark, data_dir, "position_feed", run.path("positions")).valid
    path = run.path("ride-matches")
    messages.write_messages(messages.publish_matches(match_in_buffer(req, pos)), path)
    return spark.read.parquet(path)


def filter_contained_job(spark: SparkSession, data_dir: str) -> DataFrame:
    kept = cells.filter_contained(archived_matches(spark, data_dir))
    return kept.select("partition", "offset", "person_id", "taxi_id", "buffer_m", "distance_m")


def live_candidates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.live_candidates(matches(spark, data_dir))


def live_candidates_as_of_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.live_candidates(matches(spark, data_dir), as_of=AS_OF_DEFAULT)


def unmatched_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    req = requests(spark, data_dir)
    return views.unmatched_requests(req, match_nearby(req, positions(spark, data_dir)))


def request_match_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    req = requests(spark, data_dir)
    return views.request_match_summary(req, match_nearby(req, positions(spark, data_dir)))


def request_wait_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.request_wait_histogram(request_match_summary_job(spark, data_dir))


def nearest_taxi_per_request_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.nearest_taxi_per_request(matches(spark, data_dir))


def nearest_taxi_expanding_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest ping up to 50 km for requests with no match; both feeds decoded once and stored."""
    run = RunDir(spark, "nearest_taxi_expanding")
    req = stored_feed(spark, data_dir, "request_feed", run.path("requests")).valid
    pos = stored_feed(spark, data_dir, "position_feed", run.path("positions")).valid
    # Stored, so that the match join runs once and not again for each level of the search.
    views.unmatched_requests(req, match_nearby(req, pos)).write.parquet(run.path("unmatched"))
    people = as_people(spark.read.parquet(run.path("unmatched")))
    found = nearest_pings(people, as_taxis(pos), NEAREST_MAX_M, MATCH_BEFORE_MS, MATCH_AFTER_MS)
    return found.withColumnsRenamed({"person_partition": "partition", "person_offset": "offset"})


def matches_per_cell_hour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.matches_per_cell_hour(matches(spark, data_dir))


def taxi_match_counts_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.taxi_match_counts_daily(matches(spark, data_dir))


def approx_match_distance_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_match_distance_quantiles(matches(spark, data_dir))


def match_feed_cell_hour_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.matches_per_cell_hour(archived_matches(spark, data_dir))


MERGED_COLUMNS = ["geohash", "person_id", "person_lon", "person_lat", "taxi_id", "taxi_lon", "taxi_lat", "match_ts"]


def merge_matches(*feeds_by_source: tuple[str, DataFrame]) -> DataFrame:
    """UNION ALL of match tables on their shared columns, tagged with their source."""
    parts = [df.select(F.lit(src).alias("source"), *MERGED_COLUMNS) for src, df in feeds_by_source]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def merge_matches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_matches(("archive", archived_matches(spark, data_dir)), ("computed", matches(spark, data_dir)))




def request_fulfilment_per_cell_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of requests per request cell and day that got at least one candidate taxi."""
    req = requests(spark, data_dir)
    return reports.request_fulfilment_per_cell_day(req, match_nearby(req, positions(spark, data_dir)))
