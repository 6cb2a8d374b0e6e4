"""Jobs over the captured feeds: decoding, quarantine, validation, publishing, pings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomatch.functions.geo import BUFFER_RADIUS_M
from geomatch.operators import cells, reports, sequences, views
from geomatch.operators.forecast import forecast_last_week, hourly_requests
from geomatch.operators.release import weekly_request_areas
from geomatch.operators.simplify import simplify_tracks
from geomatch.plans.common import feed, positions, requests, stored_feed, table
from geomatch.session import RunDir
from geomatch.sources import feeds, messages, posts

FEEDS = ("position_feed", "request_feed", "match_feed")


class BadInputError(RuntimeError):
    """Raised when a run is asked to fail on invalid messages and finds some."""


class InvalidMessageError(BadInputError):
    """The first invalid message of a feed that has to be valid throughout."""

    def __init__(self, feed_name: str, partition: int, offset: int, ts, reason: str):
        super().__init__(f"{feed_name}: invalid message at partition {partition}, offset {offset}: {reason}")
        self.partition, self.offset, self.ts, self.reason = partition, offset, ts, reason


def publish_valid_positions(spark: SparkSession, data_dir: str, path: str) -> None:
    """Decode the position feed into ``path`` if all its messages are valid.

    Otherwise nothing is written there, and the invalid message with the
    smallest partition and offset is raised as ``InvalidMessageError``.
    """
    run = RunDir(spark, "strict_ingest_positions")
    decoded = stored_feed(spark, data_dir, "position_feed", run.path("decoded"))
    bad = decoded.rejects.agg(F.min(F.struct("partition", "offset", "timestamp", "reason")).alias("first")).first().first
    if bad:
        raise InvalidMessageError("position_feed", *bad)
    decoded.valid.write.parquet(path)


def strict_ingest_positions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the positions if all messages are valid; return the message that prevented it, if any."""
    failed = []
    try:
        publish_valid_positions(spark, data_dir, RunDir(spark, "strict_ingest_positions").path("positions"))
    except InvalidMessageError as e:
        failed = [(e.partition, e.offset, e.ts, e.reason)]
    return spark.createDataFrame(failed, "partition int, offset bigint, ts timestamp, reason string")


def ingest_positions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the position feed; write typed pings and the quarantine; return the pings."""
    run = RunDir(spark, "ingest_positions")
    return stored_feed(spark, data_dir, "position_feed", run.path("positions")).valid


def ingest_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the request feed; write typed requests and the quarantine; return the requests."""
    run = RunDir(spark, "ingest_requests")
    return stored_feed(spark, data_dir, "request_feed", run.path("requests")).valid


def ingest_matches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the archived match feed to a flat table (buffer in metres)."""
    run = RunDir(spark, "ingest_matches")
    return stored_feed(spark, data_dir, "match_feed", run.path("matches")).valid


def classified_feeds(spark: SparkSession, data_dir: str) -> list[tuple[str, DataFrame]]:
    return [(name, feeds.CLASSIFIERS[name][0](feed(spark, data_dir, name))) for name in FEEDS]


def validation_report(spark: SparkSession, data_dir: str, fail_on_invalid: bool = False) -> DataFrame:
    """Messages per feed and validation outcome; optionally fail on any invalid one."""
    parts = [feeds.validation_counts(c, name) for name, c in classified_feeds(spark, data_dir)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    if fail_on_invalid:
        # Stored first, so the feeds are classified once for both the check and the result.
        path = RunDir(spark, "feed_validation").path("counts")
        out.write.mode("overwrite").parquet(path)
        out = spark.read.schema("feed string, reason string, messages bigint").parquet(path)
        bad = out.where(F.col("reason") != "ok").agg(F.sum("messages")).first()[0]
        if bad:
            raise BadInputError(f"{bad} invalid messages in the captured feeds")
    return out


def feed_validation_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation_report(spark, data_dir)


def feed_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quarantine of all three feeds and return it."""
    run = RunDir(spark, "feed_rejects")
    parts = [feeds.rejects(c, name) for name, c in classified_feeds(spark, data_dir)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    path = run.path("rejects")
    out.write.mode("overwrite").partitionBy("feed").parquet(path)
    return spark.read.schema(
        "partition int, offset bigint, reason string, raw_key string, raw_value string, "
        "timestamp timestamp, feed string"
    ).parquet(path).select("feed", "partition", "offset", "reason", "raw_key", "raw_value", "timestamp")


def late_arrival_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = [
        feed(spark, data_dir, name).select(F.lit(name).alias("feed"), "partition", "offset", "timestamp")
        for name in FEEDS
    ]
    msgs = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return sequences.late_arrival_report(msgs)


def publish_positions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid pings back out as position messages, written to a folder."""
    run = RunDir(spark, "publish_positions")
    out = messages.publish_positions(positions(spark, data_dir))
    path = run.path("taxi-positions")
    messages.write_messages(out, path)
    return spark.read.parquet(path)


def publish_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rider posts to request messages; invalid posts are quarantined."""
    run = RunDir(spark, "publish_requests")
    raw = table(spark, data_dir, "ride_posts")
    classified = posts.classify_posts(raw)
    classified.write.mode("overwrite").partitionBy("reason").parquet(run.path("posts"))
    stored = spark.read.schema(
        "post_id bigint, received_at timestamp, body string, person_id string, lon double, lat double, "
        "reason string"
    ).parquet(run.path("posts"))
    valid = stored.where(F.col("reason") == "ok").select(
        "post_id", "person_id", F.col("received_at").alias("ts"), "lon", "lat"
    )
    out = messages.publish_requests(valid, keep=("post_id",))
    path = run.path("ride-requests")
    messages.write_messages(out, path)
    return spark.read.parquet(path).select("post_id", "person_id", "key", "value", "timestamp")


def key_by_cell_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cells.key_by_cell(positions(spark, data_dir))


def buffer_points_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cells.buffer_points(requests(spark, data_dir))


def cover_cells_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.request_cover(requests(spark, data_dir), BUFFER_RADIUS_M)


def cover_fanout_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cover_fanout_stats(reports.request_cover(requests(spark, data_dir), BUFFER_RADIUS_M))


def cell_load_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cell_load_report(positions(spark, data_dir), requests(spark, data_dir))


def supply_demand_per_cell_hour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.supply_demand_per_cell_hour(positions(spark, data_dir), requests(spark, data_dir))


def approx_distinct_taxis_per_cell_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_distinct_taxis_per_cell_day(positions(spark, data_dir))


def latest_positions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return views.latest_positions(positions(spark, data_dir))


def dedupe_resent_positions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sequences.dedupe_resent_positions(positions(spark, data_dir))


def collapse_repeated_pings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sequences.collapse_repeated_pings(positions(spark, data_dir))


def taxi_distance_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sequences.taxi_distance_daily(positions(spark, data_dir))


def taxi_dwell_per_cell_hour_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taxi time per cell and hour from consecutive pings, gaps over five minutes left out."""
    return sequences.taxi_dwell_per_cell_hour(positions(spark, data_dir))


def release_request_areas_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly ride demand per area for open data, each figure from ten riders at least."""
    return weekly_request_areas(requests(spark, data_dir))


def forecast_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ride requests per cell and hour of the last week, as forecast from the weeks before and as they came."""
    path = RunDir(spark, "forecast_requests").path("hourly")
    hourly_requests(requests(spark, data_dir)).write.parquet(path)
    return forecast_last_week(spark.read.parquet(path))


def simplify_taxi_tracks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pings that still tell to within 25 m where every taxi was."""
    return simplify_tracks(positions(spark, data_dir))
