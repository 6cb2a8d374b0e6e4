"""Jobs that write messages: decoding what they write gives back the rows they encoded."""
from pyspark.sql import functions as F

from geomatch.plans import common, match_jobs, track_jobs
from geomatch.operators.matching import match_in_buffer
from geomatch.sources.feeds import classify_matches, classify_positions

MATCH_FIELDS = ["geohash", "person_id", "person_lon", "person_lat", "taxi_id", "taxi_lon", "taxi_lat", "match_ts"]
PAIR_KEY = ["person_partition", "person_offset", "taxi_partition", "taxi_offset"]


def _as_envelope(messages):
    """Written messages as feed rows, each under an offset of its own."""
    return messages.select(
        *[c for c in messages.columns if c not in ("key", "value", "timestamp")],
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"),
        F.lit("out").alias("topic"), F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"), "timestamp", F.lit(0).alias("timestamp_type"),
    )


def _decoded_matches(messages):
    env = _as_envelope(messages)
    decoded = classify_matches(env.drop(*PAIR_KEY)).select("offset", "reason", *MATCH_FIELDS, "buffer_m")
    return env.select("offset", *PAIR_KEY).join(decoded, "offset").drop("offset")


def _same_pairs(decoded, matches, buffer_m):
    assert decoded.where(F.col("reason") != "ok").count() == 0
    assert decoded.where(F.abs(F.col("buffer_m") - buffer_m) > 1e-3).count() == 0
    got = sorted(tuple(r) for r in decoded.select(*PAIR_KEY, *MATCH_FIELDS).collect())
    want = sorted(tuple(r) for r in matches.select(*PAIR_KEY, *MATCH_FIELDS).collect())
    assert len(got) == len(want) > 0
    for g, w in zip(got, want):
        assert g[:6] == w[:6] and g[8] == w[8] and g[-1] == w[-1]
        assert all(abs(a - b) < 1e-9 for a, b in zip(g[6:8] + g[9:11], w[6:8] + w[9:11]))


def test_match_feeds_batch_messages_decode_to_the_matches(spark, data_root):
    d = f"{data_root}/sf0.001"
    out = match_jobs.match_feeds_batch_job(spark, d)
    _same_pairs(_decoded_matches(out), common.matches(spark, d), 9266.257)


def test_legacy_job_messages_decode_to_the_buffer_matches(spark, data_root):
    d = f"{data_root}/sf0.001"
    out = match_jobs.legacy_buffer_match_job(spark, d)
    want = match_in_buffer(common.requests(spark, d), common.positions(spark, d))
    _same_pairs(_decoded_matches(out), want, 9266.257)


def test_track_replay_messages_decode_to_the_loaded_tracks(spark, data_root):
    d = f"{data_root}/sf0.001"
    out = track_jobs.track_replay_publish_job(spark, d)
    env = _as_envelope(out)
    decoded = classify_positions(env.drop("path", "line_no")).select("offset", "reason", "taxi_id", "ts", "lon", "lat")
    back = env.select("offset", "path", "line_no").join(decoded, "offset")
    assert back.where(F.col("reason") != "ok").count() == 0
    got = sorted(tuple(r) for r in back.select("path", "line_no", "taxi_id", "ts", "lon", "lat").collect())
    want = sorted(tuple(r) for r in track_jobs.load_tracks_job(spark, d)
                  .select("path", "line_no", "taxi_id", "ts", "lon", "lat").collect())
    assert got == want and len(got) > 0


def _two_alike(spark):
    """Two matches of equal content that stem from a ping sent twice, made up for the test."""
    row = "'u09t' geohash, '{0}' person_id, 2.1 person_lon, 48.1 person_lat, 0 person_partition, 5L person_offset, '{1}' taxi_id, " \
          "2.2 taxi_lon, 48.2 taxi_lat, 1 taxi_partition, {2}L taxi_offset, 9266.257 buffer_m, timestamp_millis(1000) match_ts"
    ids = ("20dbebf0-4f47-4586-855f-e7dd5c1f5b5e", "30dbebf0-4f47-4586-855f-e7dd5c1f5b5e")
    return spark.sql(" UNION ALL ".join("SELECT " + row.format(*ids, offset) for offset in (7, 8)))
