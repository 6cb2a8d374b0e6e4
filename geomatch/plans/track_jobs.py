"""Jobs over recorded track files: loading, per-file report, replay as a feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geomatch.plans.common import table
from geomatch.session import RunDir
from geomatch.sources import messages, tracks
from pyspark.sql import functions as F


def track_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "track_files").select("path", "body")


def load_tracks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.load_tracks(track_files(spark, data_dir))


def track_file_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tracks.track_file_report(track_files(spark, data_dir))


def track_replay_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay track files as position messages written to the position folder."""
    run = RunDir(spark, "track_replay_publish")
    loaded = tracks.load_tracks(track_files(spark, data_dir))
    key, value = messages.position_message(F.col("taxi_id"), F.col("lon"), F.col("lat"))
    out = loaded.select("path", "line_no", key.alias("key"), value.alias("value"), F.col("ts").alias("timestamp"))
    path = run.path("taxi-positions")
    messages.write_messages(out, path)
    return spark.read.parquet(path)
