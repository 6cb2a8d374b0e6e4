"""Jobs over the location history: appending, archiving feeds, and lookups."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geomatch.functions.geo import utc_day, with_geohash
from geomatch.operators import history, merged_history
from geomatch.operators.rematch import rematch_history
from geomatch.plans.common import feed, table
from geomatch.session import RunDir
from geomatch.sources.feeds import CLASSIFIERS, one_per_offset


def location_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(history.HISTORY_DDL).parquet(f"{data_dir}/location_log.parquet")


def probes(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "history_probes")


def append_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the location log to a fresh history table and return its contents."""
    run = RunDir(spark, "append_history")
    path = run.path("history")
    history.append_history(location_log(spark, data_dir), path)
    return history.read_history(spark, path).select(*history.HISTORY_COLUMNS, "day")


def compact_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the location log in ten runs, merge the many small files, and report every day's rows and files."""
    path, log = RunDir(spark, "compact_history").path("history"), location_log(spark, data_dir)
    for digit in range(10):
        merged_history.add_rows(log.where(F.pmod("ts_ms", F.lit(10)) == digit), path)
    files = lambda rows, name: rows.groupBy("day").agg(F.count_distinct("_metadata.file_path").alias(name))
    before = files(merged_history.read_merged(spark, path), "files_before")
    merged_history.merge_files(spark, path)
    merged = merged_history.read_merged(spark, path)
    counts = merged.groupBy("day").agg(
        F.count("*").alias("stored_rows"), F.count_if(F.col("lon").isNotNull() & F.col("lat").isNotNull()).alias("with_point"),
        F.count_distinct("key").alias("keys"),
    )
    return counts.join(before, "day").join(files(merged, "files_after"), "day")


ARCHIVE_DDL = (
    "kind string, ts_ms bigint, value string, lon double, lat double, partition int, offset bigint, "
    "day date, key string"
)
ARCHIVE_COLUMNS = ["kind", "key", "ts_ms", "value", "lon", "lat", "partition", "offset"]


def archive_rows(spark: SparkSession, data_dir: str, during: Column | None = None) -> DataFrame:
    """Every valid ping and request as a history row keyed by its cell, one per message.

    The value is the message text unchanged. ``during`` limits the messages by
    their envelope, and so what is read. Invalid messages are left out (the feed
    jobs quarantine them).
    """
    parts = []
    for kind, name in (("position", "position_feed"), ("request", "request_feed")):
        # One pass per feed: the classification keeps each message's text, so
        # valid rows carry their value without reading the feed a second time.
        classify, columns, _ = CLASSIFIERS[name]
        messages = feed(spark, data_dir, name)
        valid = classify(messages if during is None else messages.where(during)).where(F.col("reason") == "ok")
        typed = one_per_offset(valid.select(*columns, F.col("raw_value").alias("value")))
        parts.append(with_geohash(typed, out="key").select(
            F.lit(kind).alias("kind"), "key", F.unix_millis(F.col("ts")).alias("ts_ms"), "value", "lon", "lat", "partition", "offset",
        ))
    return history.with_day(parts[0].unionByName(parts[1]))


def _append_archive(rows: DataFrame, path: str) -> None:
    (rows.hint("rebalance", "day", "key").sortWithinPartitions("day", "key", "ts_ms")
     .write.mode("append").partitionBy("day", "key").parquet(path))


def location_history_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every valid ping and request, keyed by its cell, into the history.

    The archive also keeps the kind of record and the message's partition and offset.
    """
    path = RunDir(spark, "location_history_archive").path("history")
    _append_archive(archive_rows(spark, data_dir), path)
    return spark.read.schema(ARCHIVE_DDL).parquet(path).select(*ARCHIVE_COLUMNS)


def archive_week(spark: SparkSession, data_dir: str, path: str, monday: date) -> None:
    """Add a week's valid pings and requests to the lasting history at ``path``.

    Only messages that the history lacks are added, so a run may be repeated,
    also after it failed half-way. A week has a folder of its own, partitioned by
    day and key, so a run reads back no more than its own week.
    """
    start = datetime.combine(monday, time(), timezone.utc)
    during = (F.col("timestamp") >= F.lit(start)) & (F.col("timestamp") < F.lit(start + timedelta(days=7)))
    rows, own = archive_rows(spark, data_dir, during), f"{path}/week={monday}"
    _append_archive(rows.limit(0), own)  # so that the folder can be read in the first run, too
    message = ["kind", "partition", "offset"]
    stored = spark.read.schema(ARCHIVE_DDL).parquet(own).select(message)
    _append_archive(rows.join(stored, message, "left_anti").select(rows.columns), own)


def weekly_history_runs_job(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Grow the history at ``path`` week by week, each week's run repeated as after a failure.

    Returns what every week added, and the history's size after it. Without a
    ``path``, a new history is made under the checkpoint folder.
    """
    path = path or RunDir(spark, "weekly_history").path("history")
    week = lambda day: F.next_day(F.date_sub(day, 7), "Mon").alias("week")
    names = ("position_feed", "request_feed")
    days = [feed(spark, data_dir, name).select(week(utc_day(F.col("timestamp")))).distinct() for name in names]
    sizes = []
    for row in sorted(days[0].union(days[1]).distinct().collect()):
        for _ in range(2):
            archive_week(spark, data_dir, path, row.week)
        sizes.append((row.week, spark.read.schema(f"{ARCHIVE_DDL}, week date").parquet(path).count()))
    if not sizes:
        return spark.createDataFrame([], "week date, positions long, requests long, total_rows long")
    stored = spark.read.schema(f"{ARCHIVE_DDL}, week date").parquet(path)
    kinds = [F.count_if(F.col("kind") == kind).alias(f"{kind}s") for kind in ("position", "request")]
    return stored.groupBy("week").agg(*kinds).join(spark.createDataFrame(sizes, "week date, total_rows long"), "week")


def lookup_time_range_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.lookup_time_range(location_log(spark, data_dir), probes(spark, data_dir))


def lookup_radius_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.lookup_radius(location_log(spark, data_dir), probes(spark, data_dir))


def lookup_radius_all_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.lookup_radius_all_keys(location_log(spark, data_dir), probes(spark, data_dir))


def history_probe_hit_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.probe_hit_counts(location_log(spark, data_dir), probes(spark, data_dir))


def rematch_from_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The service's matches rebuilt from the stored location history alone."""
    return rematch_history(location_log(spark, data_dir))
