"""A location history that is loaded often and merged now and then, while others read it.

Every load writes a folder of its own, and merging writes one folder in place of
several. What counts is the log beside them: a load or a merge ends by adding one small
file to it, which appears at once or not at all. Readers take the folders that the log
names, so they see each row once before, during and after a merge, and a run that stops
half-way leaves nothing behind that a reader looks at. Replaced folders are kept, since
someone may still be reading them; remove them by your own rules.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomatch.functions.geo import with_geohash
from geomatch.operators.history import append_history, read_history, to_store

FILE_BYTES = 128 << 20
# Small row groups, ordered in space, let a search skip most of a file.
ROW_GROUP_BYTES = 8 << 20
# Cells of this geohash length, about 5 m, follow a space-filling curve when sorted by name.
CURVE_PRECISION = 9


def _new_folder() -> str:
    return f"load={uuid.uuid4().hex}"


def _log(spark: SparkSession, path: str, folder: str, replaces: list[str]) -> None:
    row = spark.createDataFrame([(folder, replaces)], "folder string, replaces array<string>")
    row.coalesce(1).write.mode("append").parquet(f"{path}/log")


def live_folders(spark: SparkSession, path: str) -> list[str]:
    """Folders that make up the history now: one for each load since the last merge, and that merge's own.

    Should two merges have replaced the same folder, the first by name counts, for every reader alike.
    """
    entries = sorted(spark.read.schema("folder string, replaces array<string>").parquet(f"{path}/log").collect())
    names, gone, idle = {e.folder for e in entries}, set(), set()
    for entry in entries:
        if entry.replaces and (gone & set(entry.replaces)):
            idle.add(entry.folder)
        else:
            gone.update(entry.replaces)
    return sorted(names - gone - idle)


def add_rows(history: DataFrame, path: str) -> None:
    """Append rows to the history at ``path``. Several loads may run at once, also during a merge."""
    folder = _new_folder()
    append_history(history, f"{path}/{folder}")
    _log(history.sparkSession, path, folder, [])


def read_merged(spark: SparkSession, path: str) -> DataFrame:
    """The history as it stands; lookups take it like any other."""
    return read_history(spark, path, live_folders(spark, path))


def merge_files(spark: SparkSession, path: str, file_bytes: int = FILE_BYTES, row_group_bytes: int = ROW_GROUP_BYTES) -> None:
    """Write the history anew, one file for each day and key, and one more for every full ``file_bytes`` of them.

    The rows of a busy key are dealt to its files, and so to several tasks. Inside
    a file, rows follow a space-filling curve.
    """
    folders, merged = live_folders(spark, path), _new_folder()
    if not folders:
        return
    stored = read_merged(spark, path)
    files = stored.select("day", "key_partition", "_metadata.file_path", "_metadata.file_size").distinct()
    sizes = files.groupBy("day", "key_partition").agg((F.floor(F.sum("file_size") / file_bytes) + 1).alias("files"))
    named = sizes.select(F.col("day").alias("_day"), F.col("key_partition").alias("_key"), "files")
    rows = stored.join(named, F.col("day").eqNullSafe(F.col("_day")) & (F.col("key_partition") == F.col("_key")))
    rows = with_geohash(rows, "lon", "lat", "place", CURVE_PRECISION).withColumn("file", F.pmod(F.xxhash64("ts_ms", "value"), "files"))
    dealt = to_store(rows, "place", "file").repartition("day", "key", "file").sortWithinPartitions("day", "key", "place", "ts_ms")
    dealt.drop("place", "file").write.option("parquet.block.size", row_group_bytes).partitionBy("day", "key").parquet(f"{path}/{merged}")
    _log(spark, path, merged, folders)
