"""Loads and merges of a lasting history, as its readers see it."""

import glob
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from geomatch.operators import history, merged_history

DAY = 86_400_000
PROBES_DDL = "probe_id long, key string, t_from_ms long, t_to_ms long, lon double, lat double, radius_m double"


def rows(frame):
    return Counter(tuple(r) for r in frame.select(history.HISTORY_COLUMNS).collect())


def test_readers_see_every_row_once_whatever_happens(spark, scratch, monkeypatch):
    log = [(random.choice(["a", "", None, "b"]), i * DAY // 9, "v", None if i % 7 == 0 else 1.0, 2.0) for i in range(40)] + [("a", 5, "twice", 1.0, 1.0)] * 2
    for i in range(4):
        merged_history.add_rows(spark.createDataFrame(log[i::4], history.HISTORY_DDL), scratch)
    assert rows(merged_history.read_merged(spark, scratch)) == Counter(log)
    reader = merged_history.read_merged(spark, scratch)

    with monkeypatch.context() as stopped:  # a merge that ends before its last step
        stopped.setattr(merged_history, "_log", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            merged_history.merge_files(spark, scratch)
    assert rows(merged_history.read_merged(spark, scratch)) == Counter(log)

    old = merged_history.live_folders(spark, scratch)
    merged_history.merge_files(spark, scratch)
    merged_history._log(spark, scratch, "load=rival", old[:2])  # another merge of the same folders that ended later
    assert len(merged_history.live_folders(spark, scratch)) == 1
    assert rows(merged_history.read_merged(spark, scratch)) == rows(reader) == Counter(log)
    files = merged_history.read_merged(spark, scratch).groupBy("day", "key_partition").agg(history.F.count_distinct("_metadata.file_path").alias("n"))
    assert {r.n for r in files.collect()} == {1}
    merged_history.add_rows(spark.createDataFrame([("new", 1, "v", None, None)], history.HISTORY_DDL), scratch)
    assert rows(merged_history.read_merged(spark, scratch)) == Counter([*log, ("new", 1, "v", None, None)])


def test_a_small_circle_skips_most_row_groups(spark, scratch):
    # Made-up pings all over a city within one day.
    chance = random.Random(1)
    log = [("u33d", chance.randrange(DAY), chance.randbytes(200).hex(), chance.uniform(13.2, 13.6), chance.uniform(52.4, 52.6)) for _ in range(20_000)]
    frame = spark.createDataFrame(log, history.HISTORY_DDL)
    merged_history.add_rows(frame, scratch)
    merged_history.merge_files(spark, scratch, row_group_bytes=200_000)
    merged = merged_history.read_merged(spark, scratch)
    probe = spark.createDataFrame([(1, None, 0, DAY, 13.4, 52.5, 500.0)], PROBES_DDL)
    found = history.lookup_radius_all_keys(merged, probe)
    assert rows(found) == rows(history.lookup_radius_all_keys(frame, probe)) and found.count() > 10
    spark.conf.set("spark.sql.maxMetadataStringLength", 2000)
    found = history.lookup_radius_all_keys(merged, probe)
    plan = found._jdf.queryExecution().toString()
    assert "GreaterThanOrEqual(lat,52.49" in plan and "LessThanOrEqual(lon,13.40" in plan
    folder = merged_history.live_folders(spark, scratch)[0]
    groups = read = 0
    for file in glob.glob(f"{scratch}/{folder}/**/*.parquet", recursive=True):
        about = pq.ParquetFile(file)
        lon, lat = (about.schema_arrow.get_field_index(c) for c in ("lon", "lat"))
        for i in range(about.num_row_groups):
            x, y = (about.metadata.row_group(i).column(c).statistics for c in (lon, lat))
            groups += 1
            read += x.min <= 13.408 and x.max >= 13.392 and y.min <= 52.505 and y.max >= 52.495
    assert groups >= 8 and read <= groups / 2
