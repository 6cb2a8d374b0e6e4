import random

from geomatch.functions.geo import BUFFER_RADIUS_M
from geomatch.operators import history
from geomatch.sources.tracks import load_track_dir, load_tracks, read_track_dir, track_file_report

B = (-122.121017456055, 37.7742691040039)
TS = 12345678500


def test_time_and_radius_lookups(spark, scratch):
    rows = [("9q9n", TS, "SomeValue", None, None), ("s000", TS, "v2", 0.04312, 0.06121),
            ("s000", TS, "v2", 0.04312, 0.06121), ("s000", TS + 10_000, "late", 0.04312, 0.06121),
            ("7zzz", TS, "other-key", 0.0431, 0.0612)]
    hist = spark.createDataFrame(rows, history.HISTORY_DDL)
    path = f"{scratch}/history"
    history.append_history(hist, path)
    stored = history.read_history(spark, path)
    assert stored.count() == 5
    probes = spark.createDataFrame(
        [(1, "9q9n", 12345678000, 12345679000, None, None, None),
         (2, "s000", 12345678000, 12345679000, 0.05, 0.06121, 20000.0),
         (3, None, 12345678000, 12345679000, 0.05, 0.06121, 20000.0),
         (4, "s000", 12345679000, 12345678000, None, None, None),
         (5, None, 12345678000, 12345679000, None, None, None)],
        "probe_id long, key string, t_from_ms long, t_to_ms long, lon double, lat double, radius_m double",
    )
    t = history.lookup_time_range(stored, probes).collect()
    assert sorted((r["probe_id"], r["value"]) for r in t) == [(1, "SomeValue"), (2, "v2"), (2, "v2")]
    r = history.lookup_radius(stored, probes).collect()
    assert sorted((x["probe_id"], x["value"]) for x in r) == [(2, "v2"), (2, "v2")]
    assert abs(r[0]["distance_m"] - 765.022) < 1e-3
    a = history.lookup_radius_all_keys(stored, probes).collect()
    assert sorted((x["probe_id"], x["value"]) for x in a) == [
        (2, "other-key"), (2, "v2"), (2, "v2"), (3, "other-key"), (3, "v2"), (3, "v2")
    ]
    hits = {x["probe_id"]: (x["mode"], x["hits"]) for x in history.probe_hit_counts(stored, probes).collect()}
    assert hits == {1: ("time", 1), 2: ("radius", 2), 3: ("all_keys", 3), 4: ("time", 0), 5: ("time", 0)}


def test_all_keys_lookup_equals_brute_force(spark):
    from tests.test_joins import hav

    rnd = random.Random(5)
    rows = [("k%d" % rnd.randrange(3), TS + rnd.randrange(7_200_000), "v", 179.9 + rnd.uniform(0, 0.2) - 180 * (rnd.random() < 0.5) * 2,
             rnd.uniform(-0.1, 0.1)) for _ in range(300)]
    rows = [(k, t, v, ((lo + 180) % 360) - 180, la) for k, t, v, lo, la in rows]
    probes = [(i, None, TS + rnd.randrange(3_600_000), TS + 3_600_000 + rnd.randrange(3_600_000), 179.95, 0.0,
               rnd.choice([250.0, 4023.35, 20000.0])) for i in range(6)]
    hist = spark.createDataFrame(rows, history.HISTORY_DDL)
    pdf = spark.createDataFrame(probes, "probe_id long, key string, t_from_ms long, t_to_ms long, lon double, lat double, radius_m double")
    got = sorted((r["probe_id"], r["ts_ms"], r["lon"]) for r in history.lookup_radius_all_keys(hist, pdf).collect())
    want = sorted((p[0], t, lo) for p in probes for k, t, v, lo, la in rows
                  if p[2] <= t <= p[3] and hav(p[4], p[5], lo, la) <= p[6])
    assert got == want


PROBES_DDL = "probe_id long, key string, t_from_ms long, t_to_ms long, lon double, lat double, radius_m double"
YEAR = 365 * 86_400_000


def test_wide_probes_stay_exact_and_make_few_copies(spark):
    from tests.test_joins import hav

    rnd = random.Random(6)
    rows = [(rnd.choice("ab"), rnd.randrange(12 * YEAR), str(i), rnd.uniform(-180, 180), rnd.uniform(-90, 90)) for i in range(400)]
    last = 2**63 - 1
    probes = [(0, "a", YEAR, 11 * YEAR, 10.0, 50.0, 5e6), (1, "b", -last, last, 179.0, -80.0, 3e6), (2, "a", 0, 3_600_000, 0.0, 0.0, 100.0),
              (3, "b", 5 * YEAR, 6 * YEAR, 0.0, 0.0, 3e7), (4, "a", 0, 12 * YEAR, -20.0, 89.0, 2e6)]
    hist, asked = spark.createDataFrame(rows, history.HISTORY_DDL), spark.createDataFrame(probes, PROBES_DDL)

    def want(same_key, near):
        return sorted((p[0], r[2]) for p in probes for r in rows if p[2] <= r[1] <= p[3]
                      and (not same_key or p[1] == r[0]) and (not near or hav(p[4], p[5], r[3], r[4]) <= p[6]))

    def got(found):
        return sorted((r.probe_id, r.value) for r in found.collect())

    assert got(history.lookup_time_range(hist, asked)) == want(True, False)
    assert got(history.lookup_radius(hist, asked)) == want(True, True)
    assert got(history.lookup_radius_all_keys(hist, asked)) == want(False, True)
    placed = asked.withColumnsRenamed({"lon": "_plon", "lat": "_plat", "radius_m": "_prad"})
    copies = history._keyed(hist, placed, history.HOUR_MS, 5_000.0)[1].groupBy("probe_id").count().collect()
    assert max(r["count"] for r in copies) <= 200


def test_stored_history_keeps_empty_keys_and_is_pruned(spark, scratch):
    rows = [("", TS, "empty", 1.0, 2.0), (None, TS, "null", 1.0, 2.0), ("k", TS, "k", 1.0, 2.0), ("k", TS + YEAR, "later", 1.0, 2.0)]
    path = f"{scratch}/history"
    for _ in range(2):
        history.append_history(spark.createDataFrame(rows, history.HISTORY_DDL), path)
    stored = history.read_history(spark, path)
    assert sorted(map(repr, stored.select(*history.HISTORY_COLUMNS).collect())) == sorted(map(repr, spark.createDataFrame(rows * 2, history.HISTORY_DDL).collect()))
    asked = spark.createDataFrame([(1, "", TS, TS, None, None, None), (2, "k", TS, TS, None, None, None)], PROBES_DDL)
    found = history.lookup_time_range(stored, asked)
    assert sorted((r.probe_id, r.key, r.value) for r in found.collect()) == [(1, "", "empty")] * 2 + [(2, "k", "k")] * 2
    plan = found._jdf.queryExecution().executedPlan().toString()
    filters = next(line for line in plan.splitlines() if "PartitionFilters: [" in line).split("PartitionFilters: [")[1]
    assert "day" in filters and "dynamicpruning" in filters


def test_tracks(spark):
    # Made-up track files for the test, with the dirt real recordings carry.
    u = "20dbebf0-4f47-4586-855f-e7dd5c1f5b5e"
    body1 = (f"{u},2.23,48.74\n{u},2.23,48.74\r\n\n {u.upper()} , 2.24 ,48.75\n{u},abc,48.7\n{u},2.25\n"
             f"{u},2.25,48.76,9\n{u},2.25,91\n{u},2.24,48.75")
    body2 = "\n\n"
    body3 = f"{u},1,2\n"
    files = spark.createDataFrame([("a.txt", body1), ("b.txt", body2), ("c.txt", body3)], "path string, body string")
    loaded = load_tracks(files).orderBy("path", "line_no").collect()
    assert [(r["path"], r["line_no"]) for r in loaded] == [("a.txt", 0), ("a.txt", 1), ("a.txt", 3), ("a.txt", 8), ("c.txt", 0)]
    assert all(r["taxi_id"] == u for r in loaded)
    assert (loaded[2]["lon"], loaded[2]["lat"]) == (2.24, 48.75)
    assert str(loaded[3]["ts"]).startswith("2026-05-04 00:00:08")
    rep = {r["path"]: (r["lines"], r["loaded"], r["repeats"], r["taxis"]) for r in track_file_report(files).collect()}
    assert rep == {"a.txt": (9, 4, 2, 1), "b.txt": (2, 0, 0, 0), "c.txt": (1, 1, 0, 1)}


def test_one_large_track_file_is_read_by_many_tasks(spark, tmp_path):
    # Made-up tracks with blank, broken and CRLF lines; the large file has no final line feed.
    u = "20dbebf0-4f47-4586-855f-e7dd5c1f5b5e"
    kinds = ["{u},{x},48.7", "", "{u},{x}", "{u},{x},48.7\r", " {u} ,{x}, 1"]
    (tmp_path / "deep").mkdir()
    for name, count in (("large.txt", 30_000), ("deep/small.txt", 7), ("deep/blank.txt", 0)):
        lines = [kinds[i % 5].format(u=u, x=i / 1000) for i in range(count)]
        (tmp_path / name).write_bytes("\n".join(lines).encode())
    want = sorted(map(tuple, load_tracks(read_track_dir(spark, str(tmp_path))).collect()))
    size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "100000")
    try:
        got = load_track_dir(spark, str(tmp_path))
        assert sorted(map(tuple, got.collect())) == want and len(want) == 18_004
        splits = spark.read.text(str(tmp_path), recursiveFileLookup=True).select("_metadata.file_block_start").distinct().count()
        assert splits > 5
    finally:
        spark.conf.set(size, before)


def test_buffer_constant():
    assert abs(BUFFER_RADIUS_M - 9266.2566) < 1e-4
