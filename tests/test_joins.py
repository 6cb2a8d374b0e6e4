import datetime as dt
import math
import random
import re

import pytest

from geomatch.functions.geo import EARTH_RADIUS_M
from geomatch.operators.joins import interval_join, radius_join
from geomatch.operators.matching import match_nearby, requests_nearby

T0 = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)


def hav(lon1, lat1, lon2, lat2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(min(1.0, math.sqrt(a)))


def points(seed, n, spread_s=600):
    """Made-up points clustered at a city, the antimeridian, the 0/0 corner and a pole."""
    rnd = random.Random(seed)
    centres = [(2.35, 48.85), (179.99, -16.7), (0.0, 0.0), (45.0, 89.99), (-73.98, 40.75)]
    out = []
    for i in range(n):
        lon, lat = rnd.choice(centres)
        lon = (lon + rnd.uniform(-0.06, 0.06) + 540) % 360 - 180
        lat = max(-90.0, min(90.0, lat + rnd.uniform(-0.04, 0.04)))
        out.append((i, T0 + dt.timedelta(milliseconds=rnd.randrange(spread_s * 1000)), lon, lat))
    return out


def brute(left, right, radius, before, after):
    pairs = set()
    for li, lt, llon, llat in left:
        for ri, rt, rlon, rlat in right:
            d = (rt - lt) / dt.timedelta(milliseconds=1)
            if -before <= d <= after and hav(llon, llat, rlon, rlat) <= radius:
                pairs.add((li, ri))
    return pairs


@pytest.mark.parametrize("radius,before,after,cell_m,bucket_ms", [
    (4023.35, 5, 120_000, None, None),
    (4023.35, 5, 120_000, 1_000.0, 7_000),
    (9266.2566, 120_000, 120_000, 50_000.0, 1_000_000),
    (1_000.0, 0, 60_000, None, None),
])
def test_radius_join_equals_brute_force(spark, radius, before, after, cell_m, bucket_ms):
    left, right = points(1, 150), points(2, 600)
    ldf = spark.createDataFrame([(i, t, lo, la) for i, t, lo, la in left], "li int, lts timestamp, llon double, llat double")
    rdf = spark.createDataFrame([(i, t, lo, la) for i, t, lo, la in right], "ri int, rts timestamp, rlon double, rlat double")
    got = radius_join(ldf, rdf, radius, before, after, ("llon", "llat"), ("rlon", "rlat"), "lts", "rts",
                      cell_m=cell_m, bucket_ms=bucket_ms)
    rows = got.select("li", "ri").collect()
    assert len(rows) == len(set(rows))
    expected = brute(left, right, radius, before, after)
    assert {(r["li"], r["ri"]) for r in rows} == expected
    assert len(expected) > 0


def test_window_and_radius_edges(spark):
    # Same point, pings at -6, -5, +120000 and +120001 ms; then the radius edge.
    req = [("p", T0, 0.0, 0.0, 0, 1)]
    pings = [("t", T0 + dt.timedelta(milliseconds=ms), 0.0, 0.0, 0, o) for o, ms in
             enumerate([-6, -5, 120_000, 120_001])]
    pings += [("t", T0, 0.0, 0.03618, 1, 10), ("t", T0, 0.0, 0.03619, 1, 11), ("t", T0, 0.0, 0.0, 1, 12),
              ("t", T0, 0.0, 0.0, 1, 12)]
    schema = "{} string, ts timestamp, lon double, lat double, partition int, offset bigint"
    r = spark.createDataFrame(req, schema.format("person_id"))
    p = spark.createDataFrame(pings, schema.format("taxi_id"))
    got = sorted((x["taxi_partition"], x["taxi_offset"]) for x in match_nearby(r, p).collect())
    # The repeated row (1, 12) stays: bag semantics, no distinct.
    assert got == [(0, 1), (0, 2), (1, 10), (1, 12), (1, 12)]


def test_requests_nearby_are_those_with_a_match(spark):
    schema = "{} string, ts timestamp, lon double, lat double, partition int, offset bigint"
    asked, seen = points(31, 150), points(32, 400)
    rows = lambda found: [(str(i), t, lon, lat, 0, i) for i, t, lon, lat in found]
    requests, pings = spark.createDataFrame(rows(asked), schema.format("person_id")), spark.createDataFrame(rows(seen), schema.format("taxi_id"))
    near = requests_nearby(requests, pings)
    assert "left_semi" in near._jdf.queryExecution().optimizedPlan().toString().lower().replace("leftsemi", "left_semi")
    found = [r["offset"] for r in near.collect()]
    expected = {i for i, _ in brute(asked, seen, 4023.35, 5, 120_000)}
    assert sorted(found) == sorted(expected)
    assert 0 < len(expected) < len(asked)


def test_match_join_does_little_for_each_candidate(spark):
    schema = "{} string, ts timestamp, lon double, lat double, partition int, offset bigint"
    one = [("a", T0, 0.0, 0.0, 0, 1)]
    found = match_nearby(spark.createDataFrame(one, schema.format("person_id")), spark.createDataFrame(one, schema.format("taxi_id")))
    above, join, below = re.split(r"(Join Inner.*)", found._jdf.queryExecution().optimizedPlan().toString(), maxsplit=1)
    # Adding an interval goes through a calendar, and a cell's text takes twenty steps.
    assert "INTERVAL" not in join
    assert "substr" not in above and re.search(r"Generate explode\(array\(_geohash", below)


def test_interval_join_on_key(spark):
    left = spark.createDataFrame([(1, "a", T0), (2, "b", T0)], "li int, lk string, lts timestamp")
    right = spark.createDataFrame(
        [(10, "a", T0 + dt.timedelta(seconds=120)), (11, "a", T0 + dt.timedelta(seconds=121)),
         (12, "b", T0 - dt.timedelta(seconds=120)), (13, "c", T0)],
        "ri int, rk string, rts timestamp",
    )
    got = interval_join(left, right, (("lk", "rk"),), 120_000, 120_000, "lts", "rts")
    assert sorted((r["li"], r["ri"]) for r in got.collect()) == [(1, 10), (2, 12)]


def test_plan_has_no_cartesian_or_python(spark):
    left, right = points(3, 20), points(4, 20)
    ldf = spark.createDataFrame(left, "li int, lts timestamp, llon double, llat double")
    rdf = spark.createDataFrame(right, "ri int, rts timestamp, rlon double, rlat double")
    got = radius_join(ldf, rdf, 4023.35, 5, 120_000, ("llon", "llat"), ("rlon", "rlat"), "lts", "rts")
    plan = got._jdf.queryExecution().executedPlan().toString()
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_points_from_expressions_and_an_output_shape(spark):
    from pyspark.sql import functions as F

    left, right = points(21, 60), points(22, 60)
    asked = spark.createDataFrame([(i, t, {"x": lon, "y": lat}) for i, t, lon, lat in left], "l long, lt timestamp, place struct<x: double, y: double>")
    pings = spark.createDataFrame([(i, t, f"{lon!r};{lat!r}") for i, t, lon, lat in right], "r long, rt timestamp, said string")
    part = lambda n: F.split("said", ";")[n].cast("double")
    found = radius_join(
        asked, pings, 4_000.0, 60_000, 60_000, (F.col("place.x"), F.col("place.y")), (part(0), part(1)), "lt", "rt",
        spread=3, select=["l", "r", F.round("distance_m").alias("metres")],
    )
    assert found.columns == ["l", "r", "metres"]
    assert {(r.l, r.r) for r in found.collect()} == brute(left, right, 4_000.0, 60_000, 60_000)


def test_match_join_is_short_enough_to_be_compiled(spark, scratch, capsys):
    """The JVM interprets methods of over 8,000 bytes, which takes several times as long for each match."""
    row = ["'a' AS person_id", "now() AS ts", "0D AS lon", "0D AS lat", "0 AS partition", "0L AS offset"]
    spark.range(1).selectExpr(*row).write.parquet(f"{scratch}/requests")
    requests = spark.read.parquet(f"{scratch}/requests")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        match_nearby(requests, requests.withColumnRenamed("person_id", "taxi_id")).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000
