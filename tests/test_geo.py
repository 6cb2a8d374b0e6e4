import math

import pytest
from pyspark.sql import functions as F

from geomatch.functions.geo import BUFFER_RADIUS_M, EARTH_RADIUS_M, MATCH_RADIUS_M, geohash, haversine_m
from geomatch.operators.cells import cover_cells, filter_contained, key_by_cell

B = (-122.121017456055, 37.7742691040039)


def py_haversine(lon1, lat1, lon2, lat2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(min(1.0, math.sqrt(a)))


def test_constants():
    assert BUFFER_RADIUS_M == pytest.approx(9266.2566, abs=1e-4)
    assert MATCH_RADIUS_M == pytest.approx(4023.35, abs=1e-9)


def test_geohash_of_reference_point(spark):
    df = spark.createDataFrame([B], "lon double, lat double")
    assert key_by_cell(df).first()["geohash"] == "9q9n"


def test_geohash_edges(spark):
    rows = [(180.0, 90.0), (-180.0, -90.0), (0.0, 0.0), (0.04312, 0.06121), (-0.0000001, -0.0000001)]
    df = spark.createDataFrame(rows, "lon double, lat double")
    got = [r["geohash"] for r in key_by_cell(df).collect()]
    assert got == ["zzzz", "0000", "s000", "s000", "7zzz"]


def test_cover_of_reference_buffer(spark):
    df = spark.createDataFrame([B], "lon double, lat double")
    cells = sorted(r["geohash"] for r in cover_cells(df, BUFFER_RADIUS_M).collect())
    assert cells == ["9q9n", "9q9p"]


def test_cover_four_cell_corner(spark):
    df = spark.createDataFrame([(0.04312, 0.06121)], "lon double, lat double")
    cells = sorted(r["geohash"] for r in cover_cells(df, BUFFER_RADIUS_M).collect())
    assert cells == ["7zzz", "ebpb", "kpbp", "s000"]


def test_cover_wraps_antimeridian_and_pole(spark):
    centres = spark.createDataFrame([(1, 179.99, 10.0), (2, 0.0, 89.99)], "i int, lon double, lat double")
    cover = cover_cells(centres, BUFFER_RADIUS_M).select("i", "geohash")
    rows = cover.collect()
    anti = [r["geohash"] for r in rows if r["i"] == 1]
    polar = [r["geohash"] for r in rows if r["i"] == 2]
    assert len(anti) == len(set(anti)) and len(polar) == len(set(polar)) == 1024
    across = key_by_cell(spark.createDataFrame([(1, -179.99, 10.0), (2, 180.0, 89.99)], "i int, lon double, lat double"))
    assert across.select("i", "geohash").join(cover, ["i", "geohash"]).count() == 2


def test_cover_holds_every_point_within_radius(spark):
    import random

    rnd = random.Random(7)
    centres = [(rnd.uniform(-180, 180), rnd.uniform(-89.5, 89.5)) for _ in range(40)]
    centres += [(179.999, 0.0), (-179.999, 45.0), (0.0, 89.95), (10.0, -89.97)]
    pts = []
    for i, (lon, lat) in enumerate(centres):
        for _ in range(25):
            brg, dist = rnd.uniform(0, 2 * math.pi), rnd.uniform(0, BUFFER_RADIUS_M * 0.999)
            d = dist / EARTH_RADIUS_M
            p1, l1 = math.radians(lat), math.radians(lon)
            p2 = math.asin(math.sin(p1) * math.cos(d) + math.cos(p1) * math.sin(d) * math.cos(brg))
            l2 = l1 + math.atan2(math.sin(brg) * math.sin(d) * math.cos(p1), math.cos(d) - math.sin(p1) * math.sin(p2))
            lon2 = (math.degrees(l2) + 540) % 360 - 180
            pts.append((i, lon2, math.degrees(p2)))
    c = spark.createDataFrame([(i, lo, la) for i, (lo, la) in enumerate(centres)], "i int, lon double, lat double")
    p = key_by_cell(spark.createDataFrame(pts, "i int, lon double, lat double")).select("i", "geohash")
    covered = cover_cells(c, BUFFER_RADIUS_M).select("i", "geohash")
    missing = p.join(covered, ["i", "geohash"], "left_anti").count()
    assert missing == 0


def test_distance_edges(spark):
    rows = [(0.0, 0.0, 0.0, 0.03618), (0.0, 0.0, 0.0, 0.03619), (179.99, 10.0, -179.99, 10.0),
            (0.0, 89.99, 180.0, 89.99), (-122.0, 37.0, B[0], B[1])]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    got = [r[0] for r in df.select(haversine_m("a", "b", "c", "d")).collect()]
    assert got[0] == pytest.approx(4023.038, abs=1e-3) and got[0] <= MATCH_RADIUS_M
    assert got[1] == pytest.approx(4024.150, abs=1e-3) and got[1] > MATCH_RADIUS_M
    assert got[2] == pytest.approx(2190.116, abs=1e-3)
    assert got[3] == pytest.approx(2223.902, abs=1e-3)
    assert got[4] == pytest.approx(86756.248, abs=1e-2)
    for (a, b, c, d), g in zip(rows, got):
        assert g == pytest.approx(py_haversine(a, b, c, d), abs=1e-6)


def test_null_point_gives_null_distance_and_no_cell(spark):
    df = spark.createDataFrame([(None, 1.0, 0.0, 0.0)], "a double, b double, c double, d double")
    assert df.select(haversine_m("a", "b", "c", "d")).first()[0] is None
    assert df.select(geohash("a", "b")).first()[0] is None


def test_filter_contained_keeps_rim_and_drops_null_radius(spark):
    rows = [
        (1, B[0], B[1], BUFFER_RADIUS_M, B[0], B[1]),
        (2, B[0], B[1], BUFFER_RADIUS_M, -122.0, 37.0),
        (3, B[0], B[1], None, B[0], B[1]),
    ]
    df = spark.createDataFrame(
        rows, "id int, person_lon double, person_lat double, buffer_m double, taxi_lon double, taxi_lat double"
    )
    assert [r["id"] for r in filter_contained(df).collect()] == [1]
