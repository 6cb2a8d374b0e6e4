"""Matches rebuilt from stored rows, and demand figures that hide single riders, on made-up rows."""

from collections import defaultdict

from pyspark.sql import functions as F

from geomatch.operators.release import weekly_request_areas
from geomatch.operators.rematch import rematch_history

A, B = "20dbebf0-4f47-4586-855f-e7dd5c1f5b5e", "30DBEBF0-4F47-4586-855F-E7DD5C1F5B5E"


def test_only_rows_with_one_kind_of_id_and_a_valid_point_match(spark):
    person, taxi = '{"personId":{"id":"%s"}}' % A, '{"id":{"id":"%s"}}' % B
    rows = [
        ("k1", 10_000, person, 179.99, 0.0),
        ("k2", 9_995, taxi, -179.99, 0.0),  # 5 ms before, across the antimeridian, under another key
        ("k2", 9_994, taxi, -179.99, 0.0),
        ("k2", 130_000, taxi, 179.99, 0.0), ("k2", 130_000, taxi, 179.99, 0.0),  # stored twice
        ("k2", 130_001, taxi, 179.99, 0.0),
        ("k2", 20_000, taxi, 179.9, 0.0),  # 10 km away
        ("k2", 20_000, taxi, None, None), ("k2", 20_000, taxi, float("nan"), 0.0), ("k2", 20_000, taxi, 181.0, 0.0),
        ("k2", 20_000, taxi[:-1], 179.99, 0.0), ("k2", 20_000, f"[{taxi}]", 179.99, 0.0), ("k2", 20_000, '{"id":{"id":"x"}}', 179.99, 0.0),
        ("k2", 20_000, '{"id":{"id":"%s"},"personId":{"id":"%s"}}' % (B, A), 179.99, 0.0),
    ]
    got = rematch_history(spark.createDataFrame(rows, "key string, ts_ms long, value string, lon double, lat double")).collect()
    assert sorted((r.geohash, r.taxi_ts_ms, r.taxi_lon) for r in got) == [("8000", 9_995, -179.99), *[("xbpb", 130_000, 179.99)] * 2]
    assert {(r.person_id, r.taxi_id, r.person_ts_ms) for r in got} == {(A, B.lower(), 10_000)}
    assert rematch_history(spark.createDataFrame([], "ts_ms long, value string, lon double, lat double")).count() == 0


def test_no_figure_stands_for_fewer_riders_than_asked(spark):
    # Riders at a few points near and far, some of whom ask several times; two weeks from a Sunday to a Monday.
    places = [(2.35, 48.85, 12), (2.8, 48.85, 4), (2.8, 49.3, 4), (12.0, 47.0, 3), (-70.0, -30.0, 2)]
    rows = [(f"{week}-{p}-{i}", week, lon, lat) for week in ("2026-05-10 23:59:59", "2026-05-11 00:00:00")
            for p, (lon, lat, n) in enumerate(places) for i in range(n) for _ in range(1 + i % 2)]
    requests = spark.createDataFrame(rows, "person_id string, ts string, lon double, lat double").withColumn("ts", F.col("ts").cast("timestamp"))
    for least in (1, 4, 8, 10, 13, 26):
        got = weekly_request_areas(requests, least).collect()
        weeks = defaultdict(list)
        for r in got:
            assert r.persons >= least and r.requests >= r.persons
            weeks[str(r.week)].append(r)
        for released in weeks.values():
            assert sum(r.persons for r in released) > 25 - least
        assert set(weeks) == (set() if least > 25 else {"2026-05-04", "2026-05-11"})
