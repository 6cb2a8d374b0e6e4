"""The nearest ping of each request against all pings compared."""

import datetime as dt
import random

from geomatch.operators.nearest import nearest_pings
from tests.test_joins import hav

T0 = dt.datetime(2026, 5, 4, 12, tzinfo=dt.timezone.utc)
PEOPLE = "person_id string, person_ts timestamp, person_lon double, person_lat double, person_partition int, person_offset bigint"
TAXIS = "taxi_id string, taxi_ts timestamp, taxi_lon double, taxi_lat double, taxi_partition int, taxi_offset bigint"


def test_nearest_pings_equal_all_compared(spark):
    # Made-up places: a busy town, both sides of the antimeridian, and around a pole.
    chance = random.Random(9)
    centres = [(13.4, 52.5, 0.05)] * 3 + [(179.98, -17.0, 0.3), (-179.98, -17.0, 0.3), (40.0, 89.9, 0.1), (-140.0, 89.95, 0.05), (0.0, 0.0, 0.4)]

    def place(spread=1.0):
        lon, lat, width = chance.choice(centres)
        return (lon + chance.uniform(-width, width) * spread + 180) % 360 - 180, min(90.0, lat + chance.uniform(-width, width) * spread)

    when = lambda: T0 + dt.timedelta(milliseconds=chance.randrange(600_000))
    people = [(f"p{i}", when(), *place(4), i % 2, i) for i in range(80)] + [("gone", when(), 100.0, 0.0, 0, 900), ("none", None, 0.0, 0.0, 0, 901), ("none", T0, None, 0.0, 0, 902)]
    taxis = [(f"t{i % 40}", when(), *place(), i % 3, i) for i in range(1500)] + [("none", None, 0.0, 0.0, 0, 9001), ("none", T0, None, None, 0, 9002)]
    taxis += [("a", t[1], t[2], t[3], 0, 10_000 + i) for i, t in enumerate(taxis[:300])]  # ties in distance and time
    expected = {}
    for _, asked, lon, lat, partition, offset in people:
        if asked and lon is not None:
            near = []
            for taxi, at, x, y, p, o in taxis:
                if at and x is not None and -5 <= (at - asked) / dt.timedelta(milliseconds=1) <= 120_000:
                    near.append((round(hav(lon, lat, x, y), 4), at, taxi, p, o))
            if near and min(near)[0] <= 50_000:
                expected[partition, offset] = min(near)[:3]
    found = nearest_pings(spark.createDataFrame(people, PEOPLE), spark.createDataFrame(taxis, TAXIS), 50_000.0, 5, 120_000).collect()
    utc = lambda t: t.astimezone(dt.timezone.utc)
    assert {(r.person_partition, r.person_offset): (round(r.distance_m, 4), utc(r.taxi_ts), r.taxi_id) for r in found} == expected
    assert 40 < len(expected) == len(found)


def test_no_pings_give_no_rows(spark):
    people = spark.createDataFrame([("p", T0, 1.0, 1.0, 0, 1)], PEOPLE)
    assert nearest_pings(people, spark.createDataFrame([], TAXIS), 50_000.0, 5, 120_000).count() == 0
