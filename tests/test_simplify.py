"""Thinned tracks against the rule they promise, checked ping by ping on made-up drives."""

import datetime as dt
import math
import random

import pytest

from geomatch.functions.geo import EARTH_RADIUS_M
from geomatch.operators.simplify import simplify_tracks
from geomatch.sources.feeds import POSITIONS_DDL

T0 = dt.datetime(2026, 5, 4, 7, tzinfo=dt.timezone.utc)


def off_m(a, b, ping):
    """Metres between a ping and the straight, steady way from a to b; short ways off the poles, so plane geometry will do."""
    span = (b[1] - a[1]).total_seconds()
    part = (ping[1] - a[1]).total_seconds() / span if span else 0.0
    turn = lambda d: (d + 180) % 360 - 180
    east = turn(turn(ping[2] - a[2]) - part * turn(b[2] - a[2])) * math.cos(math.radians(ping[3]))
    return math.radians(math.hypot(east, ping[3] - a[3] - part * (b[3] - a[3]))) * EARTH_RADIUS_M


@pytest.mark.parametrize("seed", range(2))
def test_left_out_pings_are_near_the_way_and_none_is_kept_needlessly(spark, seed):
    rnd, rows = random.Random(seed), []
    for taxi in ("a", "b", "still"):
        lon, lat, at, speed = 179.999, 0.5, T0, (0.0, 0.0)
        for i in range(500):
            if rnd.random() < 0.08:
                speed = (rnd.uniform(-1, 1) * 2e-4, rnd.uniform(-1, 1) * 2e-4)
            if taxi != "still":
                lon, lat = (lon + speed[0] + rnd.gauss(0, 4e-5) + 180) % 360 - 180, lat + speed[1] + rnd.gauss(0, 4e-5)
            at += dt.timedelta(seconds=rnd.choice([0, 1, 5, 15]))
            rows.append((taxi, at, lon, lat, 0, len(rows)))
    got = {r.offset for r in simplify_tracks(spark.createDataFrame(rows, POSITIONS_DDL).repartition(4)).collect()}
    tracks = {}
    for r in rows:
        tracks.setdefault((r[0], r[1].replace(minute=0, second=0)), []).append(r)
    assert len(got) < len(rows) / 3
    for (taxi, _), track in tracks.items():
        kept = [i for i, r in enumerate(track) if r[5] in got]
        assert kept[0] == 0 and kept[-1] == len(track) - 1 and (taxi != "still" or len(kept) <= 2)
        for a, b in zip(kept, kept[1:]):
            assert all(off_m(track[a], track[b], r) < 25.01 for r in track[a + 1:b])
        for a, b in zip(kept, kept[2:]):
            assert any(off_m(track[a], track[b], r) > 24.99 for r in track[a + 1:b])


def test_odd_tracks(spark):
    one = [("a", T0, 1.0, 1.0, 0, 1)]
    assert [r.offset for r in simplify_tracks(spark.createDataFrame(one, POSITIONS_DDL)).collect()] == [1]
    assert simplify_tracks(spark.createDataFrame([], POSITIONS_DDL)).count() == 0
