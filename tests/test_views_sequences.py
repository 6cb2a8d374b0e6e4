import datetime as dt
import random

from geomatch.operators import sequences, views
from tests.test_joins import hav

T0 = dt.datetime(2026, 5, 4, 23, 0, tzinfo=dt.timezone.utc)
POS = "taxi_id string, ts timestamp, lon double, lat double, partition int, offset bigint"


def pings(seed=3, n=400):
    """Made-up pings of three taxis crossing midnight, with repeats and equal times."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        t = T0 + dt.timedelta(seconds=rnd.randrange(0, 7200))
        lon = rnd.choice([2.30, 2.31, 2.32])
        rows.append((rnd.choice(["a", "b", "c"]), t, lon, 48.8, rnd.randrange(2), i))
    return rows


def test_latest_positions(spark):
    rows = [("a", T0, 1.0, 1.0, 0, 5), ("a", T0, 2.0, 2.0, 1, 1), ("a", T0 - dt.timedelta(hours=1), 3.0, 3.0, 3, 9),
            ("b", T0, 4.0, 4.0, 0, 1)]
    got = {r["taxi_id"]: r["lon"] for r in views.latest_positions(spark.createDataFrame(rows, POS)).collect()}
    assert got == {"a": 2.0, "b": 4.0}


def test_collapse_and_distance_equal_brute_force(spark):
    rows = pings()
    df = spark.createDataFrame(rows, POS)
    got = sorted((r["partition"], r["offset"]) for r in sequences.collapse_repeated_pings(df, bucket_ms=600_000).collect())
    want, dist = [], {}
    for taxi in "abc":
        seq = sorted((r for r in rows if r[0] == taxi), key=lambda r: (r[1], r[4], r[5]))
        prev = None
        for r in seq:
            if prev is None or (prev[2], prev[3]) != (r[2], r[3]):
                want.append((r[4], r[5]))
            day = r[1].date()
            if prev is not None and prev[1].date() == day:
                dist[(taxi, day)] = dist.get((taxi, day), 0.0) + hav(prev[2], prev[3], r[2], r[3])
            else:
                dist.setdefault((taxi, day), 0.0)
            prev = r
    assert got == sorted(want)
    daily = {(r["taxi_id"], r["day"]): r["distance_m"] for r in sequences.taxi_distance_daily(df).collect()}
    assert daily.keys() == dist.keys()
    for k, v in dist.items():
        assert abs(daily[k] - v) < 1e-6


def test_dedupe_resent(spark):
    rows = [("a", T0, 1.0, 1.0, 1, 5), ("a", T0, 1.0, 1.0, 0, 9), ("a", T0, 1.0, 1.0, 0, 7), ("a", T0, 1.0, 2.0, 3, 1)]
    got = sorted((r["partition"], r["offset"]) for r in sequences.dedupe_resent_positions(spark.createDataFrame(rows, POS)).collect())
    assert got == [(0, 7), (3, 1)]


def test_lateness_bands_equal_brute_force(spark):
    rnd = random.Random(9)
    rows = []
    for p in range(2):
        t = T0
        for o in range(300):
            t = t + dt.timedelta(milliseconds=rnd.randrange(0, 3000))
            late = rnd.choice([0, 0, 0, 500, 90_000, 2_000_000, 5_000_000])
            rows.append(("f", p, o, t - dt.timedelta(milliseconds=late)))
    rows.append(rows[10])
    df = spark.createDataFrame(rows, "feed string, partition int, offset bigint, timestamp timestamp")
    got = {r["band"]: (r["messages"], r["max_late_ms"]) for r in sequences.late_arrival_report(df).collect()}
    late = sequences.lateness(df.distinct(), ["feed"], block=37).collect()
    want = {}
    for p in range(2):
        best = None
        for _, _, o, t in sorted({r for r in rows if r[1] == p}, key=lambda r: r[2]):
            ms = 0 if best is None else max(0, int((best - t) / dt.timedelta(milliseconds=1)))
            band = ("in_order" if ms == 0 else "le_1s" if ms <= 1000 else "le_2min" if ms <= 120000
                    else "le_1h" if ms <= 3600000 else "over_1h")
            c, m = want.get(band, (0, 0))
            want[band] = (c + 1, max(m, ms))
            best = t if best is None else max(best, t)
    assert got == want
    assert len(late) == 600


def test_live_candidates_ties_and_ttl(spark):
    m = [("p", "t", T0, T0 + dt.timedelta(seconds=10), 1.0, 1.0, 5.0, T0 + dt.timedelta(seconds=10), 0, 3, 0, 1),
         ("p", "t", T0, T0 + dt.timedelta(seconds=10), 2.0, 2.0, 6.0, T0 + dt.timedelta(seconds=10), 1, 1, 0, 1),
         # The request was sent twice and both copies matched this ping: the later copy counts.
         ("p", "t", T0 - dt.timedelta(seconds=1), T0 + dt.timedelta(seconds=10), 4.0, 4.0, 6.0, T0 + dt.timedelta(seconds=10), 1, 1, 0, 2),
         ("p", "t", T0, T0 + dt.timedelta(seconds=16), 3.0, 3.0, 7.0, T0 + dt.timedelta(seconds=16), 1, 2, 0, 1)]
    df = spark.createDataFrame(m, "person_id string, taxi_id string, person_ts timestamp, taxi_ts timestamp, "
                                  "taxi_lon double, taxi_lat double, distance_m double, match_ts timestamp, "
                                  "taxi_partition int, taxi_offset bigint, person_partition int, person_offset bigint")
    assert [r["taxi_lon"] for r in views.live_candidates(df).collect()] == [4.0]
    as_of = views.live_candidates(df, as_of=T0 + dt.timedelta(seconds=5)).collect()
    assert as_of == []


def test_live_candidates_as_of_keeps_known_matches_of_open_requests(spark):
    sec = lambda s: T0 + dt.timedelta(seconds=s)
    # Request p opens at T0, q at T0 + 20 s; the instant is T0 + 12 s.
    m = [("p", "t", sec(0), sec(4), 1.0, 1.0, 5.0, sec(4), 0, 1, 0, 1),
         ("p", "t", sec(0), sec(9), 2.0, 2.0, 6.0, sec(9), 0, 2, 0, 1),
         ("p", "t", sec(0), sec(13), 3.0, 3.0, 7.0, sec(13), 0, 3, 0, 1),
         ("p", "u", sec(0), sec(12), 4.0, 4.0, 8.0, sec(12), 0, 4, 0, 1),
         ("q", "t", sec(20), sec(21), 5.0, 5.0, 9.0, sec(21), 0, 5, 0, 2)]
    df = spark.createDataFrame(m, "person_id string, taxi_id string, person_ts timestamp, taxi_ts timestamp, "
                                  "taxi_lon double, taxi_lat double, distance_m double, match_ts timestamp, "
                                  "taxi_partition int, taxi_offset bigint, person_partition int, person_offset bigint")
    got = sorted((r["person_id"], r["taxi_id"], r["taxi_lon"])
                 for r in views.live_candidates(df, as_of=sec(12)).collect())
    assert got == [("p", "t", 2.0), ("p", "u", 4.0)]
    assert views.live_candidates(df, as_of=sec(16)).collect() == []


def test_request_fulfilment_counts_each_request_row_once(spark):
    from geomatch.operators import reports
    req_ddl = "person_id string, ts timestamp, lon double, lat double, partition int, offset bigint"
    day2 = T0 + dt.timedelta(hours=2)  # T0 is 23:00 UTC, so this is the next day
    # Made-up requests: "p" is re-sent under offset 2, "q" is in another cell, "r" a day later.
    reqs = spark.createDataFrame([
        ("p", T0, 2.2945, 48.8584, 0, 1), ("p", T0, 2.2945, 48.8584, 0, 2),
        ("q", T0, 13.40, 52.52, 0, 3), ("r", day2, 2.2945, 48.8584, 0, 4),
    ], req_ddl)
    # Request row (0, 1) drew three taxis; (0, 4) drew one; the others none.
    matches = spark.createDataFrame([(0, 1), (0, 1), (0, 1), (0, 4)], "person_partition int, person_offset bigint")
    got = sorted((r["geohash"], str(r["day"]), r["requests"], r["matched"], r["matched_share"])
                 for r in reports.request_fulfilment_per_cell_day(reqs, matches).collect())
    assert got == [
        ("u09t", "2026-05-04", 2, 1, 0.5),
        ("u09t", "2026-05-05", 1, 1, 1.0),
        ("u33d", "2026-05-04", 1, 0, 0.0),
    ]


def test_dwell_splits_at_hours_and_skips_offline_gaps(spark):
    sec = lambda s: T0 + dt.timedelta(seconds=s)  # T0 is 23:00:00 UTC
    paris, berlin = (2.2945, 48.8584), (13.40, 52.52)
    # Made-up pings: taxi "a" sits in Paris across midnight, is re-sent once, goes silent for
    # ten minutes, then moves to Berlin; taxi "b" pings once.
    rows = [
        ("a", sec(3540), *paris, 0, 1),      # 23:59:00
        ("a", sec(3540), *paris, 0, 2),      # copy of the same reading
        ("a", sec(3660), *paris, 0, 3),      # 00:01:00, gap of 120 s split 60 + 60
        ("a", sec(4260), *berlin, 0, 4),     # 00:11:00, gap of 600 s: offline
        ("a", sec(4290), *berlin, 0, 5),     # 30 s credited to Berlin
        ("b", sec(100), *paris, 0, 6),
    ]
    df = spark.createDataFrame(rows, POS)
    got = sorted((r["geohash"], r["hour"].strftime("%H"), r["taxis"], r["dwell_s"])
                 for r in sequences.taxi_dwell_per_cell_hour(df).collect())
    assert got == [("u09t", "00", 1, 60.0), ("u09t", "23", 1, 60.0), ("u33d", "00", 1, 30.0)]
