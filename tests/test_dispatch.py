import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from geomatch.operators.dispatch import assign_taxis, compare_match_runs
from geomatch.plans.common import matches

START = datetime(2026, 5, 4, 12, tzinfo=timezone.utc)


def in_turn(rows):
    """Assign one candidate after the other, by rank."""
    best = {}
    for person, ts, taxi, distance in rows:
        best[person, ts, taxi] = min(distance, best.get((person, ts, taxi), distance))
    taken = []
    for (person, ts, taxi), distance in sorted(best.items(), key=lambda x: (int(x[1] * 100 + 0.5), x[0][1], x[0][0], x[0][2])):
        if not any((p == person or t == taxi) and abs(ts - at) <= timedelta(minutes=2) for p, at, t, _ in taken):
            taken.append((person, ts, taxi, distance))
    return taken


def test_taxis_are_assigned_as_if_in_turn(spark):
    rng = random.Random(3)
    times = [START + timedelta(seconds=rng.choice([0, 60, 120, 240]) + 120 * i) for i in range(90)]
    rows = [(f"p{rng.randrange(60)}", rng.choice(times), f"t{rng.randrange(6)}", float(rng.randrange(400))) for _ in range(600)]
    got = assign_taxis(spark.createDataFrame(rows, "person_id string, person_ts timestamp, taxi_id string, distance_m double"))
    got = {(r.person_id, r.ms, r.taxi_id, r.distance_m) for r in got.withColumn("ms", F.unix_millis("person_ts")).collect()}
    assert got == {(p, int(ts.timestamp() * 1000), t, d) for p, ts, t, d in in_turn(rows)}


def test_no_matches_assign_no_taxi(spark):
    none = spark.createDataFrame([], "person_id string, person_ts timestamp, taxi_id string, distance_m double")
    assert assign_taxis(none).count() == 0


def test_a_run_compared_with_itself_shows_no_difference(spark, data_root):
    found = matches(spark, f"{data_root}/sf0.001")
    assert compare_match_runs(found, found).count() == 0
