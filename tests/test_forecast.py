"""The forecast of requests on made-up weeks with busy and quiet hours."""

import datetime as dt
import random

from geomatch.operators.forecast import forecast_last_week

T0 = dt.datetime(2026, 5, 4, 7, tzinfo=dt.timezone.utc)
DDL = "geohash string, hour timestamp, requests long"


def test_busy_hours_are_learned_from_earlier_weeks_only(spark):
    rnd, rows = random.Random(1), []
    for h in range(17 + 24 * 27):
        at = T0 + dt.timedelta(hours=h)
        for cell, size in (("u09t", 8), ("u09w", 2)):
            n = sum(rnd.random() < (0.9 if at.hour >= 12 else 0.1) for _ in range(size))
            rows += [(cell, at, n)] if n else []
    start = dt.datetime(2026, 5, 25, tzinfo=dt.timezone.utc)
    rows.append(("9q9n", start, 5))  # never seen before the week
    got = forecast_last_week(spark.createDataFrame(rows, DDL)).collect()
    assert len(got) == len({(r.geohash, r.hour) for r in got}) == 2 * 168 and {r.geohash for r in got} == {"u09t", "u09w"}
    came = {(c, int(t.timestamp())): n for c, t, n in rows}
    assert all(r.requests == came.get((r.geohash, int(r.hour.timestamp())), 0) for r in got)
    earlier = [r for r in rows if r[1] < start]
    hours = (start - T0) // dt.timedelta(hours=1)
    average = {c: sum(r[2] for r in earlier if r[0] == c) / hours for c in ("u09t", "u09w")}
    error = sum((r.forecast - r.requests) ** 2 for r in got)
    assert error < 0.3 * sum((average[r.geohash] - r.requests) ** 2 for r in got)
    changed = [r if r[1] < start else (r[0], r[1], r[2] + 100) for r in rows]
    again = forecast_last_week(spark.createDataFrame(changed, DDL)).collect()
    assert sorted((r.geohash, r.hour, round(r.forecast, 9)) for r in again) == sorted((r.geohash, r.hour, round(r.forecast, 9)) for r in got)


def test_without_earlier_weeks_there_is_no_forecast(spark):
    assert forecast_last_week(spark.createDataFrame([], DDL)).count() == 0
    assert forecast_last_week(spark.createDataFrame([("u09t", T0, 3)], DDL)).count() == 0
