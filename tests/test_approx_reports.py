"""The sketch-based reports against exact answers, within their stated error."""

import duckdb
import pytest

from geomatch.plans import feed_jobs
from geomatch.sql import reference_sql


@pytest.fixture(scope="module")
def duck(data_root):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("position_feed", "request_feed"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_root}/sf0.01/{t}.parquet'")
    return con


def test_distinct_taxis_per_cell_day_within_error(spark, duck, data_root):
    exact = {
        (g, str(d)): (p, t)
        for g, d, p, t in duck.execute(
            f"WITH k AS ({reference_sql('key_by_cell')}) "
            "SELECT geohash, CAST(ts AT TIME ZONE 'UTC' AS DATE), count(*), count(DISTINCT taxi_id) FROM k GROUP BY ALL"
        ).fetchall()
    }
    got = {(r["geohash"], str(r["day"])): (r["pings"], r["taxis_approx"])
           for r in feed_jobs.approx_distinct_taxis_per_cell_day_job(spark, f"{data_root}/sf0.01").collect()}
    assert set(got) == set(exact)
    for k, (pings, approx) in got.items():
        want_pings, want_taxis = exact[k]
        assert pings == want_pings
        allowed = 1 if want_taxis < 20 else 0.05 * want_taxis
        assert abs(approx - want_taxis) <= allowed, k
