"""Latest-state views and per-request summaries over pings and matches.

All "latest" and "nearest" choices are made with ``max_by``/``min_by`` over a
total order (event time, then partition and offset as tie breakers), so the
answer never depends on arrival order and aggregation is partial on the map
side: a busy taxi or a hot request is folded down before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A request stays open to the rider for 15 seconds.
DEFAULT_TTL_MS = 15_000

CANDIDATE_COLUMNS = [
    "person_id", "taxi_id", "person_ts", "taxi_ts", "taxi_lon", "taxi_lat", "distance_m", "match_ts",
]


def latest_by(df: DataFrame, keys: list[str], order: list[str], columns: list[str]) -> DataFrame:
    """One row per ``keys``: the row greatest by ``order`` (lexicographic)."""
    best = F.max_by(F.struct(*columns), F.struct(*order)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*[F.col("_best")[c].alias(c) for c in columns])


def least_by(df: DataFrame, keys: list[str], order: list[str], columns: list[str]) -> DataFrame:
    best = F.min_by(F.struct(*columns), F.struct(*order)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*[F.col("_best")[c].alias(c) for c in columns])


def latest_positions(positions: DataFrame) -> DataFrame:
    """Last known position of each taxi: greatest ts, then partition, then offset."""
    cols = ["taxi_id", "ts", "lon", "lat", "partition", "offset"]
    return latest_by(positions, ["taxi_id"], ["ts", "partition", "offset"], cols)


def live_candidates(matches: DataFrame, ttl_ms: int = DEFAULT_TTL_MS, as_of=None) -> DataFrame:
    """Latest match per (request, taxi) during the request's life.

    A match counts while ``match_ts <= person_ts + ttl``. With ``as_of`` (a
    timestamp literal or string), only requests open at that instant
    (``person_ts <= as_of <= person_ts + ttl``) and matches known by then.
    Among matches of equal ping time the later ping counts, by ``taxi_partition``
    and ``taxi_offset``, then the later copy of the request, by
    ``person_partition`` and ``person_offset``; ``matches`` has all four columns.
    """
    person_ms = F.unix_millis(F.col("person_ts"))
    match_ms = F.unix_millis(F.col("match_ts"))
    if as_of is None:
        kept = matches.where(match_ms <= person_ms + ttl_ms)
    else:
        t = F.to_timestamp(F.lit(as_of)) if isinstance(as_of, str) else F.lit(as_of)
        t_ms = F.unix_millis(t)
        kept = matches.where((person_ms <= t_ms) & (t_ms <= person_ms + ttl_ms) & (match_ms <= t_ms))
    return latest_by(
        kept.select(*CANDIDATE_COLUMNS, "taxi_partition", "taxi_offset", "person_partition", "person_offset"),
        ["person_id", "taxi_id"],
        ["taxi_ts", "taxi_partition", "taxi_offset", "person_partition", "person_offset"],
        CANDIDATE_COLUMNS,
    )


def nearest_taxi_per_request(matches: DataFrame) -> DataFrame:
    """Closest match of each request row; ties to earlier ping, smaller id, partition, offset."""
    cols = ["person_partition", "person_offset", "person_id", "taxi_id", "taxi_ts", "taxi_partition",
            "taxi_offset", "distance_m"]
    return least_by(
        matches,
        ["person_partition", "person_offset"],
        ["distance_m", "taxi_ts", "taxi_id", "taxi_partition", "taxi_offset"],
        cols,
    )


def request_match_summary(requests: DataFrame, matches: DataFrame) -> DataFrame:
    """Per request row: matches, distinct taxis, nearest distance and first candidate time.

    Matches are aggregated per request before the join, so the join sees one
    row per request on each side.
    """
    per = matches.groupBy("person_partition", "person_offset").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_distinct("taxi_id").alias("taxis"),
        F.min("distance_m").alias("nearest_m"),
        F.min("match_ts").alias("first_match_ts"),
    )
    r = requests.select("partition", "offset", "person_id", "ts")
    j = r.join(
        per,
        (F.col("partition") == F.col("person_partition")) & (F.col("offset") == F.col("person_offset")),
        "left",
    )
    return j.select(
        "partition",
        "offset",
        "person_id",
        "ts",
        F.coalesce(F.col("matches"), F.lit(0)).cast("long").alias("matches"),
        F.coalesce(F.col("taxis"), F.lit(0)).cast("long").alias("taxis"),
        "nearest_m",
        "first_match_ts",
        (F.unix_millis(F.col("first_match_ts")) - F.unix_millis(F.col("ts"))).alias("wait_ms"),
    )


def unmatched_requests(requests: DataFrame, matches: DataFrame) -> DataFrame:
    """Request rows that appear in no match (same partition and offset)."""
    m = matches.select(F.col("person_partition").alias("partition"), F.col("person_offset").alias("offset"))
    m = m.distinct()  # combined before the shuffle: a request has many matches
    return requests.join(m, ["partition", "offset"], "left_anti").select(*requests.columns)


def request_wait_histogram(summary: DataFrame) -> DataFrame:
    """Requests per whole second of wait until the first candidate (-1 holds -5..-1 ms)."""
    s = summary.where(F.col("wait_ms").isNotNull())
    bucket = F.floor(F.col("wait_ms") / 1000).cast("long")
    return s.groupBy(bucket.alias("bucket_s")).agg(F.count(F.lit(1)).alias("requests"))
