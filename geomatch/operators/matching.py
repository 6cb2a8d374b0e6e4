"""Request-to-taxi matching over tables.

``match_nearby`` is the service's rule: a ride request is paired with every
taxi ping within 4,023.35 m whose time is 5 ms before to 120 s after the
request. ``match_in_buffer`` is the older rule: the ping lies inside the
request's 1/12-degree buffer circle within 120 s either way. Both keep bag
semantics: a re-sent request or ping forms pairs of its own, and a taxi that
pings every second matches one request many times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomatch.functions.geo import BUFFER_RADIUS_M, DEFAULT_PRECISION, MATCH_RADIUS_M, with_geohash
from geomatch.operators.joins import radius_join

# Window of the service: a ping may be 5 ms older and up to 120 s newer than the request.
MATCH_BEFORE_MS = 5
MATCH_AFTER_MS = 120_000
# The older rule's symmetric window.
LEGACY_WINDOW_MS = 120_000

MATCH_COLUMNS = [
    "geohash",
    "person_id",
    "person_ts",
    "person_lon",
    "person_lat",
    "person_partition",
    "person_offset",
    "taxi_id",
    "taxi_ts",
    "taxi_lon",
    "taxi_lat",
    "taxi_partition",
    "taxi_offset",
    "buffer_m",
    "distance_m",
    "match_ts",
]

MATCHES_DDL = (
    "geohash string, person_id string, person_ts timestamp, person_lon double, person_lat double, "
    "person_partition int, person_offset bigint, taxi_id string, taxi_ts timestamp, taxi_lon double, "
    "taxi_lat double, taxi_partition int, taxi_offset bigint, buffer_m double, distance_m double, "
    "match_ts timestamp"
)


def as_people(requests: DataFrame) -> DataFrame:
    """Typed requests with ``person_`` column names, ready to join."""
    return requests.select(
        "person_id",
        F.col("ts").alias("person_ts"),
        F.col("lon").alias("person_lon"),
        F.col("lat").alias("person_lat"),
        F.col("partition").alias("person_partition"),
        F.col("offset").alias("person_offset"),
    )


def as_taxis(positions: DataFrame) -> DataFrame:
    """Typed pings with ``taxi_`` column names, ready to join."""
    return positions.select(
        "taxi_id",
        F.col("ts").alias("taxi_ts"),
        F.col("lon").alias("taxi_lon"),
        F.col("lat").alias("taxi_lat"),
        F.col("partition").alias("taxi_partition"),
        F.col("offset").alias("taxi_offset"),
    )


def shape_matches(pairs: DataFrame, buffer_m: float = BUFFER_RADIUS_M,
                  precision: int = DEFAULT_PRECISION) -> DataFrame:
    """Add the output key (the taxi's cell, unless ``pairs`` has it as ``geohash``), the buffer and the match time."""
    keyed = pairs if "geohash" in pairs.columns else with_geohash(pairs, "taxi_lon", "taxi_lat", "geohash", precision)
    return keyed.select(
        "geohash",
        "person_id",
        "person_ts",
        "person_lon",
        "person_lat",
        "person_partition",
        "person_offset",
        "taxi_id",
        "taxi_ts",
        "taxi_lon",
        "taxi_lat",
        "taxi_partition",
        "taxi_offset",
        F.lit(float(buffer_m)).alias("buffer_m"),
        "distance_m",
        F.greatest(F.col("person_ts"), F.col("taxi_ts")).alias("match_ts"),
    )


def pair_requests(requests: DataFrame, positions: DataFrame, radius_m: float, before_ms: int,
                  after_ms: int, **tuning) -> DataFrame:
    """Raw pairs of typed requests and pings by time window and distance, with the ping's cell as ``geohash``.

    A ping is in many pairs, so its cell is worked out before the join. The generator keeps it
    there: Spark would otherwise put off the work until a pair is written, and repeat it for each.
    """
    taxis = with_geohash(as_taxis(positions), "taxi_lon", "taxi_lat", "_geohash")
    return radius_join(
        as_people(requests),
        taxis.select("*", F.explode(F.array("_geohash")).alias("geohash")).drop("_geohash"),
        radius_m=radius_m,
        before_ms=before_ms,
        after_ms=after_ms,
        left_point=("person_lon", "person_lat"),
        right_point=("taxi_lon", "taxi_lat"),
        left_ts="person_ts",
        right_ts="taxi_ts",
        **tuning,
    )


def match_nearby(requests: DataFrame, positions: DataFrame, radius_m: float = MATCH_RADIUS_M,
                 before_ms: int = MATCH_BEFORE_MS, after_ms: int = MATCH_AFTER_MS, **tuning) -> DataFrame:
    """Every (request, ping) pair within ``radius_m`` and the time window.

    Inputs are typed requests (person_id, ts, lon, lat, partition, offset) and
    typed pings (taxi_id, ...). The output key is the ping's 4-character cell,
    the buffer is the request's 1/12-degree circle, and the match time is the
    later of the two times.
    """
    pairs = pair_requests(requests, positions, radius_m, before_ms, after_ms, **tuning)
    return shape_matches(pairs)


def requests_nearby(requests: DataFrame, positions: DataFrame) -> DataFrame:
    """``partition`` and ``offset`` of each request that ``match_nearby`` pairs with any ping.

    The pairs themselves are not made, so taxis that crowd around a request cost little.
    """
    near = radius_join(requests, positions.select(F.col("ts").alias("taxi_ts"), F.col("lon").alias("taxi_lon"), F.col("lat").alias("taxi_lat")),
                       radius_m=MATCH_RADIUS_M, before_ms=MATCH_BEFORE_MS, after_ms=MATCH_AFTER_MS,
                       right_point=("taxi_lon", "taxi_lat"), right_ts="taxi_ts", how="left_semi")
    return near.select("partition", "offset").distinct()


def match_in_buffer(requests: DataFrame, positions: DataFrame, buffer_m: float = BUFFER_RADIUS_M,
                    window_ms: int = LEGACY_WINDOW_MS, **tuning) -> DataFrame:
    """Older rule: the ping lies inside the request's buffer circle within +-window.

    The buffer's rim counts as inside. Joining on the buffer radius directly
    gives the same pairs as covering cells, joining and then filtering.
    """
    pairs = pair_requests(requests, positions, buffer_m, window_ms, window_ms, **tuning)
    return shape_matches(pairs, buffer_m=buffer_m)
