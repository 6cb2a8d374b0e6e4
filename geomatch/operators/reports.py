"""Operational reports: load per cell, volumes per hour and day, sketches.

Counts of distinct ids are exact unless the name says "approx"; Spark plans
them as a two-level aggregation that first folds (group, id) pairs, so a hot
cell is spread over many tasks before its final count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomatch.functions.geo import DEFAULT_PRECISION, utc_day, utc_hour, with_geohash
from geomatch.operators.cells import cover_cells
from geomatch.operators.matching import match_nearby
from geomatch.sources.feeds import decode


def cell_load_report(positions: DataFrame, requests: DataFrame, precision: int = DEFAULT_PRECISION) -> DataFrame:
    """Pings, distinct taxis and requests per cell; zero where none."""
    p = with_geohash(positions, precision=precision).select("geohash", "taxi_id", F.lit(1).alias("is_ping"))
    r = with_geohash(requests, precision=precision).select(
        "geohash", F.lit(None).cast("string").alias("taxi_id"), F.lit(0).alias("is_ping")
    )
    both = p.unionByName(r)
    return both.groupBy("geohash").agg(
        F.sum("is_ping").cast("long").alias("pings"),
        F.count_distinct("taxi_id").alias("taxis"),
        F.sum(1 - F.col("is_ping")).cast("long").alias("requests"),
    )


def supply_demand_per_cell_hour(positions: DataFrame, requests: DataFrame,
                                precision: int = DEFAULT_PRECISION) -> DataFrame:
    """Requests and distinct pinging taxis per cell and UTC hour."""
    p = with_geohash(positions, precision=precision).select(
        "geohash",
        utc_hour(F.col("ts")).alias("hour"),
        "taxi_id",
        F.lit(0).alias("is_request"),
    )
    r = with_geohash(requests, precision=precision).select(
        "geohash",
        utc_hour(F.col("ts")).alias("hour"),
        F.lit(None).cast("string").alias("taxi_id"),
        F.lit(1).alias("is_request"),
    )
    return p.unionByName(r).groupBy("geohash", "hour").agg(
        F.sum("is_request").cast("long").alias("requests"),
        F.count_distinct("taxi_id").alias("taxis"),
    )


def matches_per_cell_hour(matches: DataFrame) -> DataFrame:
    """Matches, distinct requests and distinct taxis per output cell (null is its own group) and UTC hour.

    A taxi matches a request many times, so matches are counted per person and taxi first.
    """
    pairs = matches.groupBy("geohash", utc_hour(F.col("match_ts")).alias("hour"), "person_id", "taxi_id").agg(F.count("*").alias("matches"))
    return pairs.groupBy("geohash", "hour").agg(
        F.sum("matches").alias("matches"),
        F.count_distinct("person_id").alias("requests"),
        F.count_distinct("taxi_id").alias("taxis"),
    )


def taxi_match_counts_daily(matches: DataFrame) -> DataFrame:
    """Matches and distinct requests per taxi and UTC day of the ping."""
    return matches.groupBy("taxi_id", utc_day(F.col("taxi_ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_distinct("person_id").alias("requests"),
    )


def approx_distinct_taxis_per_cell_day(positions: DataFrame, precision: int = DEFAULT_PRECISION,
                                       rsd: float = 0.01) -> DataFrame:
    """Exact pings and a HyperLogLog++ estimate of distinct taxis per cell and day.

    The sketch has a fixed size per group, so the aggregation never holds
    the set of ids, however busy a cell is.
    """
    return with_geohash(positions, precision=precision).groupBy("geohash", utc_day(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("pings"),
        F.approx_count_distinct("taxi_id", rsd).alias("taxis_approx"),
    )


def approx_match_distance_quantiles(matches: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact match count and approximate 50/90/99th percentile distance per cell.

    ``percentile_approx`` keeps a bounded summary per group (rank error about
    1/accuracy) and returns values that occur in the group.
    """
    q = F.percentile_approx("distance_m", [0.5, 0.9, 0.99], accuracy)
    return matches.groupBy("geohash").agg(F.count(F.lit(1)).alias("matches"), q.alias("_q")).select(
        "geohash",
        "matches",
        F.col("_q")[0].alias("p50_m"),
        F.col("_q")[1].alias("p90_m"),
        F.col("_q")[2].alias("p99_m"),
    )


def cover_fanout_stats(covered: DataFrame, row_keys: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """How many request rows cover each number of cells."""
    per_row = covered.groupBy(*row_keys).agg(F.count(F.lit(1)).cast("int").alias("cells"))
    return per_row.groupBy("cells").agg(F.count(F.lit(1)).alias("requests"))


def request_cover(requests: DataFrame, radius_m: float, precision: int = DEFAULT_PRECISION) -> DataFrame:
    """The cover of each request's circle as (partition, offset, person_id, geohash)."""
    return cover_cells(requests.select("partition", "offset", "person_id", "lon", "lat"), radius_m, precision).select(
        "partition", "offset", "person_id", "geohash"
    )


def request_fulfilment_per_cell_day(requests: DataFrame, matches: DataFrame,
                                    precision: int = DEFAULT_PRECISION) -> DataFrame:
    """Requests per request cell and UTC day, how many got a candidate, and the share.

    Matches are first folded to one row per request row, so the join sees at
    most one row per request on the match side however many taxis it drew.
    """
    matched = matches.groupBy("person_partition", "person_offset").agg(F.count(F.lit(1)).alias("_matches"))
    r = with_geohash(requests, precision=precision).select(
        "geohash", utc_day(F.col("ts")).alias("day"), "partition", "offset"
    )
    j = r.join(
        matched,
        (F.col("partition") == F.col("person_partition")) & (F.col("offset") == F.col("person_offset")),
        "left",
    )
    counts = j.groupBy("geohash", "day").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count("_matches").alias("matched"),
    )
    return counts.withColumn("matched_share", F.col("matched") / F.col("requests"))


def matches_lost_to_lateness(pings: DataFrame, requests: DataFrame, limit_ms: int) -> DataFrame:
    """Valid pings later than ``limit_ms`` that would have matched, with their number of matches.

    ``pings`` are messages of the position feed with their lateness (``late_ms``).
    """
    late = pings.where(F.col("late_ms") > limit_ms)
    lost = match_nearby(requests, decode(late, "position_feed")).groupBy(
        F.col("taxi_partition").alias("partition"), F.col("taxi_offset").alias("offset"), "taxi_id", F.col("taxi_ts").alias("ts"),
    ).agg(F.count("*").alias("lost_matches"))
    lateness = late.select("partition", "offset", F.col("late_ms").alias("lateness_ms")).distinct()
    return lost.join(lateness, ["partition", "offset"]).select("partition", "offset", "taxi_id", "ts", "lateness_ms", "lost_matches")
