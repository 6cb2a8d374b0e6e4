"""Matches rebuilt from the location history, for times whose feeds are no longer kept.

The history holds requests and pings side by side, told apart by their stored
text: a request has a UUID at ``personId.id``, a ping one at ``id.id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomatch.functions.geo import MATCH_RADIUS_M, with_geohash
from geomatch.functions.jsonfields import uuid_text, whole_object
from geomatch.operators.joins import radius_join
from geomatch.operators.matching import MATCH_AFTER_MS, MATCH_BEFORE_MS

_IDS = "personId: struct<id: string>, id: struct<id: string>"


def stored_ids(stored: DataFrame) -> DataFrame:
    """History rows that are a request or a ping: (person_id, taxi_id, ts, lon, lat), one id of which is null.

    Rows that name both or neither, and those stored without a valid point, are left out.
    """
    read = stored.where(F.col("lon").between(-180, 180) & F.col("lat").between(-90, 90)).withColumn("_ids", whole_object(F.col("value"), _IDS))
    # The generator keeps the filter below from parsing every text once more.
    rows = read.select(F.inline(F.array(F.struct(
        uuid_text(F.col("_ids.personId.id")).alias("person_id"), uuid_text(F.col("_ids.id.id")).alias("taxi_id"),
        F.timestamp_millis("ts_ms").alias("ts"), "lon", "lat",
    ))))
    return rows.where(F.col("person_id").isNull() != F.col("taxi_id").isNull())


def rematch_history(stored: DataFrame, radius_m: float = MATCH_RADIUS_M, before_ms: int = MATCH_BEFORE_MS,
                    after_ms: int = MATCH_AFTER_MS) -> DataFrame:
    """Every pair of a stored request and a stored ping by the service's rule, whatever keys they are stored under.

    ``stored`` has ``ts_ms``, ``value``, ``lon`` and ``lat``. Rows stored twice match twice.
    """
    rows = stored_ids(stored)
    people = rows.where("person_id IS NOT NULL").select("person_id", *(F.col(c).alias(f"person_{c}") for c in ("ts", "lon", "lat")))
    taxis = rows.where("taxi_id IS NOT NULL").select("taxi_id", *(F.col(c).alias(f"taxi_{c}") for c in ("ts", "lon", "lat")))
    return radius_join(
        people, with_geohash(taxis, "taxi_lon", "taxi_lat"), radius_m, before_ms, after_ms,
        left_point=("person_lon", "person_lat"), right_point=("taxi_lon", "taxi_lat"), left_ts="person_ts", right_ts="taxi_ts",
        select=("geohash", "person_id", F.unix_millis("person_ts").alias("person_ts_ms"), "person_lon", "person_lat",
                "taxi_id", F.unix_millis("taxi_ts").alias("taxi_ts_ms"), "taxi_lon", "taxi_lat", "distance_m"),
    )
