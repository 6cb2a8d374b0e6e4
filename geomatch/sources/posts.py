"""Raw ride-request bodies posted by the rider web page.

A body is valid when, ignoring surrounding white space, it is a JSON object
with ``id`` a UUID string and ``lat`` and ``lon`` finite JSON numbers
(strings are invalid) in range. Extra fields are ignored. A body posted twice
is two requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomatch.functions.jsonfields import CORRUPT, is_json_object, is_uuid, raw_object

_POST_DDL = f"id string, lat double, lon double, {CORRUPT} string"


def classify_posts(posts: DataFrame) -> DataFrame:
    """Every post with its reason (``ok`` or why not) and decoded fields.

    Typed parsing nulls a number written as a string; the raw-object parse
    tells malformed bodies apart.
    """
    typed = F.from_json(F.col("body"), _POST_DDL, {"columnNameOfCorruptRecord": CORRUPT})
    raw = raw_object(F.col("body"), "id")
    df = posts.withColumn("_t", typed).withColumn("_r", raw)
    lat, lon, pid = F.col("_t.lat"), F.col("_t.lon"), F.col("_r.id")
    is_object = is_json_object(F.col("_r"))
    reason = (
        F.when(F.col("body").isNull(), "null_body")
        .when(~F.coalesce(is_object, F.lit(False)), "bad_json")
        .when(~is_uuid(pid), "bad_id")
        .when(~F.coalesce(lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0), F.lit(False)), "bad_position")
        .otherwise("ok")
    )
    out = df.select(
        "post_id",
        "received_at",
        "body",
        reason.alias("reason"),
        F.lower(pid).alias("person_id"),
        lon.alias("lon"),
        lat.alias("lat"),
    )
    return out.select(F.inline(F.array(F.struct(*out.columns))))


def valid_posts(posts: DataFrame) -> DataFrame:
    """Valid posts as typed requests: post_id, person_id, ts, lon, lat."""
    c = classify_posts(posts)
    return c.where(F.col("reason") == "ok").select(
        "post_id", "person_id", F.col("received_at").alias("ts"), "lon", "lat"
    )


def rejected_posts(posts: DataFrame) -> DataFrame:
    c = classify_posts(posts)
    return c.where(F.col("reason") != "ok").select("post_id", "received_at", "reason", "body")
