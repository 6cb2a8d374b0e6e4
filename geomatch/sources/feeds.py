"""Keyed JSON message feeds: fixed envelope schema, strict decoding, quarantine.

A feed is a capture of a message topic, one row per delivered message, with
the envelope columns ``key value topic partition offset timestamp
timestamp_type``. ``(partition, offset)`` names one message; a repeated capture
of the same offset is an identical copy and counts once, while a re-send under
a new offset is a message of its own.

Every message is classified by the first rule it fails, in this order:

``null_value``   the value is null (an empty tombstone message)
``bad_json``     the value is not one JSON object
``bad_id``       a required id is missing or not a UUID
``bad_position`` a required point is missing or invalid
``ok``           none of the above

Message keys are never trusted: ids come from the value. Unknown fields are
ignored. Ids are returned in lower case.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geomatch.functions.jsonfields import (
    circle_fields,
    finite_coordinates,
    is_json_object,
    plain_match,
    plain_message,
    point_fields,
    whole_object,
    uuid_text,
)

ENVELOPE_DDL = (
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestamp_type int"
)

REASONS = ("null_value", "bad_json", "bad_id", "bad_position", "ok")

POSITION_COLUMNS = ["taxi_id", "ts", "lon", "lat", "partition", "offset"]
REQUEST_COLUMNS = ["person_id", "ts", "lon", "lat", "partition", "offset"]
MATCH_COLUMNS = [
    "geohash",
    "person_id",
    "person_lon",
    "person_lat",
    "buffer_m",
    "taxi_id",
    "taxi_lon",
    "taxi_lat",
    "match_ts",
    "partition",
    "offset",
]

POSITIONS_DDL = "taxi_id string, ts timestamp, lon double, lat double, partition int, offset bigint"
REQUESTS_DDL = "person_id string, ts timestamp, lon double, lat double, partition int, offset bigint"
MATCHES_DDL = (
    "geohash string, person_id string, person_lon double, person_lat double, buffer_m double, "
    "taxi_id string, taxi_lon double, taxi_lat double, match_ts timestamp, partition int, "
    "offset bigint"
)


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read a captured feed with the fixed envelope schema (no inference)."""
    return spark.read.schema(ENVELOPE_DDL).parquet(path)


def _reason(value: Column, top: Column, id_ok: Column, point_ok: Column) -> Column:
    return (
        F.when(value.isNull(), "null_value")
        .when(~is_json_object(top) | ~F.is_valid_utf8(value), "bad_json")
        .when(~F.coalesce(id_ok, F.lit(False)), "bad_id")
        .when(~F.coalesce(point_ok, F.lit(False)), "bad_position")
        .otherwise("ok")
    )


def _settled(df: DataFrame, *cols) -> DataFrame:
    """Select ``cols`` behind a generator so later filters cannot be pushed into them.

    Without this, a filter on ``reason`` is rewritten in terms of the JSON
    parsing expressions and every message is parsed once per reference.
    """
    return df.select(F.inline(F.array(F.struct(*cols))))


ENTITY = "struct<id: string>"


def _envelope(env: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return env.select(
        *keep,
        "partition",
        "offset",
        "timestamp",
        F.col("key").cast("string").alias("raw_key"),
        F.col("value").cast("string").alias("raw_value"),
    )


def _read(e: DataFrame, plain: Column, fields: str) -> DataFrame:
    """Add the message as ``_top``: ``plain``, or parsed with ``fields`` where that is null."""
    e = e.withColumn("_plain", plain)
    e = e.withColumn("_other", F.when(F.col("_plain").isNull(), finite_coordinates(F.col("raw_value"))))
    return e.withColumn("_top", F.coalesce("_plain", whole_object(F.col("_other"), fields)))


def _one_point(env: DataFrame, entity: str) -> DataFrame:
    """Messages with one id and one point; those in the plain form are not parsed, the others once."""
    fields = f"{entity}: {ENTITY}, position: struct<type: string, coordinates: array<double>>"
    e = _read(_envelope(env), plain_message(F.col("raw_value"), entity), fields)
    return e.withColumns({"_id": uuid_text(F.col(f"_top.{entity}.id")), "_pt": point_fields(F.col("_top.position"))})


def classify_positions(env: DataFrame) -> DataFrame:
    """Every position message with its reason and decoded ping columns."""
    e = _one_point(env, "id")
    return _settled(
        e,
        "partition",
        "offset",
        "timestamp",
        "raw_key",
        "raw_value",
        _reason(F.col("raw_value"), F.col("_top"), F.col("_id").isNotNull(), F.col("_pt.ok")).alias("reason"),
        F.col("_id").alias("taxi_id"),
        F.col("timestamp").alias("ts"),
        F.col("_pt.lon").alias("lon"),
        F.col("_pt.lat").alias("lat"),
    )


def classify_requests(env: DataFrame) -> DataFrame:
    """Every request message with its reason and decoded request columns."""
    e = _one_point(env, "personId")
    return _settled(
        e,
        "partition",
        "offset",
        "timestamp",
        "raw_key",
        "raw_value",
        _reason(F.col("raw_value"), F.col("_top"), F.col("_id").isNotNull(), F.col("_pt.ok")).alias("reason"),
        F.col("_id").alias("person_id"),
        F.col("timestamp").alias("ts"),
        F.col("_pt.lon").alias("lon"),
        F.col("_pt.lat").alias("lat"),
    )


def classify_matches(env: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every archived match message with its reason and flat match columns.

    The buffer radius travels in km; it is returned in metres, or null when
    the circle has no numeric radius in km (the row stays valid). ``keep`` names
    more columns of ``env`` that stay.
    """
    point = "struct<type: string, coordinates: array<double>>"
    circle = "struct<radius: double, properties: struct<radius_units: string>>"
    person = f"struct<personId: {ENTITY}, position: {point}, buffer: {circle}>"
    fields = f"bufferedPerson: {person}, taxi: struct<id: {ENTITY}, position: {point}>"
    e = _read(_envelope(env, keep), plain_match(F.col("raw_value")), fields)
    e = e.withColumns({
        "_pid": uuid_text(F.col("_top.bufferedPerson.personId.id")), "_ppt": point_fields(F.col("_top.bufferedPerson.position")),
        "_tid": uuid_text(F.col("_top.taxi.id.id")), "_tpt": point_fields(F.col("_top.taxi.position")),
    })
    ids_ok = F.col("_pid").isNotNull() & F.col("_tid").isNotNull()
    points_ok = F.col("_ppt.ok") & F.col("_tpt.ok")
    return _settled(
        e,
        *keep,
        "partition",
        "offset",
        "timestamp",
        "raw_key",
        "raw_value",
        _reason(F.col("raw_value"), F.col("_top"), ids_ok, points_ok).alias("reason"),
        F.when(F.col("raw_key").rlike(r'\A\{"geohash":"[0-9a-z]*"\}\z'), F.substring_index(F.substring_index("raw_key", '"', -2), '"', 1))
        .otherwise(F.from_json(F.col("raw_key"), "geohash string")["geohash"]).alias("geohash"),
        F.col("_pid").alias("person_id"),
        F.col("_ppt.lon").alias("person_lon"),
        F.col("_ppt.lat").alias("person_lat"),
        circle_fields(F.col("_top.bufferedPerson.buffer")).alias("buffer_m"),
        F.col("_tid").alias("taxi_id"),
        F.col("_tpt.lon").alias("taxi_lon"),
        F.col("_tpt.lat").alias("taxi_lat"),
        F.col("timestamp").alias("match_ts"),
    )


CLASSIFIERS = {
    "position_feed": (classify_positions, POSITION_COLUMNS, POSITIONS_DDL),
    "request_feed": (classify_requests, REQUEST_COLUMNS, REQUESTS_DDL),
    "match_feed": (classify_matches, MATCH_COLUMNS, MATCHES_DDL),
}


def one_per_offset(df: DataFrame) -> DataFrame:
    """Keep one row per message: repeated captures share (partition, offset).

    Repeated captures are identical rows, so a hash ``distinct`` over the
    projected columns keeps exactly one per (partition, offset), with a
    map-side partial aggregation, instead of a sort-based ``first()``.
    """
    return df.distinct()


def decode(env: DataFrame, feed: str) -> DataFrame:
    """Valid messages of a feed as typed rows, one per (partition, offset)."""
    classify, columns, _ = CLASSIFIERS[feed]
    return one_per_offset(classify(env).where(F.col("reason") == "ok").select(*columns))


def ingest_positions(env: DataFrame) -> DataFrame:
    return decode(env, "position_feed")


def ingest_requests(env: DataFrame) -> DataFrame:
    return decode(env, "request_feed")


def ingest_matches(env: DataFrame) -> DataFrame:
    return decode(env, "match_feed")


def rejects(classified: DataFrame, feed: str, once: bool = True) -> DataFrame:
    """Quarantine rows: every invalid message (``once``, or as often as captured), with reason and raw text."""
    bad = classified.where(F.col("reason") != "ok").select(
        F.lit(feed).alias("feed"), "partition", "offset", "reason", "raw_key", "raw_value", "timestamp"
    )
    return one_per_offset(bad) if once else bad


def validation_counts(classified: DataFrame, feed: str) -> DataFrame:
    """Messages per reason for one feed, each (partition, offset) counted once."""
    once = one_per_offset(classified.select("partition", "offset", "reason"))
    return once.groupBy("reason").agg(F.count(F.lit(1)).alias("messages")).select(
        F.lit(feed).alias("feed"), "reason", "messages"
    )


@dataclass
class DecodedFeed:
    """A feed decoded once and stored split by status: typed rows and quarantine."""

    valid: DataFrame
    rejects: DataFrame
    path: str


def store_decoded(spark: SparkSession, env: DataFrame, feed: str, path: str) -> DecodedFeed:
    """Decode a feed in one pass and write it partitioned by status.

    One scan and one shuffle (the per-offset dedupe) produce both the typed
    table (``status=valid``, typed columns only) and the quarantine
    (``status=rejected``, raw key and value kept). Both are read back from
    storage, which also cuts the lineage for the jobs that follow.
    """
    classify, columns, ddl = CLASSIFIERS[feed]
    c = classify(env)
    ok = F.col("reason") == "ok"
    rows = one_per_offset(
        c.select(
            *columns,
            "reason",
            F.when(~ok, F.col("raw_key")).alias("raw_key"),
            F.when(~ok, F.col("raw_value")).alias("raw_value"),
            F.col("timestamp"),
            F.when(ok, "valid").otherwise("rejected").alias("status"),
        )
    )
    rows.write.mode("overwrite").partitionBy("status").parquet(path)
    schema = f"{ddl}, reason string, raw_key string, raw_value string, timestamp timestamp, status string"
    stored = spark.read.schema(schema).parquet(path)
    valid = stored.where(F.col("status") == "valid").select(*columns)
    bad = stored.where(F.col("status") == "rejected").select(
        F.lit(feed).alias("feed"), "partition", "offset", "reason", "raw_key", "raw_value", "timestamp"
    )
    return DecodedFeed(valid=valid, rejects=bad, path=path)
