"""Operators over ordered sequences: previous ping, repeats, distance, lateness.

Comparing a row with the one before it needs a window ordered within a key.
A window partitioned by the key alone would send a busy taxi (or a whole
topic partition) to one task, so these operators split each key into time
or offset buckets, work inside each bucket, and stitch bucket boundaries
with a small per-bucket summary (its last row, or its maximum).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geomatch.functions.geo import DEFAULT_PRECISION, haversine_m, utc_day, with_geohash

HOUR_MS = 3_600_000
OFFSET_BLOCK = 100_000


def with_previous(df: DataFrame, keys: list[str], order: list[str], values: list[str],
                  bucket: str, prefix: str = "prev_") -> DataFrame:
    """Add ``prev_<v>`` for each value: its value on the row just before in the
    key's ``order``, crossing bucket boundaries.

    Each (key, bucket) is windowed on its own; the first row of a bucket takes
    the last row of the nearest earlier bucket of the same key.
    """
    w = Window.partitionBy(*keys, bucket).orderBy(*order)
    local = df.withColumn("_rn", F.row_number().over(w))
    for v in values:
        local = local.withColumn(f"_lag_{v}", F.lag(v).over(w))
    last = df.groupBy(*keys, bucket).agg(F.max_by(F.struct(*values), F.struct(*order)).alias("_last"))
    carry = last.withColumn("_carry", F.lag("_last").over(Window.partitionBy(*keys).orderBy(bucket))).select(
        *keys, bucket, "_carry"
    )
    j = local.join(carry, [*keys, bucket], "left")
    for v in values:
        j = j.withColumn(
            f"{prefix}{v}", F.when(F.col("_rn") == 1, F.col("_carry")[v]).otherwise(F.col(f"_lag_{v}"))
        )
    return j.drop("_rn", "_carry", *[f"_lag_{v}" for v in values])


def collapse_repeated_pings(positions: DataFrame, bucket_ms: int = HOUR_MS) -> DataFrame:
    """Drop pings that only repeat their taxi's previous position.

    A taxi's rows are ordered by ts, partition, offset; a row is kept when it
    is the taxi's first or its (lon, lat) differs from the row before.
    """
    cols = positions.columns
    b = positions.withColumn("_bucket", F.floor(F.unix_millis(F.col("ts")) / bucket_ms))
    p = with_previous(b, ["taxi_id"], ["ts", "partition", "offset"], ["lon", "lat"], "_bucket")
    moved = F.col("prev_lon").isNull() | (F.col("prev_lon") != F.col("lon")) | (F.col("prev_lat") != F.col("lat"))
    return p.where(moved).select(*cols)


def taxi_distance_daily(positions: DataFrame) -> DataFrame:
    """Distance covered per taxi and UTC day: the sum of great-circle steps
    between consecutive pings of that day (ordered by ts, partition, offset).

    One taxi's day is small enough for one window, so the feed is read once."""
    day = Window.partitionBy("taxi_id", "day").orderBy("ts", "partition", "offset")
    rows = positions.withColumn("day", utc_day(F.col("ts"))).withColumn("before", F.lag(F.struct("lon", "lat")).over(day))
    step = F.coalesce(haversine_m(F.col("before.lon"), F.col("before.lat"), F.col("lon"), F.col("lat")), F.lit(0.0))
    return rows.groupBy("taxi_id", "day").agg(F.count("*").alias("pings"), F.sum(step).alias("distance_m"))


# A taxi silent for longer than this between two pings is taken as offline in between.
DWELL_MAX_GAP_MS = 300_000


def taxi_dwell_per_cell_hour(positions: DataFrame, max_gap_ms: int = DWELL_MAX_GAP_MS,
                             bucket_ms: int = HOUR_MS, precision: int = DEFAULT_PRECISION) -> DataFrame:
    """Time taxis spend per cell and UTC hour, from consecutive pings.

    Each taxi's pings are ordered by ts, partition, offset. The gap from a
    ping to the next one, when at most ``max_gap_ms``, is credited to the cell
    of the earlier ping and split at hour boundaries; longer gaps count as
    offline. ``taxis`` counts distinct taxis credited in the cell and hour
    (a zero-length gap between copies of one reading included).
    """
    b = positions.withColumn("_bucket", F.floor(F.unix_millis(F.col("ts")) / bucket_ms))
    p = with_previous(b, ["taxi_id"], ["ts", "partition", "offset"], ["lon", "lat", "ts"], "_bucket")
    t1, t2 = F.unix_millis(F.col("prev_ts")), F.unix_millis(F.col("ts"))
    steps = p.where(F.col("prev_ts").isNotNull() & (t2 - t1 <= max_gap_ms)).select(
        "taxi_id", F.col("prev_lon").alias("lon"), F.col("prev_lat").alias("lat"),
        t1.alias("_t1"), t2.alias("_t2"),
    )
    first = F.floor(F.col("_t1") / HOUR_MS)
    last = F.floor((F.col("_t2") - 1) / HOUR_MS)
    hours = with_geohash(steps, precision=precision).withColumn(
        "_h", F.explode(F.sequence(first, F.when(last > first, last).otherwise(first)))
    )
    start = F.col("_h") * HOUR_MS
    part = (F.when(F.col("_t2") < start + HOUR_MS, F.col("_t2")).otherwise(start + HOUR_MS)
            - F.when(F.col("_t1") > start, F.col("_t1")).otherwise(start))
    return hours.groupBy("geohash", F.timestamp_millis(start).alias("hour")).agg(
        F.count_distinct("taxi_id").alias("taxis"),
        (F.sum(part) / 1000.0).alias("dwell_s"),
    )


def dedupe_resent_positions(positions: DataFrame) -> DataFrame:
    """One row per reading (taxi_id, ts, lon, lat), with the smallest (partition, offset)."""
    first = F.min(F.struct("partition", "offset")).alias("_first")
    return positions.groupBy("taxi_id", "ts", "lon", "lat").agg(first).select(
        "taxi_id", "ts", "lon", "lat", F.col("_first.partition").alias("partition"),
        F.col("_first.offset").alias("offset"),
    )


LATENESS_BANDS = [("in_order", 0), ("le_1s", 1_000), ("le_2min", 120_000), ("le_1h", 3_600_000)]


def lateness(messages: DataFrame, keys: list[str], block: int = OFFSET_BLOCK) -> DataFrame:
    """Add ``late_ms``: the greatest timestamp among earlier offsets of the same
    topic partition minus the row's own, or 0 when negative or first.

    Rows are (keys..., partition, offset, timestamp), one per message. The
    running maximum is computed per block of offsets and carried across
    blocks from a per-block summary, so no task holds a whole partition.
    """
    part = [*keys, "partition"]
    m = messages.withColumn("_block", F.floor(F.col("offset") / block))
    w = Window.partitionBy(*part, "_block").orderBy("offset").rangeBetween(Window.unboundedPreceding, -1)
    local = m.withColumn("_local", F.max("timestamp").over(w))
    per_block = m.groupBy(*part, "_block").agg(F.max("timestamp").alias("_bmax"))
    wb = Window.partitionBy(*part).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.withColumn("_carry", F.max("_bmax").over(wb)).select(*part, "_block", "_carry")
    j = local.join(carry, [*part, "_block"], "left")
    prev = F.greatest(F.col("_local"), F.col("_carry"))
    late = F.unix_millis(prev) - F.unix_millis(F.col("timestamp"))
    late = F.when(late.isNull() | (late < 0), F.lit(0)).otherwise(late)
    return j.withColumn("late_ms", late.cast("long")).drop("_block", "_local", "_carry")


def late_arrival_report(messages: DataFrame) -> DataFrame:
    """Messages and greatest lateness per feed and lateness band.

    ``messages`` has (feed, partition, offset, timestamp), any number of
    copies per message; each (feed, partition, offset) counts once.
    """
    once = messages.select("feed", "partition", "offset", "timestamp").distinct()
    lat = lateness(once, ["feed"])
    band = F.lit("over_1h")
    for name, bound in reversed(LATENESS_BANDS):
        band = F.when(F.col("late_ms") <= bound, F.lit(name)).otherwise(band)
    return lat.groupBy("feed", band.alias("band")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.max("late_ms").alias("max_late_ms"),
    )
