"""The searchable location history: keyed, timed values with an optional point.

The history is a multiset of ``(key, ts_ms, value, lon, lat)`` rows stored as
a Parquet table partitioned by UTC ``day`` and ``key``; repeated rows are
kept. Lookups take a table of probes and answer all of them in one join:

* ``lookup_time_range``: rows of the probe's key in a closed time range;
* ``lookup_radius``: the same, restricted to a distance from a centre;
* ``lookup_radius_all_keys``: a distance-and-time search under any key.

A probe is copied to the time buckets its range meets (and, without a key, to
the grid cells its circle meets) and joined on them, which splits a hot key. The
buckets and cells grow with the probe's range and radius, so a probe of ten
years or a whole continent still makes a few copies. The ranges of all probes
together limit which days of the history are read, and equality on ``key``
lets Spark skip the partitions of other keys when the probe side is small.
Distance searches add a bounding-box test before the haversine.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geomatch.functions.geo import (
    EARTH_RADIUS_M,
    haversine_m,
    lon_half_width_deg,
    reaches_pole,
    utc_day_of_ms,
)
from geomatch.operators.joins import BandGrid

HISTORY_DDL = "key string, ts_ms bigint, value string, lon double, lat double"
HOUR_MS = 3_600_000
HISTORY_COLUMNS = ["key", "ts_ms", "value", "lon", "lat"]


# Each level of time buckets or grid cells is so many times as wide as the one below; above the last, one holds all.
GROWTH = 8
TIME_LEVELS = 7
CELL_GROWTH = 4
CELL_LEVELS = 5
# Epoch milliseconds of the first and last day that a date can hold as four digits.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999


def with_day(history: DataFrame) -> DataFrame:
    """Add the UTC date of ``ts_ms`` as ``day``."""
    return history.withColumn("day", utc_day_of_ms(F.col("ts_ms")))


def to_store(history: DataFrame, *more: str) -> DataFrame:
    """Rows as the history table stores them, with the columns in ``more``.

    An empty and a null key share a partition, so ``null_key`` tells them apart.
    """
    return with_day(history.select(*HISTORY_COLUMNS, *more)).withColumn("null_key", F.col("key").isNull())


def append_history(history: DataFrame, path: str) -> None:
    """Append rows to the history table at ``path``, partitioned by day and key.

    Nothing is merged or dropped. A rebalance on (day, key) lets adaptive
    execution split a hot key over several writers and merge small ones,
    and rows are sorted by time inside each file so row groups prune on
    ``ts_ms``.
    """
    (to_store(history).hint("rebalance", "day", "key")
     .sortWithinPartitions("day", "key", "ts_ms")
     .write.mode("append").partitionBy("day", "key").parquet(path))


def read_history(spark: SparkSession, path: str, folders: Sequence[str] = ()) -> DataFrame:
    """The history table, or only some ``folders`` of it, with its day, and ``key_partition``, by which lookups skip other keys' partitions."""
    reader = spark.read.schema(f"{HISTORY_DDL}, null_key boolean, day date").option("basePath", path)
    stored = reader.parquet(*(f"{path}/{folder}" for folder in folders) if folders else [path])
    part = F.coalesce("key", F.lit(""))
    return stored.select(F.when(~F.col("null_key"), part).alias("key"), *HISTORY_COLUMNS[1:], "day", part.alias("key_partition"))


def _time_level(hour_ms: int) -> Column:
    """The lowest level at which a probe's range meets at most ``GROWTH + 1`` buckets."""
    span = F.col("t_to_ms").cast("double") - F.col("t_from_ms").cast("double")
    level = F.lit(TIME_LEVELS)
    for n in reversed(range(TIME_LEVELS)):
        level = F.when(span <= hour_ms * GROWTH ** (n + 1), n).otherwise(level)
    return level


def _bucket(ts_ms: Column, level: Column, hour_ms: int) -> Column:
    return F.when(level == TIME_LEVELS, F.lit(0)).otherwise(F.floor(ts_ms / (hour_ms * F.pow(F.lit(GROWTH), level)))).cast("long")


def _cell_level(radius_m: Column, cell_m: float) -> Column:
    """The lowest level whose cells are at least half as wide as the radius."""
    level = F.lit(CELL_LEVELS)
    for n in reversed(range(CELL_LEVELS)):
        level = F.when(radius_m <= 2 * cell_m * CELL_GROWTH**n, n).otherwise(level)
    return level


def _keyed(history: DataFrame, probes: DataFrame, hour_ms: int, cell_m: float | None = None) -> tuple[DataFrame, DataFrame]:
    """Both sides with the join column ``_place``/``_hplace``: level, time bucket and, with ``cell_m``, grid cell.

    History rows get a place on each level that a probe uses. These levels and
    the outer bounds of all ranges are one small row, read first.
    """
    p = probes.where(F.col("t_from_ms") <= F.col("t_to_ms")).withColumn("_t", _time_level(hour_ms))
    p = p.withColumn("_c", _cell_level(F.col("_prad"), cell_m) if cell_m else F.lit(0))
    bounds = _outer_box() if "_prad" in p.columns else []
    used = p.agg(F.min("t_from_ms").alias("lo"), F.max("t_to_ms").alias("hi"), F.collect_set(F.struct("_t", "_c")).alias("levels"), *bounds).first()

    def on_grid(at: Column, everywhere: Column) -> Column:
        return F.when(F.col("_c") < CELL_LEVELS, at).otherwise(everywhere) if cell_m else everywhere

    grid, zero = BandGrid.by_row(F.col("_deg"), F.col("_bands")), F.lit(0).cast("long")
    grids = [BandGrid((cell_m or 1e6) * CELL_GROWTH**n) for n in [*range(CELL_LEVELS), CELL_LEVELS - 1]]
    of_level = {
        "_deg": F.element_at(F.array(*(F.lit(g.band_deg) for g in grids)), F.col("_c") + 1),
        "_bands": F.element_at(F.array(*(F.lit(g.bands) for g in grids)), F.col("_c") + 1),
    }
    buckets = F.sequence(*(_bucket(F.col(t), F.col("_t"), hour_ms) for t in ("t_from_ms", "t_to_ms")))
    p = p.withColumn("_b", F.explode(buckets)).withColumns(of_level)
    p = p.withColumn("_g", F.explode(on_grid(grid.cover(F.col("_plon"), F.col("_plat"), F.col("_prad")), F.array(zero))))
    p = p.withColumn("_place", F.struct("_t", "_c", "_b", "_g")).drop("_t", "_c", "_b", "_g", *of_level)

    h = history.where(F.col("ts_ms").between(used.lo, used.hi) if used.levels else F.lit(False))
    if "day" in h.columns and used.levels:
        lo, hi = (utc_day_of_ms(F.lit(min(max(t, FIRST_MS), LAST_MS))) for t in (used.lo, used.hi))
        h = h.where(F.col("day").between(lo, hi))
    if bounds and used.south is not None:
        # Files of a merged history are ordered in space, so these bounds skip most of what no circle touches.
        h = h.where(F.col("lat").between(used.south, used.north) & F.col("lon").between(used.west, used.east))
    levels = F.array(*(F.struct(F.lit(t).alias("_t"), F.lit(c).alias("_c")) for t, c in sorted(used.levels) or [(0, 0)]))
    h = h.select("*", F.inline(levels)).withColumns(of_level)
    cell = on_grid(grid.cell(F.col("lon"), F.col("lat")), zero)
    h = h.withColumn("_hplace", F.struct("_t", "_c", _bucket(F.col("ts_ms"), F.col("_t"), hour_ms).alias("_b"), cell.alias("_g")))
    return h.drop("_t", "_c", *of_level), p


def _outer_box() -> list[Column]:
    """The box around the circles of all probes; all longitudes if one crosses the antimeridian or reaches a pole."""
    lon, lat, radius = F.col("_plon"), F.col("_plat"), F.col("_prad")
    high = F.degrees(radius / EARTH_RADIUS_M) + 1e-6
    wide = lon_half_width_deg(lat, radius) + 1e-6
    around = reaches_pole(lat, radius) | (F.abs(lon) + wide > 180.0)
    return [
        F.min(lat - high).alias("south"), F.max(lat + high).alias("north"),
        F.min(F.when(around, -180.0).otherwise(lon - wide)).alias("west"), F.max(F.when(around, 180.0).otherwise(lon + wide)).alias("east"),
    ]


def _same_key(history: DataFrame) -> list[Column]:
    own = [F.col("_pkey") == F.col("key")]
    return [*own, F.col("_pkey") == F.col("key_partition")] if "key_partition" in history.columns else own


def _dealt(probes: DataFrame, *keys: str) -> DataFrame:
    """Shuffle the copies by the join columns: their true size then decides whether they are broadcast."""
    return probes.repartition(*keys)


def _in_range() -> Column:
    return (F.col("ts_ms") >= F.col("t_from_ms")) & (F.col("ts_ms") <= F.col("t_to_ms"))


def lookup_time_range(history: DataFrame, probes: DataFrame, hour_ms: int = HOUR_MS) -> DataFrame:
    """Rows of each probe's key in its closed time range, with or without a point.

    Probes with a null key or an empty range give no rows; a row stored twice
    is returned twice.
    """
    p = probes.where(F.col("key").isNotNull()).select("probe_id", F.col("key").alias("_pkey"), "t_from_ms", "t_to_ms")
    h, p = _keyed(history, p, hour_ms)
    cond = [*_same_key(h), F.col("_place") == F.col("_hplace"), _in_range()]
    return _dealt(p, "_pkey", "_place").join(h, cond, "inner").select("probe_id", *HISTORY_COLUMNS)


def _box(lon: Column, lat: Column, plon: Column, plat: Column, radius: Column) -> Column:
    """Cheap test that a point can be within ``radius`` of the centre."""
    deg = F.degrees(radius / EARTH_RADIUS_M)
    lat_ok = F.abs(lat - plat) <= deg
    half = lon_half_width_deg(plat, radius)
    dlon = F.abs(F.pmod(lon - plon + 180.0, F.lit(360.0)) - 180.0)
    return lat_ok & (reaches_pole(plat, radius) | (dlon <= half + 1e-9))


def lookup_radius(history: DataFrame, probes: DataFrame, hour_ms: int = HOUR_MS) -> DataFrame:
    """Rows of the probe's key in its time range within ``radius_m`` of its centre.

    Rows without a point are skipped; near rows under other keys are not
    returned. Adds ``distance_m``.
    """
    p = probes.where(F.col("key").isNotNull() & F.col("lon").isNotNull() & F.col("lat").isNotNull()).select(
        "probe_id", F.col("key").alias("_pkey"), "t_from_ms", "t_to_ms",
        F.col("lon").alias("_plon"), F.col("lat").alias("_plat"), F.col("radius_m").alias("_prad"),
    )
    h, p = _keyed(history.where(F.col("lon").isNotNull() & F.col("lat").isNotNull()), p, hour_ms)
    dist = haversine_m(F.col("_plon"), F.col("_plat"), F.col("lon"), F.col("lat"))
    cond = [
        *_same_key(h),
        F.col("_place") == F.col("_hplace"),
        _in_range(),
        _box(F.col("lon"), F.col("lat"), F.col("_plon"), F.col("_plat"), F.col("_prad")),
        dist <= F.col("_prad"),
    ]
    return _dealt(p, "_pkey", "_place").join(h, cond, "inner").select("probe_id", *HISTORY_COLUMNS, dist.alias("distance_m"))


def lookup_radius_all_keys(history: DataFrame, probes: DataFrame, hour_ms: int = HOUR_MS,
                           cell_m: float = 5_000.0) -> DataFrame:
    """Distance-and-time search of the whole history, whatever the stored key.

    History points are keyed by the banded grid; each probe is copied to the
    grid cells meeting its circle's bounding box and to its time buckets.
    """
    p = probes.where(F.col("lon").isNotNull() & F.col("lat").isNotNull() & F.col("radius_m").isNotNull()).select(
        "probe_id", "t_from_ms", "t_to_ms",
        F.col("lon").alias("_plon"), F.col("lat").alias("_plat"), F.col("radius_m").alias("_prad"),
    )
    h, p = _keyed(history.where(F.col("lon").isNotNull() & F.col("lat").isNotNull()), p, hour_ms, cell_m)
    dist = haversine_m(F.col("_plon"), F.col("_plat"), F.col("lon"), F.col("lat"))
    level = F.abs(F.col("lat") - F.col("_plat")) <= F.degrees(F.col("_prad") / EARTH_RADIUS_M) + 1e-9
    cond = [F.col("_place") == F.col("_hplace"), _in_range(), level, dist <= F.col("_prad")]
    return _dealt(p, "_place").join(h, cond, "inner").select("probe_id", *HISTORY_COLUMNS, dist.alias("distance_m"))


def probe_hit_counts(history: DataFrame, probes: DataFrame, hour_ms: int = HOUR_MS) -> DataFrame:
    """Hits per probe, zero included, each probe answered by the lookup its fields call for.

    No centre: a time lookup; centre and key: a radius lookup; centre
    without key: a search under all keys.
    """
    has_centre = F.col("lon").isNotNull() & F.col("lat").isNotNull()
    time_p = probes.where(~has_centre)
    radius_p = probes.where(has_centre & F.col("key").isNotNull())
    all_p = probes.where(has_centre & F.col("key").isNull())
    hits = (
        lookup_time_range(history, time_p, hour_ms).select("probe_id")
        .unionByName(lookup_radius(history, radius_p, hour_ms).select("probe_id"))
        .unionByName(lookup_radius_all_keys(history, all_p, hour_ms).select("probe_id"))
        .groupBy("probe_id").agg(F.count(F.lit(1)).alias("hits"))
    )
    mode = F.when(~has_centre, "time").when(F.col("key").isNotNull(), "radius").otherwise("all_keys")
    return (
        probes.select("probe_id", mode.alias("mode"))
        .join(hits, "probe_id", "left")
        .select("probe_id", "mode", F.coalesce(F.col("hits"), F.lit(0)).cast("long").alias("hits"))
    )
