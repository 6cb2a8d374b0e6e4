"""The nearest ping to each request, found from coarse to fine.

Pings are summed up in a pyramid: cells of three sizes, by time slices. Each
cell and slice is stood for by one of its pings, which bounds the distance of
the nearest from both sides. A request first meets the coarse cells in reach and
keeps those that may hold its nearest ping; only these are opened, twice, before
the pings themselves are compared. So a request never meets a whole city, and the
answer is exact.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geomatch.functions.geo import EARTH_RADIUS_M, haversine_m
from geomatch.operators.joins import radius_join
from geomatch.operators.views import least_by
from geomatch.session import RunDir

# Cells of level b are 180 / 2**b degrees high and twice as wide: about 10 km, 1.2 km and 150 m high.
LEVELS = (11, 14, 17)
SLICE_MS = 30_000
REQUEST = ["person_partition", "person_offset"]


def reach_m(level: int) -> float:
    """No two points of a cell lie further apart: up its height, then along its width at the equator."""
    return 3 * math.radians(180.0 / 2**level) * EARTH_RADIUS_M + 1.0


def _place() -> dict[str, Column]:
    """The finest cell of a ping, and its time slice."""
    cells = 2 ** LEVELS[-1]
    return {
        "y": F.floor((F.col("taxi_lat") + 90.0) / 180.0 * cells).cast("long"),
        "x": F.floor((F.col("taxi_lon") + 180.0) / 360.0 * cells).cast("long"),
        "slice": F.floor(F.unix_millis("taxi_ts") / SLICE_MS),
    }


def _cells(places: DataFrame, finer: int, level: int) -> DataFrame:
    """Cells of ``level`` and slices that hold pings, with the place ``at`` of one of these, from finer cells."""
    up = [F.shiftright(c, finer - level).alias(c) for c in ("y", "x")]
    return places.select(*up, "slice", "at").groupBy("y", "x", "slice").agg(F.min("at").alias("at"))


def _promising(cells: DataFrame, level: int, most_m: float, before_ms: int, after_ms: int) -> DataFrame:
    """Cells that may hold a request's nearest ping; ``far`` is how near one lies for certain."""
    start, asked = F.col("slice") * SLICE_MS, F.unix_millis("person_ts")
    within = (start >= asked - before_ms) & (start + SLICE_MS - 1 <= asked + after_ms)
    rows = cells.withColumn("sure", F.when(within, F.col("distance_m")))
    rows = rows.withColumn("far", F.least("far", F.min("sure").over(Window.partitionBy(*REQUEST)), F.lit(most_m)))
    return rows.where(F.col("distance_m") - reach_m(level) <= F.col("far")).drop("sure", "distance_m")


def nearest_pings(people: DataFrame, taxis: DataFrame, most_m: float, before_ms: int, after_ms: int) -> DataFrame:
    """The nearest ping of each request within ``most_m`` and the time window.

    ``people`` and ``taxis`` have the columns that ``matching.as_people`` and
    ``matching.as_taxis`` give them; ``person_partition`` and ``person_offset``
    name a request. Ties go to the earlier ping, then the smaller taxi id,
    partition and offset. Requests without such a ping, and rows without a point
    or time, give no row. The finest cells are stored, since all levels come from them.
    """
    spark, run = taxis.sparkSession, RunDir(taxis.sparkSession, "nearest_pings")
    taxis = taxis.where("taxi_lon is not null and taxi_lat is not null and taxi_ts is not null")
    pings = taxis.withColumns(_place())
    places = pings.select("y", "x", "slice", F.struct(F.col("taxi_lon").alias("lon"), F.col("taxi_lat").alias("lat")).alias("at"))
    _cells(places, LEVELS[-1], LEVELS[-1]).write.parquet(run.path("finest"))
    levels = [spark.read.parquet(run.path("finest"))]
    for finer, level in zip(LEVELS[:0:-1], LEVELS[-2::-1], strict=True):
        levels.insert(0, _cells(levels[0], finer, level))

    asked = people.select(*REQUEST, "person_id", "person_ts", "person_lon", "person_lat")
    distance = lambda lon, lat: haversine_m(F.col("person_lon"), F.col("person_lat"), lon, lat)
    coarse = levels[0].select("y", "x", "slice", F.col("at.lon").alias("lon"), F.col("at.lat").alias("lat"), F.timestamp_millis(F.col("slice") * SLICE_MS).alias("ts"))
    near = radius_join(
        asked, coarse, radius_m=most_m + reach_m(LEVELS[0]), before_ms=before_ms + SLICE_MS - 1, after_ms=after_ms,
        left_point=("person_lon", "person_lat"), left_ts="person_ts",
    ).drop("lon", "lat", "ts").withColumn("far", F.lit(most_m))
    near = _promising(near, LEVELS[0], most_m, before_ms, after_ms)
    for coarser, level, cells in zip(LEVELS, LEVELS[1:], levels[1:], strict=False):
        inside = cells.select(F.col("y").alias("_y"), F.col("x").alias("_x"), "slice", "at", *(F.shiftright(c, level - coarser).alias(c) for c in ("y", "x")))
        near = near.join(inside, ["y", "x", "slice"]).withColumn("distance_m", distance(F.col("at.lon"), F.col("at.lat")))
        near = near.drop("y", "x", "at").withColumnsRenamed({"_y": "y", "_x": "x"})
        near = _promising(near, level, most_m, before_ms, after_ms)
    found = near.join(pings, ["y", "x", "slice"]).withColumn("distance_m", distance(F.col("taxi_lon"), F.col("taxi_lat")))
    wait = F.unix_millis("taxi_ts") - F.unix_millis("person_ts")
    found = found.where((F.col("distance_m") <= most_m) & wait.between(-before_ms, after_ms))
    order = ["distance_m", "taxi_ts", "taxi_id", "taxi_partition", "taxi_offset"]
    return least_by(found, REQUEST, order, [*REQUEST, "person_id", "taxi_id", "taxi_ts", "distance_m"])
