"""Whole-table spatial enrichment: cell keys, buffers, covers and containment.

These are the per-row geometry rules of the service restated as DataFrame
transforms. All of them are narrow (no shuffle) and built from Spark's own
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geomatch.functions.geo import (
    BUFFER_RADIUS_M,
    DEFAULT_PRECISION,
    arc_degrees,
    cell_y,
    geohash_of_xy,
    grid_bits,
    haversine_m,
    lon_half_width_deg,
    reaches_pole,
    with_geohash,
)


def key_by_cell(df: DataFrame, lon: str = "lon", lat: str = "lat", precision: int = DEFAULT_PRECISION,
                out: str = "geohash") -> DataFrame:
    """Add the geohash cell of each row's point."""
    return with_geohash(df, lon, lat, out, precision)


def buffer_points(df: DataFrame, radius_m: float = BUFFER_RADIUS_M, out: str = "buffer_m") -> DataFrame:
    """Give each point a circle of ``radius_m`` (by default 1/12 degree of arc).

    The circle's centre is the row's own point, so only the radius is added.
    """
    return df.withColumn(out, F.lit(float(radius_m)))


def cover_xy(lon: Column, lat: Column, radius_m: float, precision: int = DEFAULT_PRECISION) -> Column:
    """Array of (x, y) geohash grid cells meeting the bounding box of a circle.

    The box spans ``lat +- d`` and ``lon +- asin(sin d / cos lat)`` with
    ``d = radius / R``. Cells are half-open in both axes; longitudes wrap at
    +-180 so each cell appears once; a box reaching a pole takes every column
    of the rows it touches.
    """
    xbits, _ = grid_bits(precision)
    nx = 1 << xbits
    deg = arc_degrees(radius_m)
    y_lo = cell_y(F.greatest(lat - deg, F.lit(-90.0)), precision)
    y_hi = cell_y(F.least(lat + deg, F.lit(90.0)), precision)
    half = lon_half_width_deg(lat, radius_m)
    x_lo = F.floor((lon - half + 180.0) / 360.0 * nx)
    x_hi = F.floor((lon + half + 180.0) / 360.0 * nx)
    every_column = reaches_pole(lat, radius_m) | (x_hi - x_lo + 1 >= nx)
    lo = F.when(every_column, F.lit(0)).otherwise(x_lo)
    hi = F.when(every_column, F.lit(nx - 1)).otherwise(x_hi)
    xs = F.transform(F.sequence(lo.cast("long"), hi.cast("long")), lambda x: F.pmod(x, F.lit(nx)))
    ys = F.sequence(y_lo.cast("long"), y_hi.cast("long"))
    return F.flatten(F.transform(ys, lambda y: F.transform(xs, lambda x: F.struct(x.alias("x"), y.alias("y")))))


def cover_cells(df: DataFrame, radius_m: float = BUFFER_RADIUS_M, precision: int = DEFAULT_PRECISION,
                lon: str = "lon", lat: str = "lat", out: str = "geohash") -> DataFrame:
    """One row per input row and geohash cell meeting its circle's bounding box.

    Every point within ``radius_m`` of the row's point lies in one of its
    cells. Rows without a point give no rows.
    """
    cells = cover_xy(F.col(lon), F.col(lat), radius_m, precision)
    exploded = df.where(F.col(lon).isNotNull() & F.col(lat).isNotNull()).withColumn("_cell", F.explode(cells))
    return exploded.withColumn(out, geohash_of_xy(F.col("_cell.x"), F.col("_cell.y"), precision)).drop("_cell")


def filter_contained(df: DataFrame, radius_col: str = "buffer_m",
                     centre: tuple[str, str] = ("person_lon", "person_lat"),
                     point: tuple[str, str] = ("taxi_lon", "taxi_lat"),
                     out: str = "distance_m") -> DataFrame:
    """Keep rows whose point lies inside the row's circle; the rim is inside.

    Adds the great-circle distance; rows without a radius are dropped.
    """
    d = haversine_m(F.col(centre[0]), F.col(centre[1]), F.col(point[0]), F.col(point[1]))
    return df.withColumn(out, d).where(F.col(radius_col).isNotNull() & (F.col(out) <= F.col(radius_col)))
