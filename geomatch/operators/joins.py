"""Time-and-distance joins written as equi-joins Catalyst can plan.

A bare distance or interval predicate leaves Spark with a nested-loop join.
These joins add equality keys that hold for every matching pair, so the plan
is a hash-partitioned (or, when adaptive execution measures a side as small,
broadcast) equi-join with the exact tests left as a residual condition:

* **space**: a banded grid of roughly square cells at least ``cell_m`` wide.
  Latitude bands have a fixed height and each band has as many columns as
  fit its shortest circle of latitude, so cells stay about the same size in
  metres from the equator to the poles and a cap near a pole touches only a
  handful of cells. The right side gets the one cell of its point; the left
  side is copied to every cell meeting its circle's bounding box, wrapped at
  +-180 degrees.
* **time**: buckets of ``bucket_ms``. The right side gets the bucket of its
  time; the left side is copied to every bucket its window meets.

Because every right row has exactly one (cell, bucket) key, each pair meets in
exactly one key and appears once: no ``distinct`` is needed and bag semantics
hold. Hot areas are split by both the grid and the time bucket, and adaptive
skew handling splits any key that stays large.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geomatch.functions.geo import (
    DEFAULT_PRECISION,
    EARTH_RADIUS_M,
    cell_x,
    cell_y,
    geohash_of_xy,
    grid_bits,
    haversine_m,
    lon_half_width_deg,
    reaches_pole,
)

_CELL = "_jcell"
_BUCKET = "_jbucket"
_PART = "_jpart"


class BandGrid:
    """A grid of latitude bands with per-band column counts (cells >= ``cell_m``)."""

    def __init__(self, cell_m: float):
        self.cell_m = float(cell_m)
        self.band_deg = math.degrees(self.cell_m / EARTH_RADIUS_M)
        self.bands = int(math.ceil(180.0 / self.band_deg))

    @classmethod
    def by_row(cls, band_deg: Column, bands: Column) -> BandGrid:
        """Grids that differ by row: their ``band_deg`` and ``bands`` are stored columns."""
        grid = cls.__new__(cls)
        grid.band_deg, grid.bands = band_deg, bands
        return grid

    # Spark repeats an expression at each place that uses it, so these use their inputs as rarely as they can.
    def band(self, lat: Column) -> Column:
        return F.when(lat.isNotNull(), F.least(F.floor((lat + 90.0) / self.band_deg), F.lit(self.bands - 1).cast("long")))

    def columns(self, band: Column) -> Column:
        """Columns in a band: as many ``band_deg`` widths as its shortest parallel holds."""
        half = self.band_deg / 2
        poleward = F.least(F.abs(band * self.band_deg - 90.0 + half) + half, F.lit(90.0))
        return F.greatest(F.floor(F.cos(F.radians(poleward)) * 360.0 / self.band_deg), F.lit(1).cast("long"))

    @staticmethod
    def key(band: Column, col: Column) -> Column:
        return F.shiftleft(band.cast("long"), 32) + col.cast("long")

    def cell(self, lon: Column, lat: Column) -> Column:
        """Grid key of a point."""
        b = self.band(lat)
        n = self.columns(b)
        c = F.least(F.floor((lon + 180.0) / 360.0 * n), n - 1)
        return F.when(lon.isNotNull(), self.key(b, c))

    def cover(self, lon: Column, lat: Column, radius_m) -> Column:
        """Array of grid keys meeting the bounding box of a circle.

        ``radius_m`` is a number or a column. A circle reaching a pole takes
        every column of the bands it touches (few, close to a pole).
        """
        rad = radius_m if isinstance(radius_m, Column) else F.lit(float(radius_m))
        deg = F.degrees(rad / EARTH_RADIUS_M)
        lat_lo = F.when(lat - deg < -90.0, F.lit(-90.0)).otherwise(lat - deg)
        lat_hi = F.when(lat + deg > 90.0, F.lit(90.0)).otherwise(lat + deg)
        polar = reaches_pole(lat, rad)
        half = F.when(polar, F.lit(180.0)).otherwise(lon_half_width_deg(lat, rad))

        def band_cells(b: Column) -> Column:
            n = self.columns(b)
            x_lo = F.floor((lon - half + 180.0) / 360.0 * n)
            x_hi = F.floor((lon + half + 180.0) / 360.0 * n)
            every = polar | (x_hi - x_lo + 1 >= n)
            lo = F.when(every, F.lit(0)).otherwise(x_lo).cast("long")
            hi = F.when(every, n - 1).otherwise(x_hi).cast("long")
            return F.transform(F.sequence(lo, hi), lambda x: self.key(b, F.pmod(x, n.cast("long"))))

        bands = F.sequence(self.band(lat_lo).cast("long"), self.band(lat_hi).cast("long"))
        return F.flatten(F.transform(bands, band_cells))


def default_cell_m(radius_m: float) -> float:
    """Join cell size for a radius: twice the radius, at least 250 m.

    A circle then meets about four cells, and a cell is small enough that
    the candidates compared per left row stay close to the true matches.
    """
    return max(2.0 * float(radius_m), 250.0)


def _interval_ms(ms: int) -> Column:
    """A day-time interval literal of ``ms`` milliseconds."""
    return F.expr(f"INTERVAL '{ms / 1000:.3f}' SECOND")


def _within(left_ts: str, right_ts: str, before_ms: int, after_ms: int) -> list[Column]:
    """``left - before <= right <= left + after`` on the raw timestamp columns.

    Kept on the event-time columns themselves so that a streaming join with
    watermarks can work out when state may be dropped.
    """
    lt, rt = F.col(left_ts), F.col(right_ts)
    return [rt >= lt - _interval_ms(before_ms), rt <= lt + _interval_ms(after_ms)]


def _within_micros(left_ts: str, right_ts: str, before_ms: int, after_ms: int) -> list[Column]:
    """The same test on numbers, far cheaper for each candidate than adding an interval to a timestamp."""
    later = F.unix_micros(F.col(right_ts)) - F.unix_micros(F.col(left_ts))
    return [later >= -1000 * before_ms, later <= 1000 * after_ms]


def _time_buckets(ts_ms: Column, before_ms: int, after_ms: int, bucket_ms: int) -> Column:
    lo = F.floor((ts_ms - before_ms) / bucket_ms)
    hi = F.floor((ts_ms + after_ms) / bucket_ms)
    return F.sequence(lo, hi)


def radius_join(
    left: DataFrame,
    right: DataFrame,
    radius_m: float,
    before_ms: int,
    after_ms: int,
    left_point: tuple[str | Column, str | Column] = ("lon", "lat"),
    right_point: tuple[str | Column, str | Column] = ("lon", "lat"),
    left_ts: str = "ts",
    right_ts: str = "ts",
    on: tuple[tuple[str, str], ...] = (),
    cell_m: float | None = None,
    bucket_ms: int | None = None,
    distance_col: str = "distance_m",
    spread: int = 1,
    select: Sequence[str | Column] = (),
    how: str = "inner",
) -> DataFrame:
    """Pairs (left row, right row) with ``-before <= right.ts - left.ts <= after``
    (milliseconds, both ends closed) and great-circle distance ``<= radius_m``.

    Points are given by column names or by expressions over their own side.
    Columns of both sides are kept and must not collide (prefix them first), and
    ``distance_col`` is added; ``select`` gives the pairs another shape. ``on`` lists extra (left, right) equality keys.
    Rows with a null point or time are in no pair. ``cell_m`` and
    ``bucket_ms`` only tune the plan: results never depend on them. Nor do they
    on ``spread``, which deals the right rows of every cell and bucket to so many
    tasks and copies the left ones to each. It is meant for streams, where
    adaptive execution can't split a busy cell.

    With ``how="left_semi"`` the result is the left rows that are in a pair, found without
    making the pairs. A row may come once for each cell and bucket it has a partner in.
    """
    cell_m = cell_m or default_cell_m(radius_m)
    bucket_ms = int(bucket_ms or max(1, before_ms + after_ms))
    grid = BandGrid(cell_m)
    llon, llat, rlon, rlat = (F.col(c) if isinstance(c, str) else c for c in (*left_point, *right_point))
    lts, rts = F.unix_millis(F.col(left_ts)), F.unix_millis(F.col(right_ts))

    lk = (
        left.where(llon.isNotNull() & llat.isNotNull() & F.col(left_ts).isNotNull())
        .withColumn(_CELL, F.explode(grid.cover(llon, llat, radius_m)))
        .withColumn(_BUCKET, F.explode(_time_buckets(lts, before_ms, after_ms, bucket_ms)))
    )
    rk = (
        right.where(rlon.isNotNull() & rlat.isNotNull() & F.col(right_ts).isNotNull())
        .withColumn(_CELL, grid.cell(rlon, rlat))
        .withColumn(_BUCKET, F.floor(rts / bucket_ms))
        .withColumnRenamed(_CELL, _CELL + "_r")
        .withColumnRenamed(_BUCKET, _BUCKET + "_r")
    )
    dist = haversine_m(llon, llat, rlon, rlat)
    cond = [F.col(_CELL) == F.col(_CELL + "_r"), F.col(_BUCKET) == F.col(_BUCKET + "_r")]
    streams = left.isStreaming or right.isStreaming
    if spread > 1:
        lk = lk.withColumn(_PART, F.explode(F.sequence(F.lit(0), F.lit(spread - 1))))
        rk = rk.withColumn(_PART + "_r", F.pmod(F.hash(right_ts, *right_point), F.lit(spread)))
        cond.append(F.col(_PART) == F.col(_PART + "_r"))
    cond += [F.col(a) == F.col(b) for a, b in on]
    # A busy cell has many more candidates than pairs, so the cheapest tests come first.
    cond += (_within if streams else _within_micros)(left_ts, right_ts, before_ms, after_ms)
    cond += [F.abs(llat - rlat) <= math.degrees(radius_m / EARTH_RADIUS_M) + 1e-6, dist <= float(radius_m)]
    joined = lk.join(rk, on=cond, how=how)
    if how == "left_semi":
        return joined.drop(_CELL, _BUCKET, _PART)
    keys = [c + side for c in (_CELL, _BUCKET, _PART) for side in ("", "_r")]
    pairs = joined.drop(*keys).withColumn(distance_col, dist)
    return pairs.select(*select) if select else pairs


def interval_join(
    left: DataFrame,
    right: DataFrame,
    on: tuple[tuple[str, str], ...],
    before_ms: int,
    after_ms: int,
    left_ts: str = "ts",
    right_ts: str = "ts",
    bucket_ms: int | None = None,
) -> DataFrame:
    """Equi-join on ``on`` restricted to ``-before <= right.ts - left.ts <= after`` ms.

    The time bucket joins the equality key so that a hot key is split by time
    instead of pairing every row of the key with every other.
    """
    bucket_ms = int(bucket_ms or max(1, before_ms + after_ms))
    lts, rts = F.unix_millis(F.col(left_ts)), F.unix_millis(F.col(right_ts))
    lk = left.where(F.col(left_ts).isNotNull()).withColumn(
        _BUCKET, F.explode(_time_buckets(lts, before_ms, after_ms, bucket_ms))
    )
    rk = right.where(F.col(right_ts).isNotNull()).withColumn(_BUCKET + "_r", F.floor(rts / bucket_ms))
    cond = [F.col(_BUCKET) == F.col(_BUCKET + "_r")]
    cond += [F.col(a) == F.col(b) for a, b in on]
    cond += _within(left_ts, right_ts, before_ms, after_ms)
    return lk.join(rk, on=cond, how="inner").drop(_BUCKET, _BUCKET + "_r")


def geohash_cover_join(
    left: DataFrame,
    right: DataFrame,
    cover_radius_m: float,
    before_ms: int,
    after_ms: int,
    left_point: tuple[str, str] = ("lon", "lat"),
    right_point: tuple[str, str] = ("lon", "lat"),
    left_ts: str = "ts",
    right_ts: str = "ts",
    precision: int = DEFAULT_PRECISION,
    out: str = "geohash",
) -> DataFrame:
    """Interval join of a circle's covering geohash cells with a point's cell.

    The left side is copied to each cell meeting its circle's bounding box;
    the right side is keyed by its own cell; ``out`` is the shared cell.
    """
    from geomatch.operators.cells import cover_xy

    xbits, ybits = grid_bits(precision)
    llon, llat = F.col(left_point[0]), F.col(left_point[1])
    rlon, rlat = F.col(right_point[0]), F.col(right_point[1])
    lk = (
        left.where(llon.isNotNull() & llat.isNotNull())
        .withColumn("_c", F.explode(cover_xy(llon, llat, cover_radius_m, precision)))
        .withColumn("_lcell", F.shiftleft(F.col("_c.x"), ybits) + F.col("_c.y"))
        .drop("_c")
    )
    rk = right.where(rlon.isNotNull() & rlat.isNotNull()).withColumn(
        "_rcell", F.shiftleft(cell_x(rlon, precision).cast("long"), ybits) + cell_y(rlat, precision).cast("long")
    )
    joined = interval_join(lk, rk, (("_lcell", "_rcell"),), before_ms, after_ms, left_ts, right_ts)
    x = F.shiftright(F.col("_rcell"), ybits)
    y = F.col("_rcell").bitwiseAND((1 << ybits) - 1)
    return joined.withColumn(out, geohash_of_xy(x, y, precision)).drop("_lcell", "_rcell")
