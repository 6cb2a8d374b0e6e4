"""Column expressions for points on a sphere: distance, geohash cells, buffers.

Everything here returns a ``Column`` built from Spark's built-in functions, so
it stays inside whole-stage code generation and never calls into Python per
row. Null inputs give null outputs; no clamp is allowed to turn a null into a
number (``least``/``greatest`` skip nulls, so they are avoided for clamping).
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean earth radius used for every distance, in metres.
EARTH_RADIUS_M = 6371008.7714
# Default match radius: 2.5 statute miles (2.5 x 1609.34 m).
MATCH_RADIUS_M = 2.5 * 1609.34
# Default request buffer: 1/12 degree (5 arc-minutes) of a great circle.
BUFFER_RADIUS_M = EARTH_RADIUS_M * math.pi / 2160.0
# Geohash base-32 alphabet, in digit order 0..31.
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"
# The same characters by the three bits (abc) and the two (de) that interleave to adbec.
_BY_BITS = "".join(
    GEOHASH_ALPHABET[(w & 4) << 2 | (n & 2) << 2 | (w & 2) << 1 | (n & 1) << 1 | w & 1] for w in range(8) for n in range(4)
)
# Output grid of the service: 4-character geohash cells.
DEFAULT_PRECISION = 4

UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cap(c: Column, hi) -> Column:
    """Null-safe upper clamp (``least`` would turn a null into ``hi``)."""
    return F.when(c > hi, F.lit(hi)).otherwise(c)


def haversine_m(lon1, lat1, lon2, lat2, radius_m: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance in metres between two (lon, lat) points in degrees."""
    lon1, lat1, lon2, lat2 = map(_col, (lon1, lat1, lon2, lat2))
    half_dlat = F.radians(lat2 - lat1) / 2
    half_dlon = F.radians(lon2 - lon1) / 2
    a = F.pow(F.sin(half_dlat), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(
        F.sin(half_dlon), 2
    )
    # Rounding may take the root just above 1, for points opposite each other: its arcsine is no number then.
    return F.lit(2.0 * radius_m) * F.nanvl(F.asin(F.sqrt(a)), F.lit(math.pi / 2))


def grid_bits(precision: int) -> tuple[int, int]:
    """Bits of longitude and latitude in a geohash of ``precision`` characters."""
    total = 5 * precision
    return (total + 1) // 2, total // 2


def cell_x(lon, precision: int = DEFAULT_PRECISION) -> Column:
    """Geohash column index of a longitude; 180 falls in the last column."""
    xbits, _ = grid_bits(precision)
    nx = 1 << xbits
    return cap(F.floor((_col(lon) + 180.0) / 360.0 * nx), nx - 1)


def cell_y(lat, precision: int = DEFAULT_PRECISION) -> Column:
    """Geohash row index of a latitude; 90 falls in the last row."""
    _, ybits = grid_bits(precision)
    ny = 1 << ybits
    return cap(F.floor((_col(lat) + 90.0) / 180.0 * ny), ny - 1)


def geohash_of_xy(x, y, precision: int = DEFAULT_PRECISION) -> Column:
    """Geohash text of grid indices: bits interleaved from the top, longitude first.

    Each character takes three bits of one index and two of the other, in turn. This keeps the
    generated code of a join short enough to be compiled.
    """
    wide, narrow = _col(x).cast("long"), _col(y).cast("long")
    wide_left, narrow_left = grid_bits(precision)
    text = []
    for _ in range(precision):
        wide_left, narrow_left = wide_left - 3, narrow_left - 2
        bits = F.shiftright(wide, wide_left).bitwiseAND(7) * 4 + F.shiftright(narrow, narrow_left).bitwiseAND(3)
        text.append(F.substr(F.lit(_BY_BITS), (bits + 1).cast("int"), F.lit(1)))
        wide, narrow, wide_left, narrow_left = narrow, wide, narrow_left, wide_left
    return F.concat(*text)


def geohash(lon, lat, precision: int = DEFAULT_PRECISION) -> Column:
    """Geohash cell of a point, as text of ``precision`` characters.

    The grid indices appear many times in the bit interleave; inside a wide
    plan prefer ``with_geohash``, which computes them once as columns.
    """
    return geohash_of_xy(cell_x(lon, precision), cell_y(lat, precision), precision)


def with_geohash(df, lon: str = "lon", lat: str = "lat", out: str = "geohash",
                 precision: int = DEFAULT_PRECISION):
    """Add the geohash of each row's point, computing the grid indices once."""
    gx, gy = f"_{out}_x", f"_{out}_y"
    return (
        df.withColumn(gx, cell_x(_col(lon), precision).cast("long"))
        .withColumn(gy, cell_y(_col(lat), precision).cast("long"))
        .withColumn(out, geohash_of_xy(F.col(gx), F.col(gy), precision))
        .drop(gx, gy)
    )


def arc_degrees(radius_m: float) -> float:
    """Angle in degrees subtended by ``radius_m`` along a great circle."""
    return math.degrees(radius_m / EARTH_RADIUS_M)


def lon_half_width_deg(lat, radius_m) -> Column:
    """Half the longitude span of a spherical cap's bounding box, in degrees.

    Valid when the cap holds no pole; callers test ``reaches_pole`` first.
    ``radius_m`` may be a number or a column.
    """
    delta = _col(radius_m) / EARTH_RADIUS_M if not isinstance(radius_m, (int, float)) else F.lit(
        radius_m / EARTH_RADIUS_M
    )
    ratio = cap(F.sin(delta) / F.cos(F.radians(_col(lat))), 1.0)
    return F.degrees(F.asin(ratio))


def reaches_pole(lat, radius_m) -> Column:
    """True when a cap of ``radius_m`` around the latitude touches or holds a pole."""
    deg = (
        F.lit(arc_degrees(radius_m))
        if isinstance(radius_m, (int, float))
        else F.degrees(_col(radius_m) / EARTH_RADIUS_M)
    )
    return F.abs(_col(lat)) + deg >= 90.0


def utc_day(ts) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / 86_400_000_000).cast("int"))


def utc_day_of_ms(ts_ms) -> Column:
    """UTC calendar date of epoch milliseconds."""
    return F.date_from_unix_date(F.floor(_col(ts_ms) / 86_400_000).cast("int"))


def utc_hour(ts) -> Column:
    """Timestamp truncated to the whole UTC hour, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(F.floor(micros / 3_600_000_000) * 3_600_000_000)


def epoch_ms(ts) -> Column:
    return F.unix_millis(_col(ts))


def ms_to_ts(ms) -> Column:
    return F.timestamp_millis(_col(ms))
