"""Scalar column expressions: geometry, cells, time and JSON points."""

from geomatch.functions.geo import (
    BUFFER_RADIUS_M,
    DEFAULT_PRECISION,
    EARTH_RADIUS_M,
    MATCH_RADIUS_M,
    UUID_PATTERN,
    cell_x,
    cell_y,
    epoch_ms,
    geohash,
    geohash_of_xy,
    haversine_m,
    ms_to_ts,
    utc_day,
    utc_day_of_ms,
    utc_hour,
)

__all__ = [
    "BUFFER_RADIUS_M",
    "DEFAULT_PRECISION",
    "EARTH_RADIUS_M",
    "MATCH_RADIUS_M",
    "UUID_PATTERN",
    "cell_x",
    "cell_y",
    "epoch_ms",
    "geohash",
    "geohash_of_xy",
    "haversine_m",
    "ms_to_ts",
    "utc_day",
    "utc_day_of_ms",
    "utc_hour",
]
