"""Thinning of taxi tracks: fewer pings that still tell where every taxi was, and when.

A taxi's pings of one UTC hour are a track. That bounds what a task holds at once,
and every hour can be thinned as soon as it is over.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomatch.functions.geo import EARTH_RADIUS_M, utc_hour
from geomatch.sources.feeds import POSITION_COLUMNS, POSITIONS_DDL

TOLERANCE_M = 25.0


def simplify_tracks(positions: DataFrame, tolerance_m: float = TOLERANCE_M) -> DataFrame:
    """The pings to keep, unchanged.

    Every other ping lies within ``tolerance_m`` of where the taxi would be at its time, had it
    moved at steady speed from the kept ping before to the kept one after. The first
    and last ping of a track stay; leaving out any other kept one would break the rule.
    """

    def thin(track: pd.DataFrame) -> pd.DataFrame:
        track = track.sort_values(["ts", "partition", "offset"], ignore_index=True)
        times = track["ts"].to_numpy().astype("datetime64[us]").astype("int64")
        return track.iloc[kept_pings(times, track["lon"].to_numpy(), track["lat"].to_numpy(), tolerance_m)][POSITION_COLUMNS]

    hours = positions.select(*POSITION_COLUMNS, utc_hour(F.col("ts")).alias("hour"))
    return hours.groupBy("taxi_id", "hour").applyInPandas(thin, POSITIONS_DDL)


def kept_pings(times: np.ndarray, lon: np.ndarray, lat: np.ndarray, tolerance_m: float) -> list[int]:
    """Places of the pings to keep in one track, given in order."""
    if len(times) < 3:
        return list(range(len(times)))
    replaces = _straight(times, lon, lat, tolerance_m)
    kept, last = [0], len(times) - 1
    while kept[-1] < last:
        # Ever longer steps as long as they hold; what this keeps needlessly goes below.
        start, step = kept[-1], 1
        while start + 2 * step <= last and replaces(start, start + 2 * step):
            step *= 2
        kept.append(last if replaces(start, last) else start + step)
    while True:
        fewer = kept[:1]
        for here, after in zip(kept[1:], kept[2:]):
            if not replaces(fewer[-1], after):
                fewer.append(here)
        fewer.append(last)
        if len(fewer) == len(kept):
            return kept
        kept = fewer


def _straight(times: np.ndarray, lon: np.ndarray, lat: np.ndarray, tolerance_m: float) -> Callable[[int, int], bool]:
    """A test whether two pings stand for all between them."""
    x, y = np.radians(lon), np.radians(lat)
    points = np.stack([np.cos(y) * np.cos(x), np.cos(y) * np.sin(x), np.sin(y)], axis=1)
    # Distances are compared as chords through the sphere.
    widest = 2 * np.sin(min(tolerance_m / EARTH_RADIUS_M, np.pi) / 2)

    def replaces(a: int, b: int) -> bool:
        start, end, between = points[a], points[b], points[a + 1:b]
        angle = 2 * np.arcsin(min(1.0, np.linalg.norm(end - start) / 2))
        if times[a] == times[b] or np.sin(angle) < 1e-12:
            where = start
        else:
            part = ((times[a + 1:b] - times[a]) / (times[b] - times[a]))[:, None]
            where = (np.sin((1 - part) * angle) * start + np.sin(part * angle) * end) / np.sin(angle)
        return bool((np.linalg.norm(between - where, axis=1) <= widest).all())

    return replaces
