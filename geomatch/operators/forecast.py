"""A week's ride requests per cell and hour, forecast from the weeks before it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomatch.functions.geo import DEFAULT_PRECISION, utc_hour, with_geohash

DAY_MS, HOUR_MS = 86_400_000, 3_600_000


def hourly_requests(requests: DataFrame, precision: int = DEFAULT_PRECISION) -> DataFrame:
    """Requests per cell and UTC hour: (geohash, hour, requests)."""
    return with_geohash(requests, precision=precision).groupBy("geohash", utc_hour(F.col("ts")).alias("hour")).agg(F.count("*").alias("requests"))


def forecast_last_week(hourly: DataFrame) -> DataFrame:
    """Forecast and true requests for every hour of the last seven days and every cell with earlier requests.

    ``hourly`` has (geohash, hour, requests) and is read several times, so store it before. A
    cell's forecast is its earlier average, times the share of that hour of the day
    in all cells together: single cells have too few requests for an hourly pattern of
    their own. No row if nothing is known from before the week.
    """
    ms = F.unix_millis("hour")
    first, last = hourly.agg(F.min(ms), F.max(ms)).first()
    start = 0 if last is None else (last // DAY_MS - 6) * DAY_MS
    hours = 0 if last is None else max(0, (start - first) // HOUR_MS)
    before, week = hourly.where(ms < start), hourly.where(ms >= start)
    hour_of_day = F.floor(F.pmod(ms, F.lit(DAY_MS)) / HOUR_MS)

    cells = before.groupBy("geohash").agg((F.sum("requests") / F.lit(max(hours, 1))).alias("average"))
    # How often each hour of the day came before the week: whole days, and some hours of the first one.
    times = F.lit(hours // 24) + (F.col("of_day") >= 24 - hours % 24).cast("int")
    of_day = before.groupBy(hour_of_day.alias("of_day")).agg(F.sum("requests").alias("n"))
    total = before.agg(F.sum("requests")).first()[0] or 0
    busy = of_day.select("of_day", (F.col("n") / times / F.lit(max(total, 1) / max(hours, 1))).alias("busy"))

    starts = F.transform(F.sequence(F.lit(0), F.lit(167)), lambda i: F.timestamp_millis(F.lit(start) + i * HOUR_MS))
    rows = cells.withColumn("hour", F.explode(starts)).withColumn("of_day", hour_of_day)
    # An hour of the day without any request before is expected to have none, unless it never came.
    unseen = F.when(times > 0, 0.0).otherwise(1.0)
    return rows.join(busy, "of_day", "left").join(week, ["geohash", "hour"], "left").select(
        "geohash", "hour", F.coalesce("requests", F.lit(0)).alias("requests"), (F.col("average") * F.coalesce("busy", unseen)).alias("forecast"),
    )
