"""Demand figures for open data: no figure stands for fewer than ``LEAST_PERSONS`` riders."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geomatch.functions.geo import DEFAULT_PRECISION, utc_day, with_geohash

LEAST_PERSONS = 10


def weekly_request_areas(requests: DataFrame, least_persons: int = LEAST_PERSONS, precision: int = DEFAULT_PRECISION) -> DataFrame:
    """Requests and riders per week (its Monday, UTC) and area, each area as small as the rule allows.

    A cell with enough riders is released as it is. What remains is joined into
    areas a character coarser and judged again, up to the whole world (an empty
    ``geohash``). Requests left after that are withheld. Each request counts once.
    """
    week = F.next_day(F.date_sub(utc_day(F.col("ts")), 7), "Mon").alias("week")
    riders = with_geohash(requests, precision=precision).groupBy(week, "geohash", "person_id").agg(F.count("*").alias("requests"))
    cells = riders.groupBy("week", "geohash").agg(F.sum("requests").alias("requests"), F.count("*").alias("persons"))
    enough = F.col("persons") >= least_persons
    released = [cells.where(enough)]
    # From here on every area lists its riders: fewer than the least number, from at most 32 parts.
    few = riders.join(cells.where(~enough).select("week", "geohash"), ["week", "geohash"], "left_semi")
    rest = few.groupBy("week", "geohash").agg(F.sum("requests").alias("requests"), F.collect_set("person_id").alias("ids"))
    for length in reversed(range(precision)):
        areas = rest.groupBy("week", F.substring("geohash", 1, length).alias("geohash")).agg(
            F.sum("requests").alias("requests"), F.array_distinct(F.flatten(F.collect_list("ids"))).alias("ids"),
        ).withColumn("persons", F.size("ids").cast("long"))
        released.append(areas.where(enough).drop("ids"))
        rest = areas.where(~enough).drop("persons")
    return reduce(DataFrame.unionByName, released)
