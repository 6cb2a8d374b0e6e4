"""Dispatch: which taxi goes to which request, and how well match rules and the fleet are used."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geomatch.functions.geo import DEFAULT_PRECISION, haversine_m, utc_day, with_geohash
from geomatch.operators.matching import MATCH_BEFORE_MS, pair_requests
from geomatch.session import checkpoint_root

MILE_M = 1_609.34
# A taxi serves one request, and a request asks for one taxi, for this long.
BUSY_MS = 120_000
HOUR_MS = 3_600_000
# A taxi silent for longer than this has ended its shift.
SHIFT_GAP_MS = 300_000

MATCH_IDENTITY = ["person_id", "taxi_id", "person_lon", "person_lat", "taxi_lon", "taxi_lat"]


def _among_rivals(rows: DataFrame, key: str, name: str, value: Column, busy_ms: int) -> DataFrame:
    """Add ``name``: ``value`` aggregated over the rows of the same ``key`` whose requests are at most ``busy_ms`` apart.

    A busy taxi is cut into blocks of time. Rows near the edge of a block are
    copied to the next one, so each row sees all its rivals in its own block.
    """
    block = lambda ms: F.floor(ms / (HOUR_MS + 2 * busy_ms))
    at = F.unix_millis("person_ts")
    copies = rows.withColumn("_at", at).withColumn("_block", F.explode(F.array_distinct(F.array(block(at - busy_ms), block(at + busy_ms)))))
    rivals = Window.partitionBy(key, "_block").orderBy("_at").rangeBetween(-busy_ms, busy_ms)
    return copies.withColumn(name, value.over(rivals)).where(F.col("_block") == block(F.col("_at"))).drop("_at", "_block")


def assign_taxis(matches: DataFrame, busy_ms: int = BUSY_MS) -> DataFrame:
    """Give each request at most one taxi and each taxi one request at a time, closest pairs first.

    Candidates are ranked by distance in whole centimetres, then request time,
    person and taxi. Two of them are rivals if they share a person or a taxi and
    their requests are at most ``busy_ms`` apart. A candidate is assigned unless
    a rival of a better rank is.

    All candidates that outrank every rival are assigned at once, and their rivals
    drop out; this repeats until none is left. Each pass settles at least the best
    candidate of every group of rivals, in practice most of them.
    """
    checkpoint_root(matches.sparkSession)
    left = matches.groupBy("person_id", "person_ts", "taxi_id").agg(F.min("distance_m").alias("distance_m"))
    left = left.withColumn("rank", F.struct(F.round(F.col("distance_m") * 100).cast("long").alias("cm"), "person_ts", "person_id", "taxi_id"))
    left, assigned = left.checkpoint(), []
    while not assigned or not left.isEmpty():
        ranked = left
        for key in ("taxi_id", "person_id"):
            ranked = _among_rivals(ranked, key, f"best_{key}", F.min("rank"), busy_ms)
        settled = ranked.withColumn("wins", (F.col("rank") == F.col("best_taxi_id")) & (F.col("rank") == F.col("best_person_id")))
        for key in ("taxi_id", "person_id"):
            settled = _among_rivals(settled, key, f"lost_{key}", F.max("wins"), busy_ms)
        settled = settled.select(*left.columns, "wins", (F.col("lost_taxi_id") | F.col("lost_person_id")).alias("out")).checkpoint()
        assigned.append(settled.where("wins").select("person_id", "person_ts", "taxi_id", "distance_m"))
        left = settled.where("not out").select(left.columns)
    return reduce(DataFrame.unionByName, assigned)


def compare_match_runs(archived: DataFrame, computed: DataFrame) -> DataFrame:
    """Per person and taxi: matches that both runs have, and those only one has; pairs without a difference are left out.

    Matches are the same if ids and coordinates are equal. Each one is paired off
    with at most one of the other run.
    """
    sides = [rows.select(*MATCH_IDENTITY, F.lit(old).alias("old"), F.lit(1 - old).alias("new")) for old, rows in ((1, archived), (0, computed))]
    counts = sides[0].unionByName(sides[1]).groupBy(*MATCH_IDENTITY).agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    same = F.least("old", "new")
    return counts.groupBy("person_id", "taxi_id").agg(
        F.sum(same).alias("same"), F.sum(F.col("old") - same).alias("missing"), F.sum(F.col("new") - same).alias("extra"),
    ).where("missing > 0 or extra > 0")


def match_rule_coverage(requests: DataFrame, positions: DataFrame, radii_miles: tuple[float, ...] = (0.5, 1.0, 2.5, 5.0),
                        waits_s: tuple[int, ...] = (15, 120), precision: int = DEFAULT_PRECISION) -> DataFrame:
    """Per request cell and rule (radius and waiting time): requests, those with a taxi, and their pairs.

    The widest rule is joined once; its pairs are counted under every rule and
    folded to one row per request before anything else.
    """
    pairs = pair_requests(requests, positions, max(radii_miles) * MILE_M, MATCH_BEFORE_MS, max(waits_s) * 1000)
    wait = F.unix_millis("taxi_ts") - F.unix_millis("person_ts")
    rules = {f"rule{i}": rule for i, rule in enumerate((miles, s) for miles in radii_miles for s in waits_s)}
    counts = [F.count_if((F.col("distance_m") <= miles * MILE_M) & (wait <= s * 1000)).alias(name) for name, (miles, s) in rules.items()]
    found = pairs.groupBy(F.col("person_partition").alias("partition"), F.col("person_offset").alias("offset")).agg(*counts)
    cells = with_geohash(requests, precision=precision).select("partition", "offset", "geohash").join(found, ["partition", "offset"], "left")
    sums = [F.struct(
        F.lit(float(miles)).alias("radius_miles"), F.lit(s).alias("wait_s"), F.count("*").alias("requests"),
        F.count_if(F.col(name) > 0).alias("matched"), F.coalesce(F.sum(name), F.lit(0)).alias("pairs"),
    ) for name, (miles, s) in rules.items()]
    return cells.groupBy("geohash").agg(F.array(*sums).alias("rules")).select("geohash", F.inline("rules"))


def taxi_shifts(positions: DataFrame, gap_ms: int = SHIFT_GAP_MS) -> DataFrame:
    """Shifts of each taxi: start, end, pings and distance driven. A longer silence than ``gap_ms`` ends a shift.

    Pings are first folded to pieces of a shift within an hour, so a busy taxi is
    spread over tasks; only the pieces are then put in order per taxi.
    """
    order = ["ts", "partition", "offset"]
    rows = positions.withColumn("hour", F.floor(F.unix_millis("ts") / HOUR_MS))
    within = Window.partitionBy("taxi_id", "hour").orderBy(*order)
    point = F.struct("ts", "lon", "lat")
    rows = rows.withColumn("before", F.lag(point).over(within))
    apart = lambda start, before: F.coalesce(F.unix_millis(start) - F.unix_millis(before) > gap_ms, F.lit(True))
    step = lambda a, b: haversine_m(F.col(f"{a}.lon"), F.col(f"{a}.lat"), F.col(f"{b}.lon"), F.col(f"{b}.lat"))
    rows = rows.withColumn("new", apart(F.col("ts"), F.col("before.ts"))).withColumn("point", point)
    rows = rows.withColumn("piece", F.sum(F.col("new").cast("int")).over(within.rowsBetween(Window.unboundedPreceding, 0)))
    pieces = rows.groupBy("taxi_id", "hour", "piece").agg(
        F.min_by("point", F.struct(*order)).alias("first"), F.max_by("point", F.struct(*order)).alias("last"),
        F.count("*").alias("pings"), F.sum(F.when(F.col("new"), 0.0).otherwise(step("before", "point"))).alias("distance_m"),
    )
    taxi = Window.partitionBy("taxi_id").orderBy("first.ts")
    pieces = pieces.withColumn("before", F.lag("last").over(taxi)).withColumn("new", apart(F.col("first.ts"), F.col("before.ts")))
    pieces = pieces.withColumn("shift", F.sum(F.col("new").cast("int")).over(taxi.rowsBetween(Window.unboundedPreceding, 0)))
    between = F.when(F.col("new"), 0.0).otherwise(step("before", "first"))
    return pieces.groupBy("taxi_id", "shift").agg(
        F.min("first.ts").alias("shift_start"), F.max("last.ts").alias("shift_end"),
        F.sum("pings").alias("pings"), F.sum(F.col("distance_m") + between).alias("distance_m"),
    ).drop("shift")


def taxi_shift_report(positions: DataFrame, matches: DataFrame, gap_ms: int = SHIFT_GAP_MS) -> DataFrame:
    """Shifts with the number of people whose requests the taxi could have served in them.

    Pings in the same stretch of ``gap_ms`` belong to one shift, so a person's
    matches with a taxi are folded to one row per stretch before they meet the
    shifts, which they do by taxi and day.
    """
    shifts = taxi_shifts(positions, gap_ms)
    seen = matches.groupBy("taxi_id", "person_id", F.floor(F.unix_millis("taxi_ts") / gap_ms)).agg(F.min("taxi_ts").alias("ts"))
    seen = seen.select("taxi_id", "person_id", "ts", utc_day(F.col("ts")).alias("day"))
    days = shifts.select("taxi_id", "shift_start", "shift_end", F.explode(F.sequence(utc_day(F.col("shift_start")), utc_day(F.col("shift_end")))).alias("day"))
    met = days.join(seen, ["taxi_id", "day"]).where(F.col("ts").between(F.col("shift_start"), F.col("shift_end")))
    people = met.groupBy("taxi_id", "shift_start").agg(F.count_distinct("person_id").alias("requests"))
    return shifts.join(people, ["taxi_id", "shift_start"], "left").select(
        "taxi_id", "shift_start", "shift_end", "pings", "distance_m", F.coalesce("requests", F.lit(0)).cast("long").alias("requests"),
    )
