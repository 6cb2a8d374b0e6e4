"""Recorded taxi track files: headerless ``taxi_uuid,lon,lat`` lines in time order.

In a table of files, each is one row, so line order is kept without any
shuffle: a file is split, checked and stamped inside its own row with
array functions, and files are spread over tasks like any other rows.
Files on disk may be of any size: ``load_track_dir`` reads one with as many
tasks as it has splits.

Line rules: lines end at line feeds and lose one trailing carriage return;
text after the last line feed is a line only if non-empty. Line numbers count
every line from 0, blank and bad ones included. A line is well formed when it
has exactly three comma-separated fields, each trimmed of white space: a UUID
(any case, returned in lower case) and two finite decimal numbers with
longitude in [-180, 180] and latitude in [-90, 90].
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geomatch.functions.geo import UUID_PATTERN

# Track replay defaults: the first line is stamped at the start of the data span.
DEFAULT_START = "2026-05-04T00:00:00Z"
DEFAULT_STEP_MS = 1000

_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def read_track_dir(spark: SparkSession, path: str) -> DataFrame:
    """A directory tree of track files as (path, body) rows, one per file."""
    df = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    return df.select(F.input_file_name().alias("path"), F.col("value").alias("body"))


def _lines(body: Column) -> Column:
    """The file's lines: split at LF, one trailing CR dropped, empty tail dropped."""
    parts = F.split(body, "\n", -1)
    n = F.size(parts)
    last_empty = F.element_at(parts, -1) == ""
    kept = F.when(last_empty, F.slice(parts, 1, n - 1)).otherwise(parts)
    kept = F.when(n <= 0, F.array().cast("array<string>")).otherwise(kept)
    return F.transform(kept, lambda s: F.regexp_replace(s, "\r$", ""))


def _trimmed(text: Column) -> Column:
    """Without white space of any kind at either end."""
    return F.regexp_replace(text, r"^\s+|\s+\z", "")


def _parse(line: Column, line_no: Column) -> Column:
    """A struct for one line: line number, ok flag and the parsed fields."""
    fields = F.split(line, ",", -1)
    f1 = _trimmed(F.try_element_at(fields, F.lit(1)))
    f2 = _trimmed(F.try_element_at(fields, F.lit(2)))
    f3 = _trimmed(F.try_element_at(fields, F.lit(3)))
    lon = F.when(f2.rlike(_DECIMAL), f2.cast("double"))
    lat = F.when(f3.rlike(_DECIMAL), f3.cast("double"))
    ok = (
        (F.size(fields) == 3)
        & f1.rlike(UUID_PATTERN)
        & lon.between(-180.0, 180.0)
        & lat.between(-90.0, 90.0)
    )
    return F.struct(
        line_no.alias("line_no"),
        F.coalesce(ok, F.lit(False)).alias("ok"),
        F.lower(f1).alias("taxi_id"),
        lon.alias("lon"),
        lat.alias("lat"),
    )


def _parsed_lines(body: Column) -> Column:
    lines = _lines(body)
    return F.transform(lines, lambda s, i: _parse(s, i.cast("long")))


def load_tracks(files: DataFrame, start: str = DEFAULT_START, step_ms: int = DEFAULT_STEP_MS) -> DataFrame:
    """One timed position per well-formed line: ts = start + line_no x step.

    ``files`` has (path, body). Repeated lines are kept, each a row.
    """
    return _stamped(files.select("path", F.explode(_parsed_lines(F.col("body"))).alias("l")), start, step_ms)


def load_track_dir(spark: SparkSession, path: str, start: str = DEFAULT_START, step_ms: int = DEFAULT_STEP_MS) -> DataFrame:
    """The same rows as ``load_tracks`` of ``read_track_dir``, however large a file is."""
    lines = number_lines(spark, path)
    parsed = lines.select("path", F.inline(F.array(F.struct(_parse(F.regexp_replace("line", "\r$", ""), F.col("line_no")).alias("l")))))
    return _stamped(parsed, start, step_ms)


def number_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the files under ``path`` with its number in its file from 0: (path, line_no, line).

    A task reads a split's lines in order, so their row ids are consecutive. Only the
    number of lines of each split has to be known to turn these into line numbers:
    lines are neither sorted nor gathered by file. Both reads below cut the files into
    the same splits, because these depend on file sizes and settings alone.
    """
    text = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    rows = text.select(
        F.input_file_name().alias("path"), F.input_file_block_start().alias("split"),
        F.monotonically_increasing_id().alias("row"), F.col("value").alias("line"),
    )
    splits = rows.groupBy("path", "split").agg(F.min("row").alias("first"), F.count("*").alias("lines"))
    earlier = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    shift = F.coalesce(F.sum("lines").over(earlier), F.lit(0)) - F.col("first")
    return rows.join(splits.select("path", "split", shift.alias("shift")), ["path", "split"]).select("path", (F.col("row") + F.col("shift")).alias("line_no"), "line")


def _stamped(parsed: DataFrame, start: str, step_ms: int) -> DataFrame:
    start_ms = F.unix_millis(F.to_timestamp(F.lit(start)))
    return parsed.where(F.col("l.ok")).select(
        "path",
        F.col("l.line_no").alias("line_no"),
        F.col("l.taxi_id").alias("taxi_id"),
        F.timestamp_millis(start_ms + F.col("l.line_no") * step_ms).alias("ts"),
        F.col("l.lon").alias("lon"),
        F.col("l.lat").alias("lat"),
    )


def track_file_report(files: DataFrame) -> DataFrame:
    """Per file: all lines, well-formed lines, repeats of the previous good line, taxis."""
    parsed = files.select("path", _parsed_lines(F.col("body")).alias("ls"))
    good = F.filter(F.col("ls"), lambda x: x["ok"])
    with_good = parsed.select("path", F.size("ls").alias("lines"), good.alias("g"))
    n = F.size("g")

    def same_as_before(i):
        cur = F.element_at(F.col("g"), i + 1)
        prev = F.element_at(F.col("g"), i)
        return (cur["taxi_id"] == prev["taxi_id"]) & (cur["lon"] == prev["lon"]) & (cur["lat"] == prev["lat"])

    repeats = F.when(n < 2, F.lit(0)).otherwise(
        F.size(F.filter(F.sequence(F.lit(1), n - 1), same_as_before))
    )
    return with_good.select(
        "path",
        F.col("lines").cast("long").alias("lines"),
        n.cast("long").alias("loaded"),
        repeats.cast("long").alias("repeats"),
        F.size(F.array_distinct(F.transform("g", lambda x: x["taxi_id"]))).cast("long").alias("taxis"),
    )
