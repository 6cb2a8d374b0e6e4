"""Strict reading of the JSON shapes on the wire: ids, GeoJSON points, circles.

Spark's ``from_json`` is lenient: it accepts unknown fields, returns partial
structs for bad input and quietly coerces types. The helpers below read a
message as raw text first (a string field keeps the raw JSON of a nested object)
and then parse only the part they need, so that every rule can be checked on its
own column:

* a value that is not exactly one JSON object gives null;
* an id or point that is a JSON string instead of an object gives null;
* a coordinate written as a JSON string makes the typed array null;
* ``NaN``/``Infinity`` are no JSON, so they spoil a message, except as coordinates:
  there they parse as non-finite doubles and fail the range test.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from geomatch.functions.geo import UUID_PATTERN

CORRUPT = "_corrupt"

NON_FINITE = r"NaN|[-+]?INF|[-+]?Infinity"
NON_FINITE_COORDINATE = rf'("coordinates"\s*:\s*\[[^\[\]{{}}"]*?)(?:{NON_FINITE})'
# A JSON number that a cast reads just as the parser does. The parser reads the whole number -0 as 0.
PLAIN_NUMBER = r"-?(?:0|[1-9][0-9]{0,2})\.[0-9]{1,17}"


def whole_object(text: Column, fields: str) -> Column:
    """Parse a JSON object with ``fields``, given as the inside of a ``struct<...>`` type; a field of another type is null.

    Null unless ``text`` is exactly one JSON object: not if it is truncated, an
    array, a bare value, in single quotes, or followed by anything else. The
    parser stops at the end of a value, so the text is read as the first of two
    array items; only if nothing follows it, the second is the end mark. The mark
    is a hash of the text, so no text can hold its own.
    """
    mark = F.xxhash64(text).cast("string")
    wrapped = F.concat(F.lit("["), text, F.lit(',{"_end":"'), mark, F.lit('"}]'))
    items = F.from_json(wrapped, f"array<struct<{fields}, _end: string>>", {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    whole = F.filter(F.array(items), lambda x: (F.size(x) == 2) & (F.get(x, F.lit(1))["_end"] == mark))
    return F.get(F.get(whole, F.lit(0)), F.lit(0))


PLAIN_ID = "[0-9a-fA-F-]{36}"


def _plain_point(after: Column) -> Column:
    """The point whose coordinates ``after`` starts with."""
    numbers = F.substring_index(after, "]", 1)
    lon, lat = F.substring_index(numbers, ",", 1), F.substring_index(numbers, ",", -1)
    return F.struct(F.lit("Point").alias("type"), F.array(lon.try_cast("double"), lat.try_cast("double")).alias("coordinates"))


def plain_message(text: Column, entity: str) -> Column:
    """The id and point of a message just as it is published: these fields in this order, without white space.

    Null for any other text. It gives what ``whole_object`` gives, but cuts the parts
    out by position, which costs far less than a parser.
    """
    start, middle = f'{{"{entity}":{{"id":"', '"},"position":{"type":"Point","coordinates":['
    plain = rf"\A\Q{start}\E{PLAIN_ID}\Q{middle}\E{PLAIN_NUMBER},{PLAIN_NUMBER}\]\}}\}}\z"
    entity_id = F.struct(F.substring(text, len(start) + 1, 36).alias("id"))
    return F.when(text.rlike(plain), F.struct(entity_id.alias(entity), _plain_point(F.substring_index(text, "[", -1)).alias("position"), F.lit(None).cast("string").alias("_end")))


def plain_match(text: Column) -> Column:
    """The same for a match message, whether or not it carries its time."""
    start, point, pair = '{"bufferedPerson":{"personId":{"id":"', '"position":{"type":"Point","coordinates":[', f"{PLAIN_NUMBER},{PLAIN_NUMBER}"
    circle, unit = ']},"buffer":{"type":"Circle","coordinates":[', ',"properties":{"radius_units":"km"}}},"taxi":{"id":{"id":"'
    plain = (rf'\A\Q{start}\E{PLAIN_ID}"\}},\Q{point}\E{pair}\Q{circle}\E{pair}\],"radius":{PLAIN_NUMBER}\Q{unit}\E{PLAIN_ID}"\}},'
             rf'\Q{point}\E{pair}\]\}}\}}(?:,"matchMs":[1-9][0-9]{{0,17}})?\}}\z')
    taxi = F.substring_index(text, unit, -1)
    radius = F.substring_index(F.substring_index(F.substring_index(text, unit, 1), ":", -1), ",", 1)
    buffer = F.struct(radius.try_cast("double").alias("radius"), F.struct(F.lit("km").alias("radius_units")).alias("properties"))
    person = F.struct(
        F.struct(F.substring(text, len(start) + 1, 36).alias("id")).alias("personId"),
        _plain_point(F.substring(text, len(start) + 36 + len('"},') + len(point) + 1, 50)).alias("position"), buffer.alias("buffer"),
    )
    ride = F.struct(F.struct(F.substring(taxi, 1, 36).alias("id")).alias("id"), _plain_point(F.substring_index(taxi, "[", -1)).alias("position"))
    return F.when(text.rlike(plain), F.struct(person.alias("bufferedPerson"), ride.alias("taxi"), F.lit(None).cast("string").alias("_end")))


def raw_object(text: Column, *fields: str) -> Column:
    """The same, keeping each named field as raw JSON text."""
    return whole_object(text, ", ".join(f"`{f}`: string" for f in fields))


def is_json_object(parsed: Column) -> Column:
    """True when a ``raw_object`` result came from a well-formed JSON object."""
    return parsed.isNotNull()


def finite_coordinates(text: Column) -> Column:
    """``text`` with non-finite coordinates as null, so that it is JSON if nothing else is wrong."""
    point = text
    for _ in range(2):
        point = F.regexp_replace(point, NON_FINITE_COORDINATE, "$1null")
    suspect = text.contains("NaN") | text.contains("INF") | text.contains("Infinity")
    return F.when(suspect, point).otherwise(text)


def uuid_text(text: Column) -> Column:
    """Lower-case ``text`` when it is a UUID, else null."""
    # The first ``lower`` in a process loads tables of all Unicode letters, which takes seconds.
    lower = F.when(text.rlike("[A-F]"), F.translate(text, "ABCDEF", "abcdef")).otherwise(text)
    return F.when(text.rlike(UUID_PATTERN), lower)


def is_uuid(text: Column) -> Column:
    return F.coalesce(text.rlike(UUID_PATTERN), F.lit(False))


def parse_point(raw_point: Column) -> Column:
    """Raw GeoJSON point text parsed as ``struct<type, coordinates array<double>>``."""
    return F.from_json(raw_point, "type string, coordinates array<double>")


def point_fields(parsed: Column) -> Column:
    """``struct<lon, lat, ok>`` of a ``parse_point`` result.

    ``ok`` holds when the value is an object with type "Point" and exactly two
    finite JSON numbers as coordinates, longitude first, inside the valid
    ranges. Strings are not numbers: they null the typed array.
    """
    coords = parsed["coordinates"]
    lon = F.try_element_at(coords, F.lit(1))
    lat = F.try_element_at(coords, F.lit(2))
    ok = (
        (parsed["type"] == "Point")
        & (F.size(coords) == 2)
        & lon.isNotNull()
        & lat.isNotNull()
        & ~F.isnan(lon)
        & ~F.isnan(lat)
        & lon.between(-180.0, 180.0)
        & lat.between(-90.0, 90.0)
    )
    return F.struct(lon.alias("lon"), lat.alias("lat"), F.coalesce(ok, F.lit(False)).alias("ok"))


def parse_circle(raw_circle: Column) -> Column:
    """Raw wire circle text parsed as ``struct<radius, properties<radius_units>>``."""
    return F.from_json(raw_circle, "radius double, properties struct<radius_units: string>")


def circle_fields(parsed: Column) -> Column:
    """Radius in metres of a parsed wire circle whose radius is a number in km, else null."""
    r = parsed["radius"]
    good = r.isNotNull() & ~F.isnan(r) & (parsed["properties"]["radius_units"] == "km")
    return F.when(good, r * 1000.0)


def circle_radius_m(raw_circle: Column) -> Column:
    """Radius in metres of a wire circle whose radius is a number in km, else null."""
    return circle_fields(parse_circle(raw_circle))


def utf8(binary: Column) -> Column:
    """Bytes decoded as UTF-8 text (null stays null)."""
    return binary.cast("string")
