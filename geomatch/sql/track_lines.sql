-- Every line of every track file with its number from 0 and whether it is well formed:
-- lines end at line feeds and lose one trailing carriage return, a non-empty tail is a line,
-- and a good line is a UUID and two finite decimals (lon in [-180, 180], lat in [-90, 90]),
-- each field trimmed of spaces.
WITH parts AS (
    SELECT path, string_split(body, chr(10)) AS p FROM track_files
),
lines AS (
    SELECT path, CASE WHEN p[len(p)] = '' THEN p[1:len(p) - 1] ELSE p END AS ls FROM parts
),
each AS (
    SELECT path, unnest(ls) AS l, generate_subscripts(ls, 1) - 1 AS line_no FROM lines
),
fields AS (
    SELECT path, line_no,
        string_split(CASE WHEN suffix(l, chr(13)) THEN left(l, length(l) - 1) ELSE l END, ',') AS fs
    FROM each
),
trimmed AS (
    SELECT path, line_no::BIGINT AS line_no, len(fs) AS n,
        trim(fs[1]) AS f1, trim(fs[2]) AS f2, trim(fs[3]) AS f3
    FROM fields
)
SELECT path, line_no, lower(f1) AS taxi_id, TRY_CAST(f2 AS DOUBLE) AS lon, TRY_CAST(f3 AS DOUBLE) AS lat,
    coalesce(n = 3
        AND regexp_full_match(f1, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
        AND regexp_full_match(f2, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND regexp_full_match(f3, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND TRY_CAST(f2 AS DOUBLE) BETWEEN -180 AND 180
        AND TRY_CAST(f3 AS DOUBLE) BETWEEN -90 AND 90, false) AS ok
FROM trimmed
