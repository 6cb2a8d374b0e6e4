-- Per track file: all lines, well-formed lines, well-formed lines repeating the previous
-- well-formed line, and distinct taxis. Expects view track_lines.
WITH good AS (
    SELECT path, taxi_id, lon, lat,
        lag(taxi_id) OVER w AS ptaxi, lag(lon) OVER w AS plon, lag(lat) OVER w AS plat
    FROM track_lines
    WHERE ok
    WINDOW w AS (PARTITION BY path ORDER BY line_no)
),
per_good AS (
    SELECT path, count(*) AS loaded,
        count(*) FILTER (WHERE taxi_id = ptaxi AND lon = plon AND lat = plat) AS repeats,
        count(DISTINCT taxi_id) AS taxis
    FROM good GROUP BY path
),
per_file AS (
    SELECT f.path, len(CASE WHEN p[len(p)] = '' THEN p[1:len(p) - 1] ELSE p END) AS lines
    FROM (SELECT path, string_split(body, chr(10)) AS p FROM track_files) f
)
SELECT f.path, f.lines::BIGINT AS lines, coalesce(g.loaded, 0) AS loaded,
    coalesce(g.repeats, 0) AS repeats, coalesce(g.taxis, 0) AS taxis
FROM per_file f LEFT JOIN per_good g USING (path)
