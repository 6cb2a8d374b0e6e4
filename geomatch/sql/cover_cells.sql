-- Every 4-character cell meeting the bounding box of each request's 1/12-degree buffer
-- circle: rows from lat - d to lat + d, columns lon +- asin(sin d / cos lat), half-open
-- cells, longitudes wrapped so each cell appears once, every column when the box reaches a
-- pole. Expects view ingest_requests.
WITH boxes AS (
    SELECT "partition", "offset", person_id, lon, lat, 6371008.7714 * pi() / 2160 / 6371008.7714 AS d_rad
    FROM ingest_requests
),
spans AS (
    SELECT *,
        abs(lat) + degrees(d_rad) >= 90 AS polar,
        least(floor((greatest(lat - degrees(d_rad), -90) + 90) / 180 * 1024), 1023)::BIGINT AS y_lo,
        least(floor((least(lat + degrees(d_rad), 90) + 90) / 180 * 1024), 1023)::BIGINT AS y_hi
    FROM boxes
),
cols AS (
    SELECT *,
        CASE WHEN NOT polar THEN degrees(asin(least(1.0, sin(d_rad) / cos(radians(lat))))) END AS half
    FROM spans
),
xr AS (
    SELECT *,
        floor((lon - half + 180) / 360 * 1024)::BIGINT AS x_lo,
        floor((lon + half + 180) / 360 * 1024)::BIGINT AS x_hi
    FROM cols
),
xs AS (
    SELECT "partition", "offset", person_id, y_lo, y_hi,
        CASE WHEN polar OR x_hi - x_lo + 1 >= 1024 THEN range(0, 1024)
             ELSE [((x % 1024) + 1024) % 1024 FOR x IN range(x_lo, x_hi + 1)] END AS xlist
    FROM xr
),
by_row AS (
    SELECT "partition", "offset", person_id, xlist, unnest(range(y_lo, y_hi + 1)) AS y FROM xs
),
cells AS (
    SELECT "partition", "offset", person_id, y, unnest(xlist) AS x FROM by_row
),
-- 20 bits interleaved from the top, longitude first.
coded AS (
    SELECT *, list_sum([(((CASE WHEN i % 2 = 0 THEN x ELSE y END) >> (9 - i // 2)) & 1) << (19 - i)
                        FOR i IN range(20)]) AS code
    FROM cells
)
SELECT "partition", "offset", person_id,
    list_aggregate([substr('0123456789bcdefghjkmnpqrstuvwxyz', ((code >> (15 - 5 * k)) & 31)::INTEGER + 1, 1)
                    FOR k IN range(4)], 'string_agg', '') AS geohash
FROM coded
