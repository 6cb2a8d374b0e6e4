-- Pings, distinct taxis and requests per 4-character cell.
-- Expects views ingest_requests and ingest_positions.
WITH pts AS (
    SELECT 'r' AS kind, NULL AS taxi_id, lon, lat FROM ingest_requests
    UNION ALL
    SELECT 'p', taxi_id, lon, lat FROM ingest_positions
),
xy AS (
    SELECT *,
        least(floor((lon + 180) / 360 * 1024), 1023)::BIGINT AS x,
        least(floor((lat + 90) / 180 * 1024), 1023)::BIGINT AS y
    FROM pts
),
-- 20 bits interleaved from the top, longitude first.
coded AS (
    SELECT *, list_sum([(((CASE WHEN i % 2 = 0 THEN x ELSE y END) >> (9 - i // 2)) & 1) << (19 - i)
                        FOR i IN range(20)]) AS code
    FROM xy
),
cells AS (
    SELECT kind, taxi_id,
        list_aggregate([substr('0123456789bcdefghjkmnpqrstuvwxyz', ((code >> (15 - 5 * k)) & 31)::INTEGER + 1, 1)
                        FOR k IN range(4)], 'string_agg', '') AS geohash
    FROM coded
)
SELECT geohash,
    count(*) FILTER (WHERE kind = 'p') AS pings,
    count(DISTINCT taxi_id) FILTER (WHERE kind = 'p') AS taxis,
    count(*) FILTER (WHERE kind = 'r') AS requests
FROM cells
GROUP BY geohash
