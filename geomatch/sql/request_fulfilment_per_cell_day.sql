-- Requests per 4-character request cell and UTC day, how many appear in at least one match,
-- and their share. Expects views ingest_requests and match_nearby.
WITH xy AS (
    SELECT "partition", "offset", CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day,
        least(floor((lon + 180) / 360 * 1024), 1023)::BIGINT AS x,
        least(floor((lat + 90) / 180 * 1024), 1023)::BIGINT AS y
    FROM ingest_requests
),
-- 20 bits interleaved from the top, longitude first.
coded AS (
    SELECT *, list_sum([(((CASE WHEN i % 2 = 0 THEN x ELSE y END) >> (9 - i // 2)) & 1) << (19 - i)
                        FOR i IN range(20)]) AS code
    FROM xy
),
cells AS (
    SELECT "partition", "offset", day,
        list_aggregate([substr('0123456789bcdefghjkmnpqrstuvwxyz', ((code >> (15 - 5 * k)) & 31)::INTEGER + 1, 1)
                        FOR k IN range(4)], 'string_agg', '') AS geohash,
        EXISTS (SELECT 1 FROM match_nearby m
                WHERE m.person_partition = coded."partition" AND m.person_offset = coded."offset") AS has_match
    FROM coded
)
SELECT geohash, day, count(*) AS requests, count(*) FILTER (WHERE has_match) AS matched,
    count(*) FILTER (WHERE has_match) / count(*) AS matched_share
FROM cells
GROUP BY geohash, day
