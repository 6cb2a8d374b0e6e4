-- Every valid ping and request as a history row keyed by its 4-character cell, with the
-- message value unchanged. Expects views ingest_positions, ingest_requests and feed_reasons.
WITH rows_ AS (
    SELECT 'position' AS kind, p.ts, p.lon, p.lat, p."partition", p."offset", f.raw_value AS value
    FROM ingest_positions p
    JOIN feed_reasons f ON f.feed = 'position_feed' AND f."partition" = p."partition" AND f."offset" = p."offset"
    UNION ALL
    SELECT 'request', r.ts, r.lon, r.lat, r."partition", r."offset", f.raw_value
    FROM ingest_requests r
    JOIN feed_reasons f ON f.feed = 'request_feed' AND f."partition" = r."partition" AND f."offset" = r."offset"
),
xy AS (
    SELECT *,
        least(floor((lon + 180) / 360 * 1024), 1023)::BIGINT AS x,
        least(floor((lat + 90) / 180 * 1024), 1023)::BIGINT AS y
    FROM rows_
),
-- 20 bits interleaved from the top, longitude first.
coded AS (
    SELECT *, list_sum([(((CASE WHEN i % 2 = 0 THEN x ELSE y END) >> (9 - i // 2)) & 1) << (19 - i)
                        FOR i IN range(20)]) AS code
    FROM xy
)
SELECT kind,
    list_aggregate([substr('0123456789bcdefghjkmnpqrstuvwxyz', ((code >> (15 - 5 * k)) & 31)::INTEGER + 1, 1)
                    FOR k IN range(4)], 'string_agg', '') AS key,
    epoch_ms(ts) AS ts_ms, value, lon, lat, "partition", "offset"
FROM coded
