-- Requests per cell, those with a taxi and their pairs, under eight combinations of radius and waiting time.
-- Expects views ingest_requests, ingest_positions and key_by_cell's rule for cells, restated here.
WITH rules AS (
    SELECT radius_miles::DOUBLE AS radius_miles, wait_s::INTEGER AS wait_s
    FROM (VALUES (0.5), (1), (2.5), (5)) r(radius_miles), (VALUES (15), (120)) w(wait_s)
),
pairs AS (
    SELECT r."partition", r."offset", epoch_ms(p.ts) - epoch_ms(r.ts) AS wait_ms,
           2 * 6371008.7714 * asin(least(1.0, sqrt(
               pow(sin(radians(p.lat - r.lat) / 2), 2)
               + cos(radians(r.lat)) * cos(radians(p.lat)) * pow(sin(radians(p.lon - r.lon) / 2), 2)
           ))) AS distance_m
    FROM ingest_requests r JOIN ingest_positions p ON epoch_ms(p.ts) - epoch_ms(r.ts) BETWEEN -5 AND 120000
),
per_request AS (
    SELECT radius_miles, wait_s, "partition", "offset", count(*) AS pairs
    FROM pairs JOIN rules ON distance_m <= radius_miles * 1609.34 AND wait_ms <= wait_s * 1000
    GROUP BY ALL
),
placed AS (
    SELECT "partition", "offset",
           least(floor((lon + 180) / 360 * 1024), 1023)::BIGINT AS x, least(floor((lat + 90) / 180 * 1024), 1023)::BIGINT AS y
    FROM ingest_requests
),
celled AS (
    SELECT "partition", "offset", (
        SELECT string_agg(substr('0123456789bcdefghjkmnpqrstuvwxyz', (
            CASE WHEN i % 2 = 0
                 THEN ((x >> (9 - i * 5 // 2)) & 1) * 16 + ((y >> (9 - i * 5 // 2)) & 1) * 8 + ((x >> (8 - i * 5 // 2)) & 1) * 4
                      + ((y >> (8 - i * 5 // 2)) & 1) * 2 + ((x >> (7 - i * 5 // 2)) & 1)
                 ELSE ((y >> (9 - i * 5 // 2)) & 1) * 16 + ((x >> (8 - i * 5 // 2)) & 1) * 8 + ((y >> (8 - i * 5 // 2)) & 1) * 4
                      + ((x >> (7 - i * 5 // 2)) & 1) * 2 + ((y >> (7 - i * 5 // 2)) & 1)
            END)::INTEGER + 1, 1), '' ORDER BY i)
        FROM range(4) t(i)) AS geohash
    FROM placed
)
SELECT geohash, radius_miles, wait_s, count(*) AS requests, count(pairs) AS matched, coalesce(sum(pairs), 0)::BIGINT AS pairs
FROM celled CROSS JOIN rules LEFT JOIN per_request USING (radius_miles, wait_s, "partition", "offset")
GROUP BY geohash, radius_miles, wait_s
