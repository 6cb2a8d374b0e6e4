-- Older matching rule, written for DuckDB as a brute-force join with no cells: a taxi ping
-- inside the request's 9,266.2566 m buffer circle (1/12 degree of arc, rim inside) within
-- 120 s either way. Expects views ingest_requests and ingest_positions.
WITH pairs AS (
    SELECT r.person_id, r.ts AS person_ts, r.lon AS person_lon, r.lat AS person_lat,
           r."partition" AS person_partition, r."offset" AS person_offset,
           p.taxi_id, p.ts AS taxi_ts, p.lon AS taxi_lon, p.lat AS taxi_lat,
           p."partition" AS taxi_partition, p."offset" AS taxi_offset,
           6371008.7714 * pi() / 2160 AS buffer_m,
           2 * 6371008.7714 * asin(least(1.0, sqrt(
               pow(sin(radians(p.lat - r.lat) / 2), 2)
               + cos(radians(r.lat)) * cos(radians(p.lat)) * pow(sin(radians(p.lon - r.lon) / 2), 2)
           ))) AS distance_m
    FROM ingest_requests r
    JOIN ingest_positions p
      ON abs(epoch_ms(p.ts) - epoch_ms(r.ts)) <= 120000
),
inside AS (
    SELECT *,
        least(floor((taxi_lon + 180) / 360 * 1024), 1023)::BIGINT AS x,
        least(floor((taxi_lat + 90) / 180 * 1024), 1023)::BIGINT AS y
    FROM pairs
    WHERE distance_m <= buffer_m
),
-- 20 bits interleaved from the top, longitude first.
coded AS (
    SELECT *, list_sum([(((CASE WHEN i % 2 = 0 THEN x ELSE y END) >> (9 - i // 2)) & 1) << (19 - i)
                        FOR i IN range(20)]) AS code
    FROM inside
)
SELECT list_aggregate([substr('0123456789bcdefghjkmnpqrstuvwxyz', ((code >> (15 - 5 * k)) & 31)::INTEGER + 1, 1)
                       FOR k IN range(4)], 'string_agg', '') AS geohash,
       person_id, person_ts, person_lon, person_lat, person_partition, person_offset,
       taxi_id, taxi_ts, taxi_lon, taxi_lat, taxi_partition, taxi_offset,
       buffer_m, distance_m, greatest(person_ts, taxi_ts) AS match_ts
FROM coded
