-- Pairs of a stored request and a stored ping, told apart by the ids in their text, by the
-- service's rule, as a brute-force join with no cells.
WITH parsed AS (
    SELECT ts_ms, lon, lat, CASE WHEN json_valid(value) THEN value::JSON END AS j FROM location_log
    WHERE lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90
),
ids AS (
    SELECT ts_ms, lon, lat,
        CASE WHEN regexp_full_match(json_extract_string(j, '$.personId.id'), '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
            THEN lower(json_extract_string(j, '$.personId.id')) END AS person_id,
        CASE WHEN regexp_full_match(json_extract_string(j, '$.id.id'), '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
            THEN lower(json_extract_string(j, '$.id.id')) END AS taxi_id
    FROM parsed
),
pairs AS (
    SELECT r.person_id, r.ts_ms AS person_ts_ms, r.lon AS person_lon, r.lat AS person_lat,
        p.taxi_id, p.ts_ms AS taxi_ts_ms, p.lon AS taxi_lon, p.lat AS taxi_lat,
        2 * 6371008.7714 * asin(least(1.0, sqrt(
            pow(sin(radians(p.lat - r.lat) / 2), 2)
            + cos(radians(r.lat)) * cos(radians(p.lat)) * pow(sin(radians(p.lon - r.lon) / 2), 2)
        ))) AS distance_m
    FROM ids r JOIN ids p ON p.ts_ms - r.ts_ms BETWEEN -5 AND 120000
    WHERE r.person_id IS NOT NULL AND r.taxi_id IS NULL AND p.taxi_id IS NOT NULL AND p.person_id IS NULL
),
digits AS (
    SELECT *, least(floor((taxi_lon + 180) / 360 * 1024), 1023)::BIGINT AS x, least(floor((taxi_lat + 90) / 180 * 1024), 1023)::BIGINT AS y
    FROM pairs WHERE distance_m <= 4023.35
)
SELECT list_aggregate([substr('0123456789bcdefghjkmnpqrstuvwxyz', 1 + list_sum([
        ((CASE WHEN (c * 5 + b) % 2 = 0 THEN x ELSE y END >> (9 - (c * 5 + b) // 2)) & 1) << (4 - b) FOR b IN range(5)])::INTEGER, 1)
    FOR c IN range(4)], 'string_agg', '') AS geohash,
    person_id, person_ts_ms, person_lon, person_lat, taxi_id, taxi_ts_ms, taxi_lon, taxi_lat, distance_m
FROM digits
