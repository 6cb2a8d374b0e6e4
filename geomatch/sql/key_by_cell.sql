-- Every ping with its 4-character geohash cell. Expects view ingest_positions.
WITH xy AS (
    SELECT *,
        least(floor((lon + 180) / 360 * 1024), 1023)::BIGINT AS _x,
        least(floor((lat + 90) / 180 * 1024), 1023)::BIGINT AS _y
    FROM ingest_positions
),
-- 20 bits interleaved from the top, longitude first.
coded AS (
    SELECT *, list_sum([(((CASE WHEN i % 2 = 0 THEN _x ELSE _y END) >> (9 - i // 2)) & 1) << (19 - i)
                        FOR i IN range(20)]) AS _code
    FROM xy
)
SELECT taxi_id, ts, lon, lat, "partition", "offset",
       list_aggregate([substr('0123456789bcdefghjkmnpqrstuvwxyz', ((_code >> (15 - 5 * k)) & 31)::INTEGER + 1, 1)
                       FOR k IN range(4)], 'string_agg', '') AS geohash
FROM coded
