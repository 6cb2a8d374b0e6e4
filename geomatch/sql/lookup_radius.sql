-- History rows of each probe's key inside its time range and radius, duplicates kept.
WITH pairs AS (
    SELECT p.probe_id, p.radius_m, h.key, h.ts_ms, h.value, h.lon, h.lat,
        2 * 6371008.7714 * asin(least(1.0, sqrt(
            pow(sin(radians(h.lat - p.lat) / 2), 2)
            + cos(radians(p.lat)) * cos(radians(h.lat)) * pow(sin(radians(h.lon - p.lon) / 2), 2)
        ))) AS distance_m
    FROM history_probes p
    JOIN location_log h ON h.key = p.key AND h.ts_ms BETWEEN p.t_from_ms AND p.t_to_ms
    WHERE p.lon IS NOT NULL AND p.lat IS NOT NULL AND h.lon IS NOT NULL AND h.lat IS NOT NULL
)
SELECT probe_id, key, ts_ms, value, lon, lat, distance_m FROM pairs WHERE distance_m <= radius_m
