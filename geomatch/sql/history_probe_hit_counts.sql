-- Hits per probe, zero included: a time lookup without centre, a radius lookup with centre
-- and key, an all-keys search with centre and no key.
WITH probes AS (
    SELECT *, CASE WHEN lon IS NULL OR lat IS NULL THEN 'time'
                   WHEN key IS NOT NULL THEN 'radius' ELSE 'all_keys' END AS mode
    FROM history_probes
),
hits AS (
    SELECT p.probe_id, count(*) AS hits
    FROM probes p
    JOIN location_log h ON h.ts_ms BETWEEN p.t_from_ms AND p.t_to_ms
    WHERE (p.mode = 'time' AND h.key = p.key)
       OR (p.mode <> 'time' AND (p.mode = 'all_keys' OR h.key = p.key)
           AND h.lon IS NOT NULL AND h.lat IS NOT NULL
           AND 2 * 6371008.7714 * asin(least(1.0, sqrt(
                   pow(sin(radians(h.lat - p.lat) / 2), 2)
                   + cos(radians(p.lat)) * cos(radians(h.lat)) * pow(sin(radians(h.lon - p.lon) / 2), 2)
               ))) <= p.radius_m)
    GROUP BY p.probe_id
)
SELECT p.probe_id, p.mode, coalesce(h.hits, 0) AS hits
FROM probes p LEFT JOIN hits h USING (probe_id)
