-- History rows of each probe's key inside its closed time range, duplicates kept.
SELECT p.probe_id, h.key, h.ts_ms, h.value, h.lon, h.lat
FROM history_probes p
JOIN location_log h ON h.key = p.key AND h.ts_ms BETWEEN p.t_from_ms AND p.t_to_ms
