-- One row per reading (taxi, time, point), carrying the smallest (partition, offset) of its
-- copies. Expects view ingest_positions.
SELECT taxi_id, ts, lon, lat, "partition", "offset"
FROM ingest_positions
QUALIFY row_number() OVER (PARTITION BY taxi_id, ts, lon, lat ORDER BY "partition", "offset") = 1
