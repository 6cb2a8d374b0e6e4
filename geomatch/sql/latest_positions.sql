-- Last known position of every taxi: greatest ts, then partition, then offset.
-- Expects view ingest_positions.
SELECT taxi_id, ts, lon, lat, "partition", "offset"
FROM ingest_positions
QUALIFY row_number() OVER (PARTITION BY taxi_id ORDER BY ts DESC, "partition" DESC, "offset" DESC) = 1
