-- Each taxi's pings in (ts, partition, offset) order, dropping a ping whose point equals the
-- one just before it. Expects view ingest_positions.
WITH ordered AS (
    SELECT *,
        lag(lon) OVER w AS prev_lon, lag(lat) OVER w AS prev_lat,
        row_number() OVER w AS n
    FROM ingest_positions
    WINDOW w AS (PARTITION BY taxi_id ORDER BY ts, "partition", "offset")
)
SELECT taxi_id, ts, lon, lat, "partition", "offset"
FROM ordered
WHERE n = 1 OR lon IS DISTINCT FROM prev_lon OR lat IS DISTINCT FROM prev_lat
