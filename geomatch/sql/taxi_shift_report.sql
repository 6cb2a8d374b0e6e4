-- Shifts of each taxi (a silence of over five minutes ends one), with distance driven and people within reach.
-- Expects views ingest_positions and match_nearby.
WITH steps AS (
    SELECT *, lag(ts) OVER taxi AS before_ts, lag(lon) OVER taxi AS before_lon, lag(lat) OVER taxi AS before_lat
    FROM ingest_positions
    WINDOW taxi AS (PARTITION BY taxi_id ORDER BY ts, "partition", "offset")
),
numbered AS (
    SELECT *, before_ts IS NULL OR epoch_ms(ts) - epoch_ms(before_ts) > 300000 AS starts FROM steps
),
shifts AS (
    SELECT *, sum(starts::INTEGER) OVER (PARTITION BY taxi_id ORDER BY ts, "partition", "offset" ROWS UNBOUNDED PRECEDING) AS shift
    FROM numbered
),
people AS (
    SELECT s.taxi_id, s.shift, count(DISTINCT m.person_id) AS requests
    FROM shifts s JOIN match_nearby m ON m.taxi_partition = s."partition" AND m.taxi_offset = s."offset"
    GROUP BY s.taxi_id, s.shift
),
driven AS (
    SELECT taxi_id, shift, min(ts) AS shift_start, max(ts) AS shift_end, count(*) AS pings,
           sum(CASE WHEN starts THEN 0 ELSE 2 * 6371008.7714 * asin(least(1.0, sqrt(
               pow(sin(radians(lat - before_lat) / 2), 2)
               + cos(radians(before_lat)) * cos(radians(lat)) * pow(sin(radians(lon - before_lon) / 2), 2)
           ))) END) AS distance_m
    FROM shifts GROUP BY taxi_id, shift
)
SELECT taxi_id, shift_start, shift_end, pings, distance_m, coalesce(requests, 0) AS requests
FROM driven LEFT JOIN people USING (taxi_id, shift)
