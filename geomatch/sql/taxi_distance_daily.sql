-- Pings and distance covered per taxi and UTC day, summing the great-circle distance between
-- consecutive pings of the day in (ts, partition, offset) order. The first ping of a day has
-- no step (DuckDB's least() skips nulls, so it is filtered out explicitly).
-- Expects view ingest_positions.
WITH days AS (
    SELECT *, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day FROM ingest_positions
),
steps AS (
    SELECT taxi_id, day, lon, lat,
        lag(lon) OVER w AS plon, lag(lat) OVER w AS plat
    FROM days
    WINDOW w AS (PARTITION BY taxi_id, day ORDER BY ts, "partition", "offset")
)
SELECT taxi_id, day, count(*) AS pings,
    coalesce(sum(2 * 6371008.7714 * asin(least(1.0, sqrt(
        pow(sin(radians(lat - plat) / 2), 2)
        + cos(radians(plat)) * cos(radians(lat)) * pow(sin(radians(lon - plon) / 2), 2)
    )))) FILTER (WHERE plon IS NOT NULL), 0.0) AS distance_m
FROM steps
GROUP BY taxi_id, day
