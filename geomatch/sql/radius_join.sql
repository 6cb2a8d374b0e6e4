-- Requests against pings within 1,000 m over the following minute (0 to 60 s after the
-- request), written for DuckDB as a brute-force join with no cells.
-- Expects views ingest_requests and ingest_positions.
WITH pairs AS (
    SELECT r."partition" AS person_partition, r."offset" AS person_offset,
           p."partition" AS taxi_partition, p."offset" AS taxi_offset,
           2 * 6371008.7714 * asin(least(1.0, sqrt(
               pow(sin(radians(p.lat - r.lat) / 2), 2)
               + cos(radians(r.lat)) * cos(radians(p.lat)) * pow(sin(radians(p.lon - r.lon) / 2), 2)
           ))) AS distance_m
    FROM ingest_requests r
    JOIN ingest_positions p
      ON epoch_ms(p.ts) - epoch_ms(r.ts) BETWEEN 0 AND 60000
)
SELECT * FROM pairs WHERE distance_m <= 1000
