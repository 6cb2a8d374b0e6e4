-- For each unmatched request, the nearest ping 5 ms before to 120 s after it within
-- 50,000 m; ties to the earlier ping, then the smaller taxi id, partition and offset.
-- Written as a brute-force join. Expects views unmatched_requests and ingest_positions.
WITH pairs AS (
    SELECT r."partition", r."offset", r.person_id, p.taxi_id, p.ts AS taxi_ts,
           p."partition" AS taxi_partition, p."offset" AS taxi_offset,
           2 * 6371008.7714 * asin(least(1.0, sqrt(
               pow(sin(radians(p.lat - r.lat) / 2), 2)
               + cos(radians(r.lat)) * cos(radians(p.lat)) * pow(sin(radians(p.lon - r.lon) / 2), 2)
           ))) AS distance_m
    FROM unmatched_requests r
    JOIN ingest_positions p
      ON epoch_ms(p.ts) - epoch_ms(r.ts) BETWEEN -5 AND 120000
)
SELECT "partition", "offset", person_id, taxi_id, taxi_ts, distance_m
FROM pairs
WHERE distance_m <= 50000
QUALIFY row_number() OVER (
    PARTITION BY "partition", "offset"
    ORDER BY distance_m, taxi_ts, taxi_id, taxi_partition, taxi_offset) = 1
