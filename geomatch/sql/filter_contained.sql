-- Archived matches whose taxi lies inside the request's buffer circle (rim inside); rows
-- without a buffer radius are dropped. Expects view ingest_matches.
WITH d AS (
    SELECT "partition", "offset", person_id, taxi_id, buffer_m,
        2 * 6371008.7714 * asin(least(1.0, sqrt(
            pow(sin(radians(taxi_lat - person_lat) / 2), 2)
            + cos(radians(person_lat)) * cos(radians(taxi_lat)) * pow(sin(radians(taxi_lon - person_lon) / 2), 2)
        ))) AS distance_m
    FROM ingest_matches
)
SELECT * FROM d WHERE buffer_m IS NOT NULL AND distance_m <= buffer_m
