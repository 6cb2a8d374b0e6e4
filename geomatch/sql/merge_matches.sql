-- The archived match feed and the newly computed matches as one table, every row of both.
-- Expects views ingest_matches and match_nearby.
SELECT 'archive' AS source, geohash, person_id, person_lon, person_lat, taxi_id, taxi_lon, taxi_lat, match_ts
FROM ingest_matches
UNION ALL
SELECT 'computed', geohash, person_id, person_lon, person_lat, taxi_id, taxi_lon, taxi_lat, match_ts
FROM match_nearby
