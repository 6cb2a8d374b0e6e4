-- Archived matches, distinct requests and distinct taxis per cell (null its own group) and
-- UTC hour. Expects view ingest_matches.
SELECT geohash, date_trunc('hour', match_ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour,
       count(*) AS matches, count(DISTINCT person_id) AS requests, count(DISTINCT taxi_id) AS taxis
FROM ingest_matches
GROUP BY ALL
