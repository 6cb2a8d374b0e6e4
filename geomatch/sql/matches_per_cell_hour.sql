-- Matches, distinct requests and distinct taxis per output cell and UTC hour of the match.
-- Expects view match_nearby.
SELECT geohash, date_trunc('hour', match_ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour,
       count(*) AS matches, count(DISTINCT person_id) AS requests, count(DISTINCT taxi_id) AS taxis
FROM match_nearby
GROUP BY ALL
