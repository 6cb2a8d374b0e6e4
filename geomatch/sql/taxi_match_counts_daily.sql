-- Matches and distinct requests per taxi and UTC day of the ping. Expects view match_nearby.
SELECT taxi_id, CAST(taxi_ts AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) AS matches, count(DISTINCT person_id) AS requests
FROM match_nearby
GROUP BY ALL
