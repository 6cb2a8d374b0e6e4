-- Matches that an archived and a new run share, and those that only one has, per person and taxi.
-- Expects views ingest_matches and match_nearby.
WITH numbered_archive AS (
    SELECT person_id, taxi_id, person_lon + 0 AS a, person_lat + 0 AS b, taxi_lon + 0 AS c, taxi_lat + 0 AS d,
           row_number() OVER (PARTITION BY person_id, taxi_id, person_lon + 0, person_lat + 0, taxi_lon + 0, taxi_lat + 0) AS n
    FROM ingest_matches
),
numbered_new AS (
    SELECT person_id, taxi_id, person_lon + 0 AS a, person_lat + 0 AS b, taxi_lon + 0 AS c, taxi_lat + 0 AS d,
           row_number() OVER (PARTITION BY person_id, taxi_id, person_lon + 0, person_lat + 0, taxi_lon + 0, taxi_lat + 0) AS n
    FROM match_nearby
)
SELECT person_id, taxi_id,
       count(*) FILTER (WHERE o.n IS NOT NULL AND w.n IS NOT NULL) AS same,
       count(*) FILTER (WHERE w.n IS NULL) AS missing,
       count(*) FILTER (WHERE o.n IS NULL) AS extra
FROM numbered_archive o FULL JOIN numbered_new w USING (person_id, taxi_id, a, b, c, d, n)
GROUP BY person_id, taxi_id
HAVING missing > 0 OR extra > 0
