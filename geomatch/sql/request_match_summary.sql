-- Per request row: its matches, distinct taxis, nearest distance, first candidate time and
-- the wait until then. Requests without matches get 0, 0 and nulls.
-- Expects views ingest_requests and match_nearby.
WITH per AS (
    SELECT person_partition, person_offset, count(*) AS matches, count(DISTINCT taxi_id) AS taxis,
           min(distance_m) AS nearest_m, min(match_ts) AS first_match_ts
    FROM match_nearby
    GROUP BY person_partition, person_offset
)
SELECT r."partition", r."offset", r.person_id, r.ts,
       coalesce(per.matches, 0) AS matches, coalesce(per.taxis, 0) AS taxis,
       per.nearest_m, per.first_match_ts,
       epoch_ms(per.first_match_ts) - epoch_ms(r.ts) AS wait_ms
FROM ingest_requests r
LEFT JOIN per ON per.person_partition = r."partition" AND per.person_offset = r."offset"
