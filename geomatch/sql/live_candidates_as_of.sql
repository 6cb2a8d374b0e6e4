-- The rider map at 2026-05-10T12:00:00Z: requests open then (within 15 s of their time) and
-- the latest match with each taxi known by then. Expects view match_nearby.
WITH params AS (SELECT epoch_ms(TIMESTAMP '2026-05-10 12:00:00') AS t)
SELECT person_id, taxi_id, person_ts, taxi_ts, taxi_lon, taxi_lat, distance_m, match_ts
FROM match_nearby, params
WHERE epoch_ms(person_ts) <= t AND t <= epoch_ms(person_ts) + 15000 AND epoch_ms(match_ts) <= t
QUALIFY row_number() OVER (
    PARTITION BY person_id, taxi_id ORDER BY taxi_ts DESC, taxi_partition DESC, taxi_offset DESC) = 1
