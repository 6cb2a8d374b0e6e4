-- Latest match per (request id, taxi) among matches known within 15 s of the request;
-- ties to the greater taxi partition, then offset. Expects view match_nearby.
SELECT person_id, taxi_id, person_ts, taxi_ts, taxi_lon, taxi_lat, distance_m, match_ts
FROM match_nearby
WHERE epoch_ms(match_ts) <= epoch_ms(person_ts) + 15000
QUALIFY row_number() OVER (
    PARTITION BY person_id, taxi_id ORDER BY taxi_ts DESC, taxi_partition DESC, taxi_offset DESC) = 1
