-- The closest match of each matched request; ties to the earlier ping, then the smaller
-- taxi id, partition and offset. Expects view match_nearby.
SELECT person_partition, person_offset, person_id, taxi_id, taxi_ts, taxi_partition, taxi_offset, distance_m
FROM match_nearby
QUALIFY row_number() OVER (
    PARTITION BY person_partition, person_offset
    ORDER BY distance_m, taxi_ts, taxi_id, taxi_partition, taxi_offset) = 1
