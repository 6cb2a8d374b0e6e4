-- Valid messages of the archived match feed as flat rows; buffer radius from km to metres
-- (null unless a number in km). Expects view feed_reasons.
WITH ok AS (
    SELECT "partition", "offset", "timestamp", raw_key, raw_value::JSON AS j,
        CASE WHEN json_valid(raw_key) THEN raw_key::JSON END AS k
    FROM feed_reasons
    WHERE feed = 'match_feed' AND reason = 'ok'
)
SELECT
    CASE WHEN json_type(k) = 'OBJECT' THEN json_extract_string(k, '$.geohash') END AS geohash,
    lower(json_extract_string(j, '$.bufferedPerson.personId.id')) AS person_id,
    json_extract(j, '$.bufferedPerson.position.coordinates[0]')::DOUBLE AS person_lon,
    json_extract(j, '$.bufferedPerson.position.coordinates[1]')::DOUBLE AS person_lat,
    CASE WHEN json_type(j, '$.bufferedPerson.buffer.radius') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
          AND NOT isnan(json_extract(j, '$.bufferedPerson.buffer.radius')::DOUBLE)
          AND json_extract_string(j, '$.bufferedPerson.buffer.properties.radius_units') = 'km'
         THEN json_extract(j, '$.bufferedPerson.buffer.radius')::DOUBLE * 1000 END AS buffer_m,
    lower(json_extract_string(j, '$.taxi.id.id')) AS taxi_id,
    json_extract(j, '$.taxi.position.coordinates[0]')::DOUBLE AS taxi_lon,
    json_extract(j, '$.taxi.position.coordinates[1]')::DOUBLE AS taxi_lat,
    "timestamp" AS match_ts, "partition", "offset"
FROM ok
