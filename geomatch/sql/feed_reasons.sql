-- Every message of the three captured feeds, each (partition, offset) once, with the first
-- rule it fails: null_value, bad_json (not one JSON object), bad_id (a required id missing or
-- not a UUID), bad_position (a required point missing or invalid), else ok.
WITH msg AS (
    SELECT DISTINCT 'position_feed' AS feed, "partition", "offset", "timestamp", key, value FROM position_feed
    UNION ALL
    SELECT DISTINCT 'request_feed', "partition", "offset", "timestamp", key, value FROM request_feed
    UNION ALL
    SELECT DISTINCT 'match_feed', "partition", "offset", "timestamp", key, value FROM match_feed
),
parsed AS (
    SELECT feed, "partition", "offset", "timestamp", decode(key) AS raw_key, decode(value) AS raw_value,
        CASE WHEN json_valid(decode(value)) THEN decode(value)::JSON END AS j,
        CASE feed WHEN 'position_feed' THEN ['$.id.id']
                  WHEN 'request_feed' THEN ['$.personId.id']
                  ELSE ['$.bufferedPerson.personId.id', '$.taxi.id.id'] END AS id_paths,
        CASE feed WHEN 'match_feed' THEN ['$.bufferedPerson.position', '$.taxi.position']
                  ELSE ['$.position'] END AS point_paths
    FROM msg
),
checked AS (
    SELECT *,
        coalesce(list_bool_and([
            json_type(j, p) = 'VARCHAR'
            AND regexp_full_match(json_extract_string(j, p),
                '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
            FOR p IN id_paths]), false) AS id_ok,
        coalesce(list_bool_and([
            json_type(j, p) = 'OBJECT'
            AND json_type(j, p || '.type') = 'VARCHAR'
            AND json_extract_string(j, p || '.type') = 'Point'
            AND json_type(j, p || '.coordinates') = 'ARRAY'
            AND json_array_length(j, p || '.coordinates') = 2
            AND json_type(j, p || '.coordinates[0]') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            AND json_type(j, p || '.coordinates[1]') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            AND TRY_CAST(json_extract(j, p || '.coordinates[0]') AS DOUBLE) BETWEEN -180 AND 180
            AND TRY_CAST(json_extract(j, p || '.coordinates[1]') AS DOUBLE) BETWEEN -90 AND 90
            FOR p IN point_paths]), false) AS point_ok
    FROM parsed
)
SELECT feed, "partition", "offset", "timestamp", raw_key, raw_value,
    CASE WHEN raw_value IS NULL THEN 'null_value'
         WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'bad_json'
         WHEN NOT id_ok THEN 'bad_id'
         WHEN NOT point_ok THEN 'bad_position'
         ELSE 'ok' END AS reason
FROM checked
