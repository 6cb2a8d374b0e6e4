-- Valid taxi-position messages, one row per (partition, offset), written for DuckDB.
WITH msg AS (
    SELECT DISTINCT "partition", "offset", "timestamp" AS ts, decode(value) AS v
    FROM position_feed
),
parsed AS (
    SELECT *, CASE WHEN json_valid(v) THEN v::JSON END AS j FROM msg
),
fields AS (
    SELECT *,
        json_extract_string(j, '$.id.id') AS raw_id,
        TRY_CAST(json_extract(j, '$.position.coordinates[0]') AS DOUBLE) AS lon,
        TRY_CAST(json_extract(j, '$.position.coordinates[1]') AS DOUBLE) AS lat
    FROM parsed
    WHERE json_type(j) = 'OBJECT'
)
SELECT lower(raw_id) AS taxi_id, ts, lon, lat, "partition", "offset"
FROM fields
WHERE json_type(j, '$.id.id') = 'VARCHAR'
  AND regexp_full_match(raw_id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
  AND json_type(j, '$.position') = 'OBJECT'
  AND json_type(j, '$.position.type') = 'VARCHAR'
  AND json_extract_string(j, '$.position.type') = 'Point'
  AND json_type(j, '$.position.coordinates') = 'ARRAY'
  AND json_array_length(j, '$.position.coordinates') = 2
  AND json_type(j, '$.position.coordinates[0]') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
  AND json_type(j, '$.position.coordinates[1]') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
  AND lon BETWEEN -180 AND 180
  AND lat BETWEEN -90 AND 90
