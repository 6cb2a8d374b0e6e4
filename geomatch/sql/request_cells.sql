-- Every request with its 4-character cell and the Monday of its week. Expects view ingest_requests.
WITH grid AS (
    SELECT person_id, date_trunc('week', ts AT TIME ZONE 'UTC')::DATE AS week,
        least(floor((lon + 180) / 360 * 1024), 1023)::BIGINT AS x, least(floor((lat + 90) / 180 * 1024), 1023)::BIGINT AS y
    FROM ingest_requests
)
SELECT week, person_id, list_aggregate([substr('0123456789bcdefghjkmnpqrstuvwxyz', 1 + list_sum([
        ((CASE WHEN (c * 5 + b) % 2 = 0 THEN x ELSE y END >> (9 - (c * 5 + b) // 2)) & 1) << (4 - b) FOR b IN range(5)])::INTEGER, 1)
    FOR c IN range(4)], 'string_agg', '') AS cell
FROM grid
