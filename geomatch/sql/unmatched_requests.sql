-- Requests that appear in no match (by partition and offset).
-- Expects views ingest_requests and match_nearby.
SELECT r.*
FROM ingest_requests r
WHERE NOT EXISTS (
    SELECT 1 FROM match_nearby m
    WHERE m.person_partition = r."partition" AND m.person_offset = r."offset"
)
