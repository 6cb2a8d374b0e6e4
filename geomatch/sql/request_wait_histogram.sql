-- Requests per whole second of wait until their first candidate (floor, so -1 holds waits
-- of -5 to -1 ms). Expects view request_match_summary.
SELECT floor(wait_ms / 1000)::BIGINT AS bucket_s, count(*) AS requests
FROM request_match_summary
WHERE wait_ms IS NOT NULL
GROUP BY ALL
