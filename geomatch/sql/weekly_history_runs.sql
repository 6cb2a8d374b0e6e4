-- What each weekly run adds to the location history, and the rows it holds afterwards.
-- Expects the view location_history_archive.
WITH weeks AS (
    SELECT date_trunc('week', epoch_ms(ts_ms))::DATE AS week,
           count(*) FILTER (WHERE kind = 'position') AS positions, count(*) FILTER (WHERE kind = 'request') AS requests
    FROM location_history_archive GROUP BY 1
)
SELECT week, positions, requests, (sum(positions + requests) OVER (ORDER BY week))::BIGINT AS total_rows FROM weeks
