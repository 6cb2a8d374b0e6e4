-- One timed position per well-formed track line: line n is stamped
-- 2026-05-04T00:00:00Z + n seconds. Expects view track_lines.
SELECT path, line_no, taxi_id, epoch_ms(epoch_ms(TIMESTAMP '2026-05-04 00:00:00') + line_no * 1000) AS ts, lon, lat
FROM track_lines
WHERE ok
