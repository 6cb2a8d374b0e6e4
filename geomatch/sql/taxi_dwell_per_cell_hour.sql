-- Time taxis spend per 4-character cell and UTC hour: the gap from each ping to the taxi's
-- next one (order ts, partition, offset), when at most 300,000 ms, credited to the earlier
-- ping's cell and split at hour boundaries. Expects view ingest_positions.
WITH ordered AS (
    SELECT taxi_id, epoch_ms(ts) AS t2,
        lag(lon) OVER w AS lon, lag(lat) OVER w AS lat, lag(epoch_ms(ts)) OVER w AS t1
    FROM ingest_positions
    WINDOW w AS (PARTITION BY taxi_id ORDER BY ts, "partition", "offset")
),
steps AS (
    SELECT * FROM ordered WHERE t1 IS NOT NULL AND t2 - t1 <= 300000
),
hours AS (
    SELECT *, unnest(range(t1 // 3600000, greatest(t1 // 3600000, (t2 - 1) // 3600000) + 1)) AS h
    FROM steps
),
xy AS (
    SELECT *,
        least(floor((lon + 180) / 360 * 1024), 1023)::BIGINT AS x,
        least(floor((lat + 90) / 180 * 1024), 1023)::BIGINT AS y
    FROM hours
),
-- 20 bits interleaved from the top, longitude first.
coded AS (
    SELECT *, list_sum([(((CASE WHEN i % 2 = 0 THEN x ELSE y END) >> (9 - i // 2)) & 1) << (19 - i)
                        FOR i IN range(20)]) AS code
    FROM xy
)
SELECT list_aggregate([substr('0123456789bcdefghjkmnpqrstuvwxyz', ((code >> (15 - 5 * k)) & 31)::INTEGER + 1, 1)
                       FOR k IN range(4)], 'string_agg', '') AS geohash,
    epoch_ms(h * 3600000) AS hour,
    count(DISTINCT taxi_id) AS taxis,
    sum(least(t2, (h + 1) * 3600000) - greatest(t1, h * 3600000)) / 1000.0 AS dwell_s
FROM coded
GROUP BY ALL
