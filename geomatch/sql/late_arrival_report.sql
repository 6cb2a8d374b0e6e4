-- Lateness of every message (valid or not, each offset once): the greatest timestamp among
-- earlier offsets of its partition minus its own, or 0. Messages and the greatest lateness
-- per feed and band. Expects view feed_reasons.
WITH late AS (
    SELECT feed,
        greatest(coalesce(epoch_ms(max("timestamp") OVER (
            PARTITION BY feed, "partition" ORDER BY "offset"
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) - epoch_ms("timestamp"), 0), 0) AS late_ms
    FROM feed_reasons
)
SELECT feed,
    CASE WHEN late_ms = 0 THEN 'in_order' WHEN late_ms <= 1000 THEN 'le_1s'
         WHEN late_ms <= 120000 THEN 'le_2min' WHEN late_ms <= 3600000 THEN 'le_1h'
         ELSE 'over_1h' END AS band,
    count(*) AS messages, max(late_ms) AS max_late_ms
FROM late
GROUP BY ALL
