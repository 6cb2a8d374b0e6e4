-- Every invalid message with its reason, raw key and value text. Expects view feed_reasons.
SELECT feed, "partition", "offset", reason, raw_key, raw_value, "timestamp"
FROM feed_reasons WHERE reason <> 'ok'
