-- Every location log row, duplicates kept, with its UTC day.
SELECT key, ts_ms, value, lon, lat, CAST(epoch_ms(ts_ms) AS DATE) AS day FROM location_log
