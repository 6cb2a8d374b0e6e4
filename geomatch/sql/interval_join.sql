-- Requests and pings sharing a cell (one of the request's cover cells, the ping's own cell)
-- within 120 s either way, no distance test. Expects views cover_cells, ingest_requests and
-- key_by_cell.
SELECT c.geohash, c."partition" AS person_partition, c."offset" AS person_offset,
       k."partition" AS taxi_partition, k."offset" AS taxi_offset
FROM cover_cells c
JOIN ingest_requests r ON r."partition" = c."partition" AND r."offset" = c."offset"
JOIN key_by_cell k ON k.geohash = c.geohash AND abs(epoch_ms(k.ts) - epoch_ms(r.ts)) <= 120000
