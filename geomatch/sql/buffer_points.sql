-- Every request with its buffer circle of 1/12 degree of arc. Expects view ingest_requests.
SELECT *, 6371008.7714 * pi() / 2160 AS buffer_m FROM ingest_requests
