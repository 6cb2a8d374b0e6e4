-- Requests and distinct riders per week and area, each figure from ten riders at least: what
-- a length of cell can't release goes on to the next shorter one..
WITH c4 AS (
    SELECT week, cell, person_id, count(DISTINCT person_id) OVER (PARTITION BY week, cell) >= 10 AS done FROM request_cells
),
c3 AS (
    SELECT week, left(cell, 3) AS cell, person_id, count(DISTINCT person_id) OVER (PARTITION BY week, left(cell, 3)) >= 10 AS done FROM c4 WHERE NOT done
),
c2 AS (
    SELECT week, left(cell, 2) AS cell, person_id, count(DISTINCT person_id) OVER (PARTITION BY week, left(cell, 2)) >= 10 AS done FROM c3 WHERE NOT done
),
c1 AS (
    SELECT week, left(cell, 1) AS cell, person_id, count(DISTINCT person_id) OVER (PARTITION BY week, left(cell, 1)) >= 10 AS done FROM c2 WHERE NOT done
),
c0 AS (
    SELECT week, '' AS cell, person_id, count(DISTINCT person_id) OVER (PARTITION BY week) >= 10 AS done FROM c1 WHERE NOT done
)
SELECT week, cell AS geohash, count(*) AS requests, count(DISTINCT person_id) AS persons
FROM (FROM c4 UNION ALL FROM c3 UNION ALL FROM c2 UNION ALL FROM c1 UNION ALL FROM c0)
WHERE done GROUP BY week, cell
