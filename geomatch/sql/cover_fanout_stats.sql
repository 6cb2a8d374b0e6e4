-- How many request rows cover each number of cells. Expects view cover_cells.
WITH per AS (SELECT "partition", "offset", count(*)::INTEGER AS cells FROM cover_cells GROUP BY ALL)
SELECT cells, count(*) AS requests FROM per GROUP BY cells
