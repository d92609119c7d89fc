-- The rows of the enclosing table `sided` whose direction reverses the latest earlier one.
SELECT *
FROM sided
WHERE direction IS NOT NULL
QUALIFY direction <> lag(direction) OVER (PARTITION BY series_id ORDER BY s)
