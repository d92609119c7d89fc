WITH numbered AS (
    SELECT *, s = max(s) OVER (PARTITION BY sym) AS is_newest,
        row_number() OVER (PARTITION BY sym ORDER BY s)
            - row_number() OVER (PARTITION BY sym, c ORDER BY s) AS stretch
    FROM clean_bars
)
SELECT sym, min(s) AS start_s, max(s) AS end_s, c, count(*) AS n_bars, bool_or(is_newest) AS ongoing
FROM numbered
GROUP BY sym, c, stretch
HAVING n_bars >= 20
