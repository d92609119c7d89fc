WITH stored AS (
    SELECT *, row_number() OVER (PARTITION BY sym ORDER BY s) AS place FROM indicator_table
), asked AS (
    SELECT sym, trade_date, min(place) AS first_place, max(place) AS last_place
    FROM (SELECT DISTINCT sym, trade_date FROM open_close_lookup)
    JOIN (SELECT sym, {utc_date} AS trade_date, place FROM stored) USING (sym, trade_date)
    GROUP BY ALL
)
SELECT trade_date, place - first_place AS pos, {calc_columns}
FROM asked
JOIN stored USING (sym)
WHERE place BETWEEN first_place - 29 AND last_place
