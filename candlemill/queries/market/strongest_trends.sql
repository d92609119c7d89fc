WITH day_ends AS (
    SELECT *, {utc_date} AS trade_date
    FROM indicator_table
    QUALIFY s = max(s) OVER (PARTITION BY sym, trade_date)
)
SELECT trade_date,
    row_number() OVER (PARTITION BY trade_date ORDER BY round(ADX, 6) DESC, sym)::INT AS place,
    sym, s, ADX, PDI14, NDI14
FROM day_ends
WHERE ADX IS NOT NULL
QUALIFY place <= 10
