WITH minute_ends AS (
    SELECT *, to_timestamp(floor(epoch(s) / 60) * 60) AS minute_start
    FROM indicator_table
    QUALIFY s = max(s) OVER (PARTITION BY sym, minute_start)
)
SELECT minute_start, count(*) AS n_symbols,
    count(*) FILTER (RSIOVERLINE = 1) AS n_oversold,
    count(*) FILTER (RSIOVERLINE = 2) AS n_overbought,
    count(*) FILTER (EMA12 > EMA26) AS n_macd_up
FROM minute_ends
GROUP BY minute_start
