WITH steps AS (
    SELECT *, {utc_date} AS trade_date,
        ln(c / lag(c) OVER (PARTITION BY sym, trade_date ORDER BY s)) AS step
    FROM clean_bars
    WHERE o > 0 AND c > 0
),
dates AS (
    SELECT sym, trade_date, arg_min(o, s) AS o, arg_max(c, s) AS c,
        sqrt(coalesce(sum(step * step), 0)) AS volatility
    FROM steps
    GROUP BY ALL
)
SELECT sym, trade_date, lag(c) OVER (PARTITION BY sym ORDER BY trade_date) AS prev_close,
    o / prev_close - 1 AS overnight_gap, c / prev_close - 1 AS day_return, volatility
FROM dates
