WITH expected AS (
    SELECT sym, trade_date
    FROM (SELECT sym, min(trade_date) AS first_covered FROM session_days GROUP BY sym)
    JOIN trading_sessions ON trade_date >= first_covered
    WHERE trade_date <= (SELECT max(trade_date) FROM session_days)
),
marked AS (
    SELECT sym, trade_date, "open" IS NULL AS missed,
        count("open") OVER (PARTITION BY sym ORDER BY trade_date DESC) AS covered_later
    FROM expected
    LEFT JOIN session_days USING (sym, trade_date)
)
SELECT sym, min(trade_date) AS first_date, max(trade_date) AS last_date, count(*) AS n_sessions,
    covered_later = 0 AS ongoing
FROM marked
WHERE missed
GROUP BY sym, covered_later
