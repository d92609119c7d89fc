WITH entering AS (
    SELECT sym, s, RSIOVERLINE::INT AS "zone", RSI, c
    FROM polled_indicators
    QUALIFY i >= 28 AND RSIOVERLINE NOT IN (0, lag(RSIOVERLINE) OVER (PARTITION BY sym ORDER BY s))
)
SELECT list_id, entering.* FROM entering JOIN watchlist_entries USING (sym)
