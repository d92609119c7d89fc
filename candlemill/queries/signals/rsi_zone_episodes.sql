WITH stretches AS (
    SELECT *, i - row_number() OVER (PARTITION BY sym, RSIOVERLINE ORDER BY s) AS stretch
    FROM history_indicators
    WHERE RSIOVERLINE > 0
)
SELECT sym, min(s) AS start_s, max(s) AS end_s, RSIOVERLINE::INT AS "zone", count(*) AS n_bars,
    if(RSIOVERLINE = 1, min(RSI), max(RSI)) AS extreme_rsi,
    bool_or(i = series_length - 1) AS ongoing
FROM stretches
GROUP BY sym, RSIOVERLINE, stretch
