WITH RECURSIVE walk AS (
    SELECT sym, i, s, c, 'long' AS side, c - 3 * ATR AS stop_price
    FROM history_indicators
    WHERE i = 1
    UNION ALL
    SELECT b.sym, b.i, b.s, b.c,
        CASE WHEN side = 'long' AND stop_price - b.c > 1e-7 THEN 'short'
            WHEN side = 'short' AND b.c - stop_price > 1e-7 THEN 'long'
            ELSE side
        END AS new_side,
        CASE new_side
            WHEN 'long' THEN greatest(b.c - 3 * ATR, if(side = 'long', stop_price, NULL))
            ELSE least(b.c + 3 * ATR, if(side = 'short', stop_price, NULL))
        END
    FROM walk
    JOIN history_indicators AS b ON b.sym = walk.sym AND b.i = walk.i + 1
)
SELECT sym, s, c, side, stop_price FROM walk
