WITH changes AS (
    SELECT sym, s,
        CASE WHEN c - BBandUp > 1e-7 THEN 'above' WHEN BBandDown - c > 1e-7 THEN 'below'
            ELSE 'inside'
        END AS side,
        c, BBandUp, BBandDown
    FROM history_indicators
    QUALIFY side <> lag(side) OVER (PARTITION BY sym ORDER BY s)
)
SELECT *, lead(s) OVER (PARTITION BY sym ORDER BY s) AS ended_s
FROM changes
QUALIFY side <> 'inside'
