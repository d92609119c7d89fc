WITH sided AS (
    SELECT *,
        CASE WHEN PDI14 - NDI14 > 1e-7 THEN 'up' WHEN NDI14 - PDI14 > 1e-7 THEN 'down'
        END AS direction
    FROM history_indicators
)
SELECT sym, s, direction, PDI14, NDI14, ADX FROM ({reversals})
