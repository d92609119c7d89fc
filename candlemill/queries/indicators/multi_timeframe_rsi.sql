WITH series AS (
    SELECT *, (sym, width_seconds) AS series_id, {standard_periods}
    FROM resample_bars
    WHERE width_seconds IN (60, 300)
),
finished AS MATERIALIZED (
    SELECT sym, width_seconds, s + to_seconds(width_seconds) AS ended, RSI
    FROM ({series_indicators})
)
SELECT b.sym, b.s, b.RSI AS rsi_1s, one.RSI AS rsi_1m, five.RSI AS rsi_5m
FROM history_indicators AS b
ASOF LEFT JOIN (SELECT * FROM finished WHERE width_seconds = 60) AS one
    ON one.sym = b.sym AND one.ended <= b.s
ASOF LEFT JOIN (SELECT * FROM finished WHERE width_seconds = 300) AS five
    ON five.sym = b.sym AND five.ended <= b.s
