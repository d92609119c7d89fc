WITH sided AS (SELECT *, {macd_direction} FROM history_indicators)
SELECT sym, s, direction, c, MACD, Sig9 FROM ({reversals})
