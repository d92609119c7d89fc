WITH sided AS (SELECT *, {macd_direction} FROM history_indicators)
SELECT * EXCLUDE (series_id) FROM ({reversal_trades})
