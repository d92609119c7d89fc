WITH series AS (SELECT * FROM bars_per_macd_setting),
sided AS MATERIALIZED (SELECT *, {macd_direction} FROM ({series_indicators}))
SELECT series_id.setting_id, * FROM ({reversal_trades}) WHERE exit_s IS NOT NULL
