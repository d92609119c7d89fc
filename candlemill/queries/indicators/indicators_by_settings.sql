WITH series AS (
    SELECT *, (setting_id, sym) AS series_id
    FROM clean_bars
    JOIN indicator_settings ON 2 <= least(
        fast_span, slow_span, signal_span, rsi_period, band_window, atr_span, dmi_period
    )
)
SELECT setting_id, sym, s, MACD, Sig9 AS macd_signal, RSI, BBandUp, BBandDown, ATR, ADX
FROM ({series_indicators})
QUALIFY s = max(s) OVER (PARTITION BY setting_id, sym, {utc_date})
