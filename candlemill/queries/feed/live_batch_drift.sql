SELECT sym, count(*) AS n_bars,
    max(abs(a.EMA26 - b.EMA26)) AS max_ema26_gap,
    max(abs(a.MACD - b.MACD)) AS max_macd_gap,
    max(abs(a.RSI - b.RSI)) AS max_rsi_gap,
    max(abs(a.ATR - b.ATR)) AS max_atr_gap,
    count(*) FILTER (a.RSIOVERLINE <> b.RSIOVERLINE) AS n_zone_changes
FROM stream_indicators AS a
JOIN stream_indicators_by_poll AS b USING (sym, s)
GROUP BY sym
