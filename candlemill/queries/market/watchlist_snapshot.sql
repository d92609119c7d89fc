SELECT list_id, sym, s, c, MACD, Sig9, RSI, RSIOVERLINE, BBandUp, BBandDown, ATR, ADX
FROM watchlist_entries
LEFT JOIN (SELECT * FROM history_indicators WHERE i = series_length - 1) USING (sym)
