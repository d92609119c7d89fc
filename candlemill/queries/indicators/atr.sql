SELECT sym, s, TR, ATR FROM history_indicators
