SELECT sym, s, EMA12, EMA26, MACD, Sig9, Diff FROM history_indicators
