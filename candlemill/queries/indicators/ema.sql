SELECT sym, s, c, EMA12, EMA26 FROM history_indicators
