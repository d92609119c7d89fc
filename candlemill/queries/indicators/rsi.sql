SELECT sym, s, avg_gain, avg_loss, RSI, RSIOVERLINE FROM history_indicators
