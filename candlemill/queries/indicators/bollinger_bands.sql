SELECT sym, s, c, BBandBasis, deviation, BBandUp, BBandDown FROM history_indicators
