SELECT sym, s, PDI14, NDI14, DI14Diff, DI14Sum, DX, ADX FROM history_indicators
