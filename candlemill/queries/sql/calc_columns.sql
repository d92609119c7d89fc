s, o, h, l, c, sym, EMA12, EMA26, MACD, Sig9, Diff, RSI, BBandUp, BBandDown, BBandBasis, TR, ATR,
RSIOVERLINE, TR14, PDMI14, NDMI14, PDI14, NDI14, DI14Diff, DI14Sum, DX, ADX
