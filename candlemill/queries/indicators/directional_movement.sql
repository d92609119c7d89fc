SELECT sym, s, plus_dm, minus_dm, TR14, PDMI14, NDMI14 FROM history_indicators
