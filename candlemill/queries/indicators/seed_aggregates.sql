SELECT sym,
    max(TR14) FILTER (i = 14) AS range_seed,
    max(PDMI14) FILTER (i = 14) AS plus_seed,
    max(NDMI14) FILTER (i = 14) AS minus_seed,
    count(DX) FILTER (i <= 28) AS n_dx,
    max(ADX) FILTER (i = 27) AS adx_seed
FROM history_indicators
GROUP BY sym
