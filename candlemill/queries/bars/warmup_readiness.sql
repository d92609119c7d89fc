SELECT list_id, count(DISTINCT sym) AS n_symbols,
    min(coalesce(n_stored, 0)) FILTER (sym IS NOT NULL) AS min_bars,
    first(sym ORDER BY coalesce(n_stored, 0), sym) FILTER (sym IS NOT NULL) AS slowest_sym,
    coalesce(min_bars >= 29, false) AS ready
FROM watchlists
LEFT JOIN stored_extent USING (sym)
GROUP BY list_id
