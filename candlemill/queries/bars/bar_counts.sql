SELECT sym, n_rows, count(s) AS n_bars, min(s) AS first_s, max(s) AS last_s
FROM (SELECT sym, count(*) AS n_rows FROM raw_bars WHERE sym IS NOT NULL GROUP BY sym)
LEFT JOIN clean_bars USING (sym)
GROUP BY ALL
