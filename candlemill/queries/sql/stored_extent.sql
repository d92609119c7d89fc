SELECT sym, count(*) AS n_stored, max(s) AS newest FROM clean_bars GROUP BY sym
