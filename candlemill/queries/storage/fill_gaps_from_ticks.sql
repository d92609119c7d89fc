SELECT *, 'feed' AS origin FROM clean_bars
UNION ALL
SELECT s, o, h, l, c, sym, 'ticks' FROM ohlc_bars ANTI JOIN clean_bars USING (sym, s)
