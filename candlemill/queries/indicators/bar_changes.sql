SELECT sym, s, row_number() OVER in_time - 1 AS i, c,
    lag(c) OVER in_time AS prev_c,
    lag(h) OVER in_time AS prev_h,
    lag(l) OVER in_time AS prev_l,
    greatest(c - prev_c, 0) AS gain,
    greatest(prev_c - c, 0) AS loss
FROM clean_bars
WINDOW in_time AS (PARTITION BY sym ORDER BY s)
