SELECT sym, s, c,
    median(c) OVER (PARTITION BY sym ORDER BY s ROWS BETWEEN 10 PRECEDING AND 10 FOLLOWING)
        AS local_median
FROM clean_bars
QUALIFY abs(c - local_median) > abs(local_median) / 4
