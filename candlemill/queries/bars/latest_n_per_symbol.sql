SELECT *, row_number() OVER (PARTITION BY sym ORDER BY s DESC)::INT AS recency
FROM clean_bars
QUALIFY recency <= 29
