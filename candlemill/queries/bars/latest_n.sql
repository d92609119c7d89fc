SELECT *, row_number() OVER (ORDER BY s DESC, sym)::INT AS recency
FROM clean_bars
QUALIFY recency <= 1000
