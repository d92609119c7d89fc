SELECT s, o, h, l, c, sym, i,
    greatest(poll, max(poll) FILTER (i = 28) OVER (PARTITION BY sym)) AS released_at
FROM polled_indicators
