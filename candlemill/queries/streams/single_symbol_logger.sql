WITH bars AS (
    SELECT s, o, h, l, c, sym
    FROM feed_events
    WHERE kind = 'bar' AND sym = 'ZUVQEX'
    QUALIFY coalesce(s > max(s) OVER ({earlier_events}), true)
)
SELECT {calc_columns} FROM ({symbol_indicators}) WHERE series_length >= 29
