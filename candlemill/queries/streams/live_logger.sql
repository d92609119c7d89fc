WITH bars AS (
    SELECT s, o, h, l, c, sym
    FROM feed_events
    SEMI JOIN subscriptions USING (conn_id, sym)
    WHERE kind = 'bar'
    QUALIFY coalesce(s > max(s) OVER (PARTITION BY sym {earlier_events}), true)
)
SELECT {calc_columns} FROM ({symbol_indicators}) WHERE series_length >= 29
