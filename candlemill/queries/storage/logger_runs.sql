WITH series AS (
    SELECT conn_id, s, o, h, l, c, sym, (conn_id, sym) AS series_id, {standard_periods}
    FROM feed_events
    SEMI JOIN subscriptions USING (conn_id, sym)
    WHERE kind = 'bar'
    QUALIFY coalesce(s > max(s) OVER (PARTITION BY conn_id, sym {earlier_events}), true)
),
blocked AS (
    SELECT conn_id
    FROM subscriptions
    LEFT JOIN series USING (conn_id, sym)
    GROUP BY conn_id, sym
    HAVING count(s) < 29
)
SELECT conn_id, {calc_columns} FROM ({series_indicators}) ANTI JOIN blocked USING (conn_id)
