WITH own_frames AS (
    SELECT conn_id, count(*) AS n_frames, count(*) - count(objects) AS n_malformed
    FROM parsed_frames
    GROUP BY conn_id
),
own_events AS (
    SELECT conn_id,
        count(*) FILTER (kind = 'bar') AS n_bars,
        count(*) FILTER (kind = 'control') AS n_control,
        count(*) FILTER (kind = 'incomplete') AS n_incomplete,
        count(*) FILTER (kind = 'bar' AND asked.sym IS NULL) AS n_unsubscribed
    FROM feed_events
    LEFT JOIN subscriptions AS asked USING (conn_id, sym)
    GROUP BY conn_id
),
silent AS (
    SELECT conn_id, list(sym ORDER BY sym) AS symbols
    FROM subscriptions
    ANTI JOIN (SELECT * FROM feed_events WHERE kind = 'bar') USING (conn_id, sym)
    GROUP BY conn_id
)
SELECT conn_id, coalesce(COLUMNS('^n_.*'), 0) AS '\0', coalesce(symbols, []) AS silent_symbols
FROM feed_connections
LEFT JOIN own_frames USING (conn_id)
LEFT JOIN own_events USING (conn_id)
LEFT JOIN silent USING (conn_id)
