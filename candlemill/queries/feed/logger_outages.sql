WITH runs AS (
    SELECT conn_id, opened_at, coalesce(closed_at, last_frame) AS ended_at
    FROM feed_connections
    LEFT JOIN (SELECT conn_id, max(received_at) AS last_frame FROM feed_frames GROUP BY ALL)
        USING (conn_id)
    WHERE ended_at > opened_at
), covers AS (
    SELECT sym, opened_at, ended_at, (SELECT max(ended_at) FROM runs) AS horizon
    FROM runs
    JOIN subscriptions USING (conn_id)
), stretches AS (
    SELECT sym, a.ended_at AS down_from, coalesce(min(b.opened_at), a.horizon) AS down_until,
        down_until = a.horizon AS ongoing
    FROM covers AS a
    LEFT JOIN (SELECT sym AS other, opened_at, ended_at FROM covers) AS b
        ON other = sym AND b.ended_at > a.ended_at
    GROUP BY sym, a.ended_at, a.horizon
    HAVING down_until > down_from
), hours AS (
    SELECT (trade_date + to_minutes(open_minute)) AT TIME ZONE 'America/New_York' AS opens,
        (trade_date + to_minutes(close_minute)) AT TIME ZONE 'America/New_York' AS closes
    FROM trading_sessions
)
SELECT *, (
    SELECT coalesce(sum(epoch_us(least(closes, down_until) - greatest(opens, down_from))), 0) / 1e6
    FROM hours
    WHERE opens < down_until AND closes > down_from
) AS session_seconds
FROM stretches
