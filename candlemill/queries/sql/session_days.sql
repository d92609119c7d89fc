SELECT sym, trade_date, arg_min(o, s) AS "open", arg_max(c, s) AS "close"
FROM (SELECT *, s AT TIME ZONE 'America/New_York' AS clock FROM clean_bars)
JOIN trading_sessions ON trade_date = clock::DATE
WHERE 60 * hour(clock) + minute(clock) BETWEEN open_minute AND close_minute - 1
GROUP BY ALL
