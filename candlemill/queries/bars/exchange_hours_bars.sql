SELECT sym, clock::DATE AS trade_date,
    CASE WHEN clock::TIME < '09:30' THEN 'pre' WHEN clock::TIME < '16:00' THEN 'regular' ELSE 'post'
    END AS phase,
    arg_min(o, s) AS "open", max(h) AS high, min(l) AS low, arg_max(c, s) AS "close",
    count(*) AS n_bars
FROM (SELECT *, s AT TIME ZONE 'America/New_York' AS clock FROM clean_bars)
GROUP BY ALL
