SELECT sym, {utc_date} AS trade_date, arg_min(o, s) AS "open", arg_max(c, s) AS "close"
FROM clean_bars
GROUP BY ALL
