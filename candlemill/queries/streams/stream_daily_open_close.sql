SELECT sym, {utc_date} AS trade_date,
    min(s) AS first_s, arg_min(o, s) AS "open", max(s) AS last_s, arg_max(c, s) AS "close"
FROM clean_new_bars
GROUP BY ALL
