SELECT request_id, sym, trade_date, "open", "close",
    CASE WHEN sym IS NULL OR trade_date IS NULL THEN 'invalid'
        WHEN open_minute IS NULL THEN 'no_session'
        WHEN "open" IS NULL THEN 'not_found'
        ELSE 'ok'
    END AS status
FROM (SELECT request_id, sym, trade_date FROM open_close_lookup)
LEFT JOIN trading_sessions USING (trade_date)
LEFT JOIN session_days USING (sym, trade_date)
