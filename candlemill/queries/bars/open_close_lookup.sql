WITH asked AS (
    SELECT request_id, sym,
        CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d') AND date_text >= '0001'
            THEN TRY_CAST(date_text AS DATE)
        END AS trade_date
    FROM open_close_requests
)
SELECT request_id, sym, trade_date, "open", "close",
    CASE WHEN sym IS NULL OR trade_date IS NULL THEN 'invalid'
        WHEN "open" IS NULL THEN 'not_found'
        ELSE 'ok'
    END AS status
FROM asked
LEFT JOIN daily_open_close USING (sym, trade_date)
