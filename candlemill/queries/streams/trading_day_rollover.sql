WITH logged AS (
    SELECT CAST(polled_at AT TIME ZONE 'UTC' AS DATE) AS log_date, {utc_date} AS trade_date,
        sym, s, [o, h, l, c] AS prices
    FROM new_bars
    WHERE {is_complete}
), entries AS (
    SELECT log_date, trade_date, count(*) AS n_rows FROM logged GROUP BY ALL
), versions AS (
    SELECT * FROM logged
    UNION ALL
    SELECT DATE '-infinity', {utc_date}, sym, s, [o, h, l, c] FROM clean_bars
), closes AS (
    SELECT e.log_date, trade_date, sym, s,
        max(prices) FILTER (v.log_date < e.log_date) AS earlier, max(prices) AS afterwards
    FROM entries AS e
    JOIN versions AS v USING (trade_date)
    WHERE v.log_date <= e.log_date
        AND e.log_date < (SELECT CAST(max(polled_at) AT TIME ZONE 'UTC' AS DATE) FROM new_bars)
    GROUP BY ALL
), effects AS (
    SELECT log_date, trade_date, count(*) FILTER (earlier IS NULL) AS n_added,
        count(*) FILTER (afterwards > earlier) AS n_replaced, count(*) AS n_stored
    FROM closes
    GROUP BY ALL
)
SELECT * FROM entries LEFT JOIN effects USING (log_date, trade_date)
