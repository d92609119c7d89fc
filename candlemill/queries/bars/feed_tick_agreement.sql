WITH compared AS (
    SELECT sym, {utc_date} AS trade_date, feed.c IS NULL AS missed,
        CASE WHEN feed.c > 0 AND traded.c > 0 THEN abs(feed.c / traded.c - 1) * 10000 END AS gap
    FROM ohlc_bars AS traded
    LEFT JOIN clean_bars AS feed USING (sym, s)
)
SELECT sym, trade_date, count(*) AS n_traded_seconds, count(*) FILTER (missed) AS n_missed_seconds,
    avg(gap) AS mean_gap_bp, max(gap) AS max_gap_bp
FROM compared
GROUP BY ALL
