WITH pairs AS (
    SELECT DISTINCT a.sym AS sym_a, b.sym AS sym_b
    FROM watchlist_entries AS a
    JOIN watchlist_entries AS b ON a.list_id = b.list_id AND a.sym < b.sym
),
common AS (
    SELECT sym_a, sym_b, a.day_return AS x, b.day_return AS y
    FROM pairs
    JOIN close_to_close_returns AS a ON a.sym = sym_a
    JOIN close_to_close_returns AS b ON b.sym = sym_b AND b.trade_date = a.trade_date
)
SELECT sym_a, sym_b, count(x) AS n_days,
    CASE WHEN n_days >= 20 AND count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(x, y)
    END AS correlation
FROM pairs
LEFT JOIN common USING (sym_a, sym_b)
GROUP BY sym_a, sym_b
