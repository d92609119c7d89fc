WITH times AS (
    SELECT sym, s, count(*) AS copies FROM new_bars WHERE {is_complete} GROUP BY ALL
)
SELECT sym, sum(copies)::BIGINT AS n_rows, count(poll) AS n_accepted,
    sum(copies - 1)::BIGINT AS n_repeats, count(*) - count(poll) AS n_late,
    min(s) FILTER (poll IS NULL) AS first_late_s
FROM times
LEFT JOIN accepted_polled_bars USING (sym, s)
GROUP BY sym
