SELECT sym, s AS last_s, lead(s) OVER (PARTITION BY sym, {utc_date} ORDER BY s) AS next_s,
    (epoch_us(next_s) - epoch_us(s)) / 1e6 AS gap_seconds
FROM clean_bars
QUALIFY gap_seconds > 60
