SELECT {tick_bar_columns}
FROM clean_ticks
WHERE received_at <= ts + INTERVAL 60 SECONDS
GROUP BY ALL
