SELECT sym, polled_at AS last_heard,
    lead(polled_at) OVER (PARTITION BY sym ORDER BY polled_at) AS resumed_at
FROM (SELECT DISTINCT sym, polled_at FROM new_bars WHERE sym IS NOT NULL)
QUALIFY coalesce(resumed_at, (SELECT max(polled_at) FROM new_bars))
    > polled_at + INTERVAL 300 SECONDS
