WITH placed AS (
    SELECT *, to_timestamp(floor(epoch(s) / width_seconds) * width_seconds) AS window_start
    FROM (SELECT *, unnest([60, 300, 3600, 86400]) AS width_seconds FROM clean_bars)
)
SELECT width_seconds, window_start AS s, arg_min(o, placed.s) AS o, max(h) AS h, min(l) AS l,
    arg_max(c, placed.s) AS c, sym, count(*) AS n_bars
FROM placed
GROUP BY width_seconds, window_start, sym
