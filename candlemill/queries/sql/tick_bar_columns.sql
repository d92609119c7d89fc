to_timestamp(floor(epoch(ts))) AS s,
first(price ORDER BY ts, tick_id) AS o, max(price) AS h, min(price) AS l,
last(price ORDER BY ts, tick_id) AS c, sym, count(*) AS n_ticks
