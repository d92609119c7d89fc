WITH traded AS (SELECT * FROM resample_bars WHERE width_seconds = 300),
grid AS (
    SELECT sym, unnest(generate_series(min(s), max(s), INTERVAL 300 SECONDS)) AS slot
    FROM traded
    GROUP BY sym, {utc_date}
)
SELECT slot AS s, if(slot = t.s, o, c) AS o, if(slot = t.s, h, c) AS h, if(slot = t.s, l, c) AS l,
    c, grid.sym, if(slot = t.s, n_bars, 0) AS n_bars
FROM grid
ASOF JOIN traded AS t ON t.sym = grid.sym AND t.s <= slot
