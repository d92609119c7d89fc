SELECT a.sym, a.RSIOVERLINE::INT AS "zone", horizon, count(*) AS n_cases,
    avg(b.c / a.c - 1) AS mean_return, count(*) FILTER (b.c > a.c) AS n_up
FROM (SELECT *, unnest([1, 10, 60]) AS horizon FROM history_indicators) AS a
JOIN history_indicators AS b ON b.sym = a.sym AND b.i = a.i + horizon
WHERE a.RSI IS NOT NULL AND a.c > 0 AND b.c > 0
GROUP BY ALL
