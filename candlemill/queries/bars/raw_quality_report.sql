WITH versions AS (
    SELECT sym, s, {is_complete} AS complete, count(*) AS copies,
        count(DISTINCT (o, h, l, c)) AS variants,
        count(*) FILTER (least(o, h, l, c) <= 0 OR o > h OR c > h OR o < l OR c < l) AS impossible
    FROM raw_bars
    GROUP BY ALL
)
SELECT {utc_date} AS trade_date, sum(copies)::BIGINT AS n_rows,
    sum(if(complete, 0, copies))::BIGINT AS n_incomplete,
    count(*) FILTER (complete) AS n_bars,
    n_rows - n_incomplete - n_bars AS n_repeats,
    count(*) FILTER (complete AND variants > 1) AS n_conflicts,
    sum(if(complete, impossible, 0))::BIGINT AS n_impossible
FROM versions
GROUP BY trade_date
