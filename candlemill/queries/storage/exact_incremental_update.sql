WITH delivered AS (
    SELECT *, '-infinity'::DATE AS poll FROM clean_bars
    UNION ALL
    SELECT s, o, h, l, c, sym, CAST(polled_at AT TIME ZONE 'UTC' AS DATE) FROM new_bars
),
bars AS ({accepted_by_poll})
SELECT {calc_columns} FROM ({symbol_indicators}) WHERE isfinite(poll)
